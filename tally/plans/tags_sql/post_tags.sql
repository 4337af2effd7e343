-- One row per tag occurrence with its 0-based position in the post.
WITH extracted AS (
    SELECT _Id AS post_id, regexp_extract_all(_Tags, '<[^<>]+>') AS tags
    FROM posts
    WHERE _Tags IS NOT NULL
),
occurrences AS (
    SELECT post_id, CAST(unnest(generate_series(0, len(tags) - 1)) AS INTEGER) AS position,
           unnest(tags) AS tag
    FROM extracted
)
SELECT post_id, position, tag FROM occurrences
