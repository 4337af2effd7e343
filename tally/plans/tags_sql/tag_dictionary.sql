-- Dense 0-based tag ids in code-point order of the tag text.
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
SELECT tag, CAST(row_number() OVER (ORDER BY tag) - 1 AS INTEGER) AS tag_id
FROM (SELECT DISTINCT tag FROM occurrences)
