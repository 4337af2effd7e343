-- Training rows: post, tag id and a constant rating per tag occurrence.
WITH extracted AS (
    SELECT _Id AS post_id, regexp_extract_all(_Tags, '<[^<>]+>') AS tags
    FROM posts
    WHERE _Tags IS NOT NULL
),
occurrences AS (
    SELECT post_id, CAST(unnest(generate_series(0, len(tags) - 1)) AS INTEGER) AS position,
           unnest(tags) AS tag
    FROM extracted
),
dictionary AS (
    SELECT tag, CAST(row_number() OVER (ORDER BY tag) - 1 AS INTEGER) AS tag_id
    FROM (SELECT DISTINCT tag FROM occurrences)
)
SELECT o.post_id, d.tag_id, 1.0::DOUBLE AS rating
FROM occurrences o JOIN dictionary d USING (tag)
