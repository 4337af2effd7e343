-- Ten tags carried by the most posts.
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
SELECT tag, CAST(count(DISTINCT post_id) AS BIGINT) AS posts
FROM occurrences
GROUP BY tag
ORDER BY posts DESC, tag ASC
LIMIT 10
