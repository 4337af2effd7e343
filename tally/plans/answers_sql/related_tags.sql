-- Ten tags per tag with the largest share of common posts.
WITH carried AS (
    SELECT DISTINCT _Id AS post, unnest(regexp_extract_all(_Tags, '<[^<>]+>')) AS tag FROM posts
),
sizes AS (
    SELECT tag, count(*) AS posts FROM carried GROUP BY tag
),
pairs AS (
    SELECT a.tag AS tag, b.tag AS related_tag, count(*) AS together
    FROM carried a JOIN carried b ON a.post = b.post AND a.tag <> b.tag
    GROUP BY 1, 2
),
ranked AS (
    SELECT p.*, p.together / (s.posts + r.posts - p.together) AS similarity
    FROM pairs p JOIN sizes s ON s.tag = p.tag JOIN sizes r ON r.tag = p.related_tag
)
SELECT tag, CAST(row_number() OVER w AS INTEGER) AS rank, related_tag, together, similarity
FROM ranked
WINDOW w AS (PARTITION BY tag ORDER BY similarity DESC, together DESC, related_tag)
QUALIFY row_number() OVER w <= 10
