-- Ten authors per tag whose answers earned the most votes.
WITH questions AS (
    SELECT DISTINCT _Id AS question, _CreationDate AS asked, unnest(regexp_extract_all(_Tags, '<[^<>]+>')) AS tag
    FROM posts WHERE _PostTypeId = 1
),
authors AS (
    SELECT tag, _OwnerUserId AS user_id, CAST(sum(_Score) AS BIGINT) AS score, count(*) AS answers
    FROM posts JOIN questions ON _ParentId = question
    WHERE _PostTypeId = 2 AND _OwnerUserId IS NOT NULL
    GROUP BY 1, 2
)
SELECT tag, CAST(row_number() OVER w AS INTEGER) AS rank, user_id, score, answers
FROM authors
WINDOW w AS (PARTITION BY tag ORDER BY score DESC, answers DESC, user_id)
QUALIFY row_number() OVER w <= 10
