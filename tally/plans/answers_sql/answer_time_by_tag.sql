-- Questions and answered questions per tag, and the lower median of the waits in seconds.
WITH questions AS (
    SELECT DISTINCT _Id AS question, _CreationDate AS asked, unnest(regexp_extract_all(_Tags, '<[^<>]+>')) AS tag
    FROM posts WHERE _PostTypeId = 1
),
first_answers AS (
    SELECT _ParentId AS question, min(_CreationDate) AS answered_at FROM posts WHERE _PostTypeId = 2 GROUP BY 1
),
waits AS (
    SELECT tag, epoch_us(answered_at) - epoch_us(asked) AS wait
    FROM questions LEFT JOIN first_answers USING (question)
)
SELECT tag, count(*) AS questions, count(wait) AS answered,
       list_sort(list(wait) FILTER (WHERE wait IS NOT NULL))[CAST((count(wait) + 1) // 2 AS INTEGER)] / 1000000.0 AS median_wait_seconds
FROM waits
GROUP BY tag
