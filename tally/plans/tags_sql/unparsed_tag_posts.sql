-- Posts whose tag string holds no readable tag.
SELECT _Id AS post_id, _Tags AS tags
FROM posts
WHERE _Tags IS NOT NULL AND NOT regexp_matches(_Tags, '<[^<>]+>')
