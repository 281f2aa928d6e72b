(WITH RECURSIVE comments AS {{comments}},
 rooted(id, post_id, score, path) AS (
     SELECT id, post_id, score, [id] FROM comments WHERE parent_id IS NULL
     UNION ALL
     SELECT c.id, c.post_id, c.score, list_append(r.path, c.id)
     FROM comments c JOIN rooted r ON c.parent_id = r.id AND c.post_id = r.post_id)
 SELECT * FROM rooted)
