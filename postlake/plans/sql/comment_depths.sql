SELECT id, c.post_id, path[1] AS root_id, (len(path) - 1)::INT AS reply_depth
FROM {{comments}} c LEFT JOIN {{rooted_comments}} USING (id)
