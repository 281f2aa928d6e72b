SELECT {{comment_fields}}, parent_id FROM {{comments}}
