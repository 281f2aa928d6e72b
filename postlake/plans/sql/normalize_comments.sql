SELECT {{comment_fields}} FROM {{normalized_comments}}
