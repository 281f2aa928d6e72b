SELECT DISTINCT ds, {{post_fields}} FROM {{normalized_posts}}
