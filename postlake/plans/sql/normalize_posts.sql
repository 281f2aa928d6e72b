SELECT {{post_fields}} FROM {{normalized_posts}}
