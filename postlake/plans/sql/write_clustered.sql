SELECT {{warehouse_fields}} FROM stored_posts
