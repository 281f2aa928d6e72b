(SELECT * FROM {{normalized_posts}}
 QUALIFY row_number() OVER (PARTITION BY community, id ORDER BY fetched_at DESC) = 1)
