(SELECT *, row_number() OVER (PARTITION BY ds, community
                              ORDER BY hot_key DESC NULLS LAST, id)::INT AS listing_rank
 FROM (SELECT * FROM {{normalized_posts}}
       QUALIFY row_number() OVER (PARTITION BY ds, community, id ORDER BY fetched_at DESC) = 1)
 QUALIFY listing_rank <= 50)
