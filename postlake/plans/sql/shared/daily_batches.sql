(SELECT *, DATE '2024-03-20' AS processed_date
 FROM (SELECT * FROM {{hot_listing}}
       WHERE community IN (SELECT community FROM listing_requests)
         AND score >= 0 AND created_utc IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY ds, id ORDER BY fetched_at DESC) = 1)
 QUALIFY bool_and({{fits}}) OVER (PARTITION BY ds))
