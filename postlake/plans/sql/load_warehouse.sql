WITH accepted AS (SELECT * FROM staged_posts QUALIFY bool_and({{fits}}) OVER (PARTITION BY ds))
SELECT {{warehouse_fields}}
FROM (SELECT * FROM accepted UNION ALL BY NAME SELECT * FROM stored_posts)
QUALIFY id IS NULL OR rank() OVER (PARTITION BY id ORDER BY ds DESC NULLS LAST) = 1
