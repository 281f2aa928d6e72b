SELECT {{warehouse_fields}}
FROM (SELECT *, DATE '2024-03-20' AS processed_date
      FROM {{records}}
      WHERE id IS NOT NULL AND score >= 0 AND created_utc IS NOT NULL AND {{fits}}
      UNION ALL BY NAME SELECT * FROM stored_posts)
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY extracted_at DESC NULLS LAST, score DESC, ds IS NOT NULL,
                                    {{fingerprint}} DESC) = 1
