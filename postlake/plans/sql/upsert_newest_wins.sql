SELECT {{warehouse_fields}}
FROM (SELECT * FROM staged_posts WHERE id IS NOT NULL AND {{fits}}
      UNION ALL BY NAME SELECT * FROM stored_posts)
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY extracted_at DESC, score DESC, ds DESC NULLS FIRST,
                                    {{post_fields}}) = 1
