SELECT id, community, title, score::INT AS score, num_comments::INT AS num_comments, extracted_at,
       ds AS loaded_ds
FROM (SELECT * FROM {{daily_batches}} UNION ALL BY NAME SELECT * FROM stored_posts)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ds DESC NULLS LAST) = 1
