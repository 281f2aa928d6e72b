WITH batch AS (SELECT * FROM {{daily_batches}} WHERE ds = (SELECT max(ds) FROM source_posts))
SELECT {{warehouse_fields}} FROM batch
UNION ALL
SELECT {{warehouse_fields}} FROM stored_posts ANTI JOIN batch USING (id)
