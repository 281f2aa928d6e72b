WITH fields AS (
    SELECT ds, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM {{judged_lines}}
    WHERE json_type(doc) = 'OBJECT')
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS line_count, min(ds) AS first_ds, max(ds) AS last_ds,
       count(DISTINCT ds) AS batch_count
FROM fields
GROUP BY ALL
