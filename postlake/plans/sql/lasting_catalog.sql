WITH records AS (SELECT ds, doc FROM {{judged_lines}} WHERE is_record),
members AS (
    SELECT ds, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE nullif(lower(kind), 'null') END AS kind
    FROM (SELECT ds, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
          FROM records)),
fields AS (
    SELECT field_name, CASE WHEN min(ds) < DATE '2024-03-08' THEN 1 ELSE 2 END AS first_crawl,
           CASE WHEN count(DISTINCT kind) > 1 THEN 'mixed' ELSE coalesce(min(kind), 'null') END
               AS field_type
    FROM members GROUP BY field_name)
SELECT field_name, ds, field_type, first_crawl, record_count, count(kind) AS value_count
FROM fields
JOIN (SELECT ds, count(*) AS record_count FROM records GROUP BY ds) ON true
LEFT JOIN members USING (field_name, ds)
GROUP BY ALL
