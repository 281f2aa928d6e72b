WITH landed AS (
    SELECT * FROM {{hot_listing}} WHERE community IN (SELECT community FROM listing_requests)),
curated AS (
    SELECT * FROM landed WHERE score >= 0 AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ds, id ORDER BY fetched_at DESC) = 1),
rejected AS (SELECT ds FROM curated WHERE NOT {{fits}}),
added AS (
    SELECT min(ds) AS ds FROM curated ANTI JOIN rejected USING (ds) ANTI JOIN stored_posts USING (id)
    GROUP BY id)
SELECT ds, community, record_count, coalesce(curated_count, 0) AS curated_count,
       CASE WHEN ds IN (SELECT ds FROM rejected) THEN 'rejected' ELSE 'loaded' END AS load_status,
       (SELECT count(*) FROM stored_posts)
           + (SELECT count(*) FROM added WHERE added.ds <= folders.ds) AS table_rows
FROM (SELECT ds, community, count(*) AS record_count FROM landed GROUP BY ALL) folders
LEFT JOIN (SELECT ds, community, count(*) AS curated_count FROM curated GROUP BY ALL)
    USING (ds, community)
