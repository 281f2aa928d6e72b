WITH expected AS (
    SELECT DISTINCT community,
           unnest((SELECT generate_series(min(ds), max(ds), INTERVAL 1 DAY) FROM raw_lines))::DATE AS ds
    FROM listing_requests),
missing AS (
    SELECT *, ds - (row_number() OVER (PARTITION BY community ORDER BY ds))::INT AS run
    FROM (SELECT * FROM expected EXCEPT SELECT folder, ds FROM {{records}}))
SELECT community, min(ds) AS gap_start, max(ds) AS gap_end, count(*)::INT AS gap_days
FROM missing
GROUP BY community, run
