WITH lines AS (
    SELECT ds, count(*) FILTER (NOT is_blank) AS raw_count, count(reason) AS malformed_count
    FROM {{judged_lines}}
    GROUP BY ds),
fates AS (
    SELECT ds, count(*) FILTER (score IS NULL OR score < 0) AS bad_score,
           count(*) FILTER (score >= 0 AND created_utc IS NULL) AS no_created,
           count(*) FILTER (score >= 0 AND created_utc IS NOT NULL) AS usable,
           count(DISTINCT coalesce('id:' || id, '')) FILTER (score >= 0 AND created_utc IS NOT NULL)
               AS curated
    FROM {{records}}
    GROUP BY ds)
SELECT ds, raw_count, malformed_count, coalesce(bad_score, 0) AS bad_score_count,
       coalesce(no_created, 0) AS no_created_count, coalesce(usable - curated, 0) AS duplicate_count,
       coalesce(curated, 0) AS curated_count, raw_count - curated_count AS dropped_count,
       CASE raw_count WHEN 0 THEN 'empty' ELSE 'ok' END AS status
FROM lines LEFT JOIN fates USING (ds)
