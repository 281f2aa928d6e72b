WITH raw AS (
    SELECT id, max(extracted_at) AS raw_version, min(folder) AS folder
    FROM {{records}}
    WHERE id IS NOT NULL AND created_utc IS NOT NULL AND extracted_at IS NOT NULL AND score >= 0
    GROUP BY id)
SELECT coalesce(community, folder) AS community,
       CASE WHEN s.id IS NULL THEN 'missing'
            WHEN raw.id IS NULL THEN 'no_raw'
            WHEN extracted_at < raw_version THEN 'stale'
            WHEN extracted_at = raw_version THEN 'current'
            ELSE 'ahead' END AS status,
       count(*) AS post_count
FROM stored_posts s FULL JOIN raw ON s.id = raw.id
GROUP BY ALL
