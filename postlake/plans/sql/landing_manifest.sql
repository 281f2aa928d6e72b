SELECT community, ds, 'raw/' || community || strftime(ds, '/year=%Y/month=%m/day=%d') AS path,
       count(*) AS record_count
FROM raw_lines
WHERE NOT regexp_full_match(payload, '[ \t]*')
GROUP BY community, ds
