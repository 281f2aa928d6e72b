SELECT ds, community, count(*) FILTER (is_record) AS record_count, count(reason) AS dead_count,
       count(*) FILTER (is_blank) AS blank_count,
       dead_count / nullif(record_count + dead_count, 0) AS dead_share
FROM {{judged_lines}}
GROUP BY ds, community
