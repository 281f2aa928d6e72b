SELECT folder AS community, strftime(ds, '%Y') AS part_year, strftime(ds, '%m') AS part_month,
       strftime(ds, '%d') AS part_day, count(*) AS record_count, count(DISTINCT id) AS post_count,
       max(score) AS max_score
FROM {{records}}
WHERE ds > (SELECT max(ds) - 7 FROM raw_lines)
GROUP BY folder, ds
