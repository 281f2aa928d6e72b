SELECT community, isodow({{created_day}})::INT AS iso_weekday,
       (floor(created_utc)::BIGINT // 3600 % 24)::INT AS utc_hour, count(*) AS post_count,
       median(score::DOUBLE) AS median_score, avg({{high}}::INT) AS high_share
FROM stored_posts
WHERE created_utc > 0
GROUP BY ALL
