SELECT word, count(*) AS post_count, count(*) FILTER (high) AS high_count, avg(score) AS mean_score,
       high_count / post_count / (SELECT nullif(avg({{high}}::INT), 0) FROM stored_posts) AS lift
FROM (SELECT score, {{high}} AS high, unnest(list_distinct({{words}})) AS word FROM stored_posts)
GROUP BY word
HAVING count(*) >= 5
