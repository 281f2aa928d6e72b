SELECT coalesce(name, '*') AS community, coalesce(v, '*') AS video, coalesce(a, '*') AS adult,
       count(*) AS post_count, count(*) FILTER (high) AS high_count,
       high_count / post_count AS high_share
FROM (SELECT community AS name, coalesce(is_video::TEXT, 'unknown') AS v,
             coalesce(over_18::TEXT, 'unknown') AS a, {{high}} AS high
      FROM stored_posts)
GROUP BY CUBE (name, v, a)
HAVING count(*) > 0
