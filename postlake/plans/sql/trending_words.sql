WITH counts AS (
    SELECT week_start, word, count(DISTINCT id) AS posts
    FROM (SELECT id, date_trunc('week', {{created_day}})::DATE AS week_start,
                 unnest({{words}}) AS word
          FROM stored_posts)
    GROUP BY ALL),
rising AS (
    SELECT c.week_start, c.word, c.posts AS post_count, coalesce(p.posts, 0) AS prior_count,
           (post_count + 1) / (prior_count + 1) AS rise
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.week_start = c.week_start - 7
    WHERE post_count >= 3 AND post_count > prior_count)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, post_count DESC, word)::INT
           AS place,
       word, post_count, prior_count, rise
FROM rising
QUALIFY place <= 15
