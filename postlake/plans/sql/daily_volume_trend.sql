WITH days AS (
    SELECT community, {{created_day}} AS created_day, count(*) AS post_count,
           count(*) FILTER ({{high}}) AS high_count
    FROM stored_posts
    GROUP BY ALL),
weeks AS (
    SELECT d.*, sum(e.post_count * (d.created_day - e.created_day < 7)::INT)::BIGINT AS week_posts,
           sum(e.post_count * (d.created_day - e.created_day >= 7)::INT)::BIGINT AS prior_week_posts
    FROM days d
    JOIN days e ON d.community = e.community AND d.created_day - e.created_day BETWEEN 0 AND 13
    GROUP BY ALL)
SELECT *, (week_posts - prior_week_posts) / nullif(prior_week_posts, 0) AS growth FROM weeks
