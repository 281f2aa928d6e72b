WITH ranked AS (
    SELECT community, num_comments AS x, score AS y,
           rank() OVER (PARTITION BY community ORDER BY num_comments)
               + count(*) OVER (PARTITION BY community, num_comments) / 2 AS x_rank,
           rank() OVER (PARTITION BY community ORDER BY score)
               + count(*) OVER (PARTITION BY community, score) / 2 AS y_rank
    FROM stored_posts
    WHERE num_comments IS NOT NULL)
SELECT community, count(*) AS post_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y_rank, x_rank) END AS spearman,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM ranked
GROUP BY community
