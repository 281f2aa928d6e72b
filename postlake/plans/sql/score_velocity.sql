SELECT id, fetched_at,
       (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER life) / 3600000000 AS hours_elapsed,
       score - lag(score) OVER life AS score_gain,
       num_comments - lag(num_comments) OVER life AS comment_gain,
       score_gain / hours_elapsed AS score_per_hour
FROM (SELECT DISTINCT id, fetched_at, score, num_comments FROM source_posts WHERE score IS NOT NULL)
WINDOW life AS (PARTITION BY id ORDER BY fetched_at)
QUALIFY hours_elapsed IS NOT NULL
