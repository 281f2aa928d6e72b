WITH posts AS (
    SELECT * FROM source_posts
    WHERE title IS NOT NULL AND created_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1),
windowed AS (
    SELECT title, to_timestamp((floor(created_utc)::BIGINT // 21600 - unnest(range(4))) * 21600)
                      AS window_start
    FROM posts)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS occurrences
FROM (SELECT window_start, unnest({{words}}) AS word FROM windowed)
GROUP BY window_start, word
QUALIFY place <= 15
