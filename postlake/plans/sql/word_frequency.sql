SELECT word, count(*) AS occurrences, count(DISTINCT id) AS post_count
FROM (SELECT id, unnest({{words}}) AS word FROM stored_posts)
GROUP BY word
