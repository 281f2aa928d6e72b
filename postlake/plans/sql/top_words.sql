SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, word, count(*) AS occurrences
FROM (SELECT unnest({{words}}) AS word FROM stored_posts)
GROUP BY word
QUALIFY place <= 15
