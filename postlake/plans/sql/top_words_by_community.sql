SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY community) AS word_share
FROM (SELECT community, unnest({{words}}) AS word FROM stored_posts)
GROUP BY community, word
QUALIFY place <= 15
