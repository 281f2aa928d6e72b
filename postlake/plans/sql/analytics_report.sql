SELECT 'volume' AS report_part, row_number() OVER (ORDER BY count(*) DESC, community)::INT AS place,
       community AS label, count(*) AS amount
FROM stored_posts GROUP BY community
UNION ALL
SELECT 'engagement', 1, 'high', count(*) FROM stored_posts WHERE {{high}}
UNION ALL
SELECT 'engagement', 2, 'all', count(*) FROM stored_posts
UNION ALL
SELECT 'high_post', row_number() OVER (ORDER BY {{ratio}} DESC, id)::INT AS place, id, score
FROM stored_posts WHERE {{high}} QUALIFY place <= 10
UNION ALL
SELECT 'word', row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, word, count(*)
FROM (SELECT unnest({{words}}) AS word FROM stored_posts) GROUP BY word QUALIFY place <= 15
