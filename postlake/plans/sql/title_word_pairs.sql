WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS posts
    FROM (SELECT id, unnest(list_distinct({{words}})) AS word FROM stored_posts))
SELECT a.word AS word_a, b.word AS word_b, count(*) AS pair_posts, a.posts AS posts_a,
       b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT id) FROM uses) / (a.posts * b.posts) AS lift
FROM uses a JOIN uses b ON a.id = b.id AND a.word < b.word
GROUP BY a.word, b.word, a.posts, b.posts
HAVING count(*) >= 5
