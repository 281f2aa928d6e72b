WITH placed AS (
    SELECT id, community, score, count(*) OVER (PARTITION BY community) AS n,
           row_number() OVER by_score AS place, rank() OVER by_score - 1 AS below
    FROM stored_posts
    WINDOW by_score AS (PARTITION BY community ORDER BY score)),
quartiles AS (
    SELECT community, max(score) FILTER (place = ceil(n / 4)) AS q1,
           max(score) FILTER (place = ceil(3 * n / 4)) AS q3
    FROM placed
    GROUP BY community)
SELECT id, community, score, q1, q3, below / n AS share_below
FROM placed JOIN quartiles USING (community)
WHERE score > q3 + 3 * (q3::BIGINT - q1)
