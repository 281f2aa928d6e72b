WITH members AS (
    SELECT community, author, count(*) OVER (PARTITION BY community) AS authors
    FROM stored_posts
    WHERE author NOT IN ('', '[deleted]')
    GROUP BY community, author)
SELECT a.community AS community_a, b.community AS community_b, count(*) AS shared_authors,
       a.authors AS authors_a, b.authors AS authors_b,
       count(*) / (a.authors + b.authors - count(*)) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.community < b.community
GROUP BY a.community, b.community, a.authors, b.authors
