WITH cells AS (
    SELECT ds,
           unnest(['id', 'title', 'author', 'community', 'url', 'selftext', 'score', 'num_comments'])
               AS column_name,
           unnest([id, title, author, community, url, selftext, score::TEXT, num_comments::TEXT])
               AS content
    FROM source_posts),
sized AS (
    SELECT *, CASE WHEN column_name IN ('score', 'num_comments') THEN content::BIGINT
                   ELSE length(content) END AS size
    FROM cells)
SELECT ds, column_name, count(*) AS row_count, count(*) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count, min(size) AS min_size, max(size) AS max_size
FROM sized
GROUP BY ds, column_name
