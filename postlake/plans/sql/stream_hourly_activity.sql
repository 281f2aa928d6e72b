SELECT community, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
       count(DISTINCT (id, fetched_at)) AS sighting_count, count(DISTINCT id) AS post_count,
       count(DISTINCT id) FILTER ({{high}}) AS high_count, max(score) AS max_score
FROM source_posts
GROUP BY ALL
