SELECT community, ds, count(*) AS items_fetched, count(*) // 100 AS full_pages,
       max(fetched_at) AS last_fetched_at,
       (sum(count(*)) OVER (PARTITION BY community ORDER BY ds))::BIGINT AS total_items_fetched
FROM source_posts
GROUP BY community, ds
