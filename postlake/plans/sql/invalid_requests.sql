SELECT request_id, community,
       CASE WHEN sort_by NOT IN ('hot', 'new', 'top', 'rising') THEN 'unknown_sort'
            WHEN sort_by = 'top'
                 AND time_period NOT IN ('hour', 'day', 'week', 'month', 'year', 'all')
            THEN 'unknown_period'
            WHEN post_limit < 0 THEN 'negative_limit' END AS problem,
       (SELECT count(DISTINCT id) FROM source_posts p WHERE p.community = r.community)
           AS community_posts
FROM listing_requests r
WHERE problem IS NOT NULL
