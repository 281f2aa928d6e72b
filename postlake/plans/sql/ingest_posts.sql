SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY CASE sort_by WHEN 'top' THEN score END DESC NULLS LAST,
                                   CASE coalesce(sort_by, 'hot')
                                        WHEN 'hot' THEN hot_key
                                        WHEN 'rising' THEN rising_key
                                        WHEN 'new' THEN created_utc END DESC NULLS LAST,
                                   id)::INT AS listing_rank,
       {{post_fields}}
FROM listing_requests
JOIN {{latest_posts}} USING (community)
LEFT JOIN {{periods}} ON period_name = coalesce(time_period, 'day')
WHERE coalesce(sort_by, 'hot') IN ('hot', 'rising', 'new')
   OR sort_by = 'top'
      AND (period_name = 'all' OR created_utc > period_end - span AND created_utc <= period_end)
QUALIFY listing_rank <= coalesce(post_limit, 100)
