SELECT community, period_name AS time_period,
       row_number() OVER (PARTITION BY community, period_name
                          ORDER BY score DESC NULLS LAST, id)::INT AS listing_rank,
       id, title, score, created_utc
FROM {{latest_posts}}
JOIN {{periods}}
  ON period_name = 'all' OR created_utc > period_end - span AND created_utc <= period_end
QUALIFY listing_rank <= 100
