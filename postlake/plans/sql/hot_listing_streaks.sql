SELECT community, id, min(ds) AS first_ds, max(ds) AS last_ds, count(*)::INT AS streak_days,
       min(listing_rank) AS best_rank, max(score) AS peak_score
FROM (SELECT *, ds - (row_number() OVER (PARTITION BY community, id ORDER BY ds))::INT AS run
      FROM {{hot_listing}})
GROUP BY community, id, run
