WITH lags AS (
    SELECT fetched_day, (ds - fetched_day)::INT AS lag_days, count(*) AS sighting_count
    FROM (SELECT ds, make_timestamp(epoch_us(fetched_at))::DATE AS fetched_day FROM source_posts)
    GROUP BY ALL)
SELECT l.*,
       sum(o.sighting_count) FILTER (o.lag_days <= l.lag_days) / sum(o.sighting_count)
           AS share_delivered
FROM lags l JOIN lags o ON l.fetched_day = o.fetched_day
GROUP BY ALL
