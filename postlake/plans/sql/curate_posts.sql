SELECT ds, {{post_fields}}, to_timestamp(created_utc) AS created_ts, {{clean_title}} AS title_clean,
       {{ratio}} AS engagement_ratio, {{high}} AS high_engagement, DATE '2024-03-20' AS processed_date
FROM {{records}}
WHERE score >= 0 AND created_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ds, id
                           ORDER BY extracted_at DESC NULLS LAST, score DESC, {{post_fields}}) = 1
