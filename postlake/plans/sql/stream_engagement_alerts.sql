WITH usable AS (
    SELECT *, first(fetched_at) OVER newest AS last_seen_at, first({{high}}) OVER newest AS still_high
    FROM source_posts
    WHERE score >= 0 AND created_utc IS NOT NULL
    WINDOW newest AS (PARTITION BY id ORDER BY fetched_at DESC))
SELECT id, community, fetched_at AS first_high_at, {{ratio}} AS engagement_ratio, last_seen_at,
       still_high
FROM usable
WHERE {{high}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
