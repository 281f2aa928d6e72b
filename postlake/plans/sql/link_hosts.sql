WITH links AS (
    SELECT *, regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1) AS authority,
           lower(split_part(split_part(authority, '@', -1), ':', 1)) AS name
    FROM stored_posts)
SELECT coalesce(nullif(regexp_replace(name, '^www\.', ''), ''), '(none)') AS host,
       count(*) AS post_count, count(DISTINCT community) AS community_count,
       avg(score) AS mean_score, count(*) FILTER ({{high}}) AS high_count
FROM links
GROUP BY ALL
