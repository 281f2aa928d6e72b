SELECT community, count(DISTINCT id) AS post_count,
       count(DISTINCT id) FILTER (listed) AS listed_count,
       count(DISTINCT id) FILTER ({{high}}) AS high_count,
       count(DISTINCT id) FILTER (listed AND {{high}}) AS listed_high_count,
       listed_count / post_count AS coverage
FROM source_posts
LEFT JOIN (SELECT DISTINCT community, id, true AS listed FROM {{hot_listing}}) USING (community, id)
GROUP BY community
