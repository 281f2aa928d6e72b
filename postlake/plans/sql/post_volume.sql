SELECT community, count(*) AS post_count, count(*) / sum(count(*)) OVER () AS post_share,
       rank() OVER (ORDER BY count(*) DESC)::INT AS volume_rank
FROM stored_posts
GROUP BY community
