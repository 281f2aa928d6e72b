SELECT c.id, c.post_id, p.fetched_at AS seen_at, p.score AS post_score,
       p.num_comments AS post_comments
FROM {{comments}} c
ASOF LEFT JOIN (SELECT DISTINCT id, fetched_at, score, num_comments FROM source_posts) p
  ON c.post_id = p.id AND to_timestamp(c.created_utc) >= p.fetched_at
