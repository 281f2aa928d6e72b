SELECT ancestor AS id, count(*) FILTER (distance = 1) AS direct_replies, count(*) - 1 AS all_replies,
       sum(coalesce(score, 0))::BIGINT AS subtree_score, max(distance)::INT AS levels_below
FROM (SELECT score, unnest(list_reverse(path)) AS ancestor, unnest(range(len(path))) AS distance
      FROM {{rooted_comments}})
GROUP BY ancestor
