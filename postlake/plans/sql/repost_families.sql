WITH RECURSIVE keyed AS (
    SELECT id, 'url:' || url AS link FROM stored_posts WHERE url <> ''
    UNION ALL
    SELECT id, 'title:' || {{clean_title}} FROM stored_posts
    WHERE regexp_matches({{clean_title}}, '[a-z0-9]')),
anchored AS (SELECT id, min(id) OVER (PARTITION BY link) AS anchor FROM keyed QUALIFY id <> anchor),
edges AS (SELECT id AS a, anchor AS b FROM anchored UNION SELECT anchor, id FROM anchored),
reached(id, origin) AS (
    SELECT anchor, anchor FROM anchored
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = id WHERE origin < b),
members AS (SELECT id, min(origin) AS family FROM reached GROUP BY id)
SELECT id, first(id) OVER (PARTITION BY family ORDER BY created_utc, id) AS original_id,
       count(*) OVER (PARTITION BY family) AS family_size,
       count(DISTINCT community) OVER (PARTITION BY family) AS community_count
FROM members JOIN stored_posts USING (id)
