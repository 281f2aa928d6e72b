WITH texts AS (
    SELECT id, fetched_at, unnest(['title', 'author', 'url', 'selftext']) AS field_name,
           unnest([title, nullif(author, '[deleted]'), url, selftext]) AS content
    FROM (SELECT DISTINCT * FROM source_posts)),
steps AS (
    SELECT *, coalesce(content, '') AS new_text, coalesce(lag(content) OVER seen, '') AS old_text,
           lag(fetched_at) OVER seen AS last_unchanged_at
    FROM texts
    WINDOW seen AS (PARTITION BY id, field_name ORDER BY fetched_at))
SELECT id, field_name,
       CASE '' WHEN old_text THEN 'added' WHEN new_text THEN 'removed' ELSE 'edited' END AS change,
       last_unchanged_at, fetched_at AS first_changed_at
FROM steps
WHERE last_unchanged_at IS NOT NULL AND old_text <> new_text
