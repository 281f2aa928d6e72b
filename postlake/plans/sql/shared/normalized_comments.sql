(SELECT * REPLACE (coalesce(nullif(author, ''), '[deleted]') AS author,
                   left(coalesce(body, ''), 1000) AS body),
        {{time_text}} AS extracted_at
 FROM source_comments WHERE NOT is_stub)
