(SELECT * REPLACE (coalesce(nullif(author, ''), '[deleted]') AS author,
                   left(coalesce(selftext, ''), 2000) AS selftext),
        {{time_text}} AS extracted_at
 FROM source_posts)
