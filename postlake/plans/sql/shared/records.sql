(SELECT ds, community AS folder,
        doc ->> 'id' AS id, doc ->> 'title' AS title, doc ->> 'author' AS author,
        try_cast(doc ->> 'score' AS BIGINT) AS score,
        try_cast(doc ->> 'upvote_ratio' AS DOUBLE) AS upvote_ratio,
        try_cast(doc ->> 'num_comments' AS BIGINT) AS num_comments,
        try_cast(doc ->> 'created_utc' AS DOUBLE) AS created_utc,
        doc ->> 'community' AS community, doc ->> 'url' AS url, doc ->> 'selftext' AS selftext,
        try_cast(doc ->> 'is_video' AS BOOLEAN) AS is_video,
        try_cast(doc ->> 'over_18' AS BOOLEAN) AS over_18,
        try_cast(doc ->> 'stickied' AS BOOLEAN) AS stickied,
        doc ->> 'extracted_at' AS extracted_at
 FROM {{judged_lines}} WHERE is_record)
