md5(array_to_string(
    [coalesce(part, chr(0)) FOR part IN
        [id, title, author, score::VARCHAR, try_cast(floor(upvote_ratio * 1e6) AS BIGINT)::VARCHAR,
         num_comments::VARCHAR, try_cast(floor(created_utc * 1e6) AS BIGINT)::VARCHAR, community,
         url, selftext, is_video::VARCHAR, over_18::VARCHAR, stickied::VARCHAR, extracted_at]],
    chr(31)))
