id, title, author, score::INT AS score, upvote_ratio, num_comments::INT AS num_comments,
created_utc, community, url, selftext, is_video, over_18, stickied,
{{ratio}} AS engagement_ratio, {{high}} AS high_engagement, processed_date, extracted_at
