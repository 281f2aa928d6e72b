id, title, author, score, upvote_ratio, num_comments, created_utc, community, url, selftext,
is_video, over_18, stickied, extracted_at
