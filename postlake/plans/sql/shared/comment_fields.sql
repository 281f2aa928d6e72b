id, post_id, author, body, score, created_utc, is_submitter, stickied, extracted_at
