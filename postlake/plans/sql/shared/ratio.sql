(score / nullif(num_comments::DOUBLE + 1, 0))
