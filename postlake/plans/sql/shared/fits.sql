(NOT coalesce(length(id) > 10 OR length(title) > 500 OR length(author) > 50
              OR length(community) > 50 OR length(url) > 500 OR length(selftext) > 2000
              OR length(extracted_at) > 30
              OR score NOT BETWEEN -2147483648 AND 2147483647
              OR num_comments NOT BETWEEN -2147483648 AND 2147483647, false))
