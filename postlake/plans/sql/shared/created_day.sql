(DATE '1970-01-01' + (floor(created_utc)::BIGINT // 86400)::INT)
