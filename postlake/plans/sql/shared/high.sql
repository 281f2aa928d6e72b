coalesce({{ratio}} > 10, false)
