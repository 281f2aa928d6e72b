regexp_replace(lower(title), '[^a-z0-9_ \x09-\x0D]', '', 'g')
