WITH checks AS (
    SELECT ds, id, extracted_at,
           [{name: 'id', content: id, width: 10, number: NULL},
            {name: 'title', content: title, width: 500, number: NULL},
            {name: 'author', content: author, width: 50, number: NULL},
            {name: 'score', content: NULL, width: NULL, number: score},
            {name: 'num_comments', content: NULL, width: NULL, number: num_comments},
            {name: 'community', content: community, width: 50, number: NULL},
            {name: 'url', content: url, width: 500, number: NULL},
            {name: 'selftext', content: selftext, width: 2000, number: NULL},
            {name: 'extracted_at', content: extracted_at, width: 30, number: NULL}] AS cells
    FROM staged_posts)
SELECT ds, id, extracted_at,
       coalesce(array_to_string([c.name FOR c IN cells IF length(c.content) > c.width
                                 OR c.number NOT BETWEEN -2147483648 AND 2147483647], ','), '')
           AS char_violations,
       coalesce(array_to_string([c.name FOR c IN cells IF strlen(c.content) > c.width
                                 OR c.number NOT BETWEEN -2147483648 AND 2147483647], ','), '')
           AS byte_violations,
       char_violations = '' AS fits
FROM checks
