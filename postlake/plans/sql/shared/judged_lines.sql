(SELECT *,
        CASE WHEN is_blank THEN NULL
             WHEN doc IS NULL THEN 'not_json'
             WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
             WHEN len(list_filter(
                      ['id', 'title', 'author', 'community', 'url', 'selftext', 'extracted_at'],
                      lambda f: json_type(doc, '$.' || f) NOT IN ('NULL', 'VARCHAR'))) > 0
               OR len(list_filter(
                      ['score', 'num_comments'],
                      lambda f: json_type(doc, '$.' || f) <> 'NULL'
                                AND (json_type(doc, '$.' || f) NOT IN ('BIGINT', 'UBIGINT')
                                     OR try_cast(doc ->> ('$.' || f) AS BIGINT) IS NULL))) > 0
               OR len(list_filter(
                      ['upvote_ratio', 'created_utc'],
                      lambda f: json_type(doc, '$.' || f)
                                NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) > 0
               OR len(list_filter(
                      ['is_video', 'over_18', 'stickied'],
                      lambda f: json_type(doc, '$.' || f) NOT IN ('NULL', 'BOOLEAN'))) > 0
             THEN 'wrong_type' END AS reason,
        NOT is_blank AND reason IS NULL AS is_record
 FROM (SELECT *, regexp_full_match(payload, '[ \t]*') AS is_blank,
              -- DuckDB accepts trailing commas, NaN and Infinity, which standard JSON does not.
              CASE WHEN json_valid(payload) AND NOT regexp_matches(
                        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                   THEN payload END AS doc
       FROM raw_lines))
