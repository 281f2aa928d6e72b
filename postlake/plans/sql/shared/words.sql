list_filter(regexp_extract_all(lower(title), '[\p{L}\p{N}_]+'),
            lambda run: regexp_full_match(run, '[a-z]{3,}'))
