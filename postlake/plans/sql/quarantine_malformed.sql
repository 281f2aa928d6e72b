SELECT line_id, community, ds, reason, payload FROM {{judged_lines}} WHERE reason IS NOT NULL
