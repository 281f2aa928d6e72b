(SELECT period_name, (SELECT epoch(max(ds) + 1) FROM source_posts) AS period_end, hours * 3600 AS span
 FROM (VALUES ('hour', 1), ('day', 24), ('week', 168), ('month', 720), ('year', 8760), ('all', NULL))
      AS spans(period_name, hours))
