SELECT CASE WHEN DATE '2024-04-07' - ds >= 30 THEN 'archive' ELSE 'live' END AS tier,
       community, ds, payload
FROM raw_lines
