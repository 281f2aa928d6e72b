SELECT ds, {{post_fields}}
FROM {{hot_listing}}
WHERE community IN (SELECT community FROM listing_requests)
