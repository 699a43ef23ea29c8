-- Layer feed rollups only.
SELECT * FROM ({{union_feeds}}) WHERE feed <> 'address'
