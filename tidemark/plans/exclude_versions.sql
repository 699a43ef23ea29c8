-- Plan uploads without the excluded versions (a missing version is dropped).
SELECT * FROM plan_uploads WHERE properties['version'] NOT IN ('531', '631', '931')
