SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
    WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (SELECT * EXCLUDE (exported_at) FROM raw_loans)
