WITH closed AS (
    SELECT * EXCLUDE (loan_id, exported_at, bad_loan) FROM $closed_loans
), cells AS (
    SELECT column_name, if(column_type = 'VARCHAR', cell, NULL) AS text,
        if(column_type = 'VARCHAR', NULL, nullif(try_cast(cell AS DOUBLE), 'NaN')) AS x
    FROM (SELECT COLUMNS(*)::VARCHAR FROM closed)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE raw_loans) USING (column_name)
), measured AS (
    SELECT column_name, count(*) - count(text) - count(x) AS missing,
        missing / count(*) AS missing_share, missing_share > 0.4 AS dropped, median(x) AS middle,
        first(text ORDER BY copies DESC, text) AS commonest
    FROM (SELECT *, count(text) OVER (PARTITION BY column_name, text) AS copies FROM cells)
    GROUP BY column_name
)
SELECT column_name, missing, missing_share, dropped,
    if(dropped, NULL, middle) AS fill_number, if(dropped, NULL, commonest) AS fill_text
FROM measured
