-- One row per raw record of a running loan and saved feature, with its saved bin.
WITH running AS (
    SELECT row_number() OVER () AS row_no, loan_id,
        nullif(regexp_extract(term, '[0-9]+'), '')::DOUBLE AS term,
        CASE WHEN regexp_full_match(replace(int_rate, '%', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN replace(int_rate, '%', '')::DOUBLE END AS int_rate,
        COLUMNS(['dti', 'fico_range_low', 'annual_inc', 'revol_util', 'loan_amnt', 'open_acc'])::DOUBLE
    FROM raw_loans WHERE loan_status = 'Current'
)
SELECT row_no, loan_id, cell.feature, bin_no, coalesce(woe, 0) AS woe
FROM running UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_no, loan_id)))) AS cell
LEFT JOIN scorecard_bins AS bin ON bin.feature = cell.feature AND x >= lo AND x < hi
