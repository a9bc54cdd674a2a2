WITH changes AS (
    SELECT loan_id, exported_at, loan_status, bad_loan::SMALLINT AS bad_loan,
        try_cast(total_pymnt::VARCHAR AS DECIMAL(14, 2)) AS total_pymnt,
        try_cast(last_pymnt_amnt::VARCHAR AS DECIMAL(14, 2)) AS last_pymnt_amnt
    FROM $closed_loans
), winners AS (
    SELECT * EXCLUDE (exported_at) FROM changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_id
        ORDER BY exported_at DESC NULLS LAST, total_pymnt DESC NULLS LAST,
            last_pymnt_amnt DESC NULLS LAST, bad_loan DESC
    )
), booked AS (
    SELECT loan_id, loan_status, bad_loan, total_pymnt, last_pymnt_amnt FROM loan_applications
)
SELECT winners.*,
    CASE WHEN booked.loan_id IS NULL THEN 'inserted'
        WHEN winners IS DISTINCT FROM booked THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM winners LEFT JOIN booked ON booked.loan_id = winners.loan_id
UNION ALL
SELECT *, 'unchanged' FROM booked ANTI JOIN winners USING (loan_id)
