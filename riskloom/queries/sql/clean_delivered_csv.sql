WITH labelled AS (
    SELECT serial_id AS loan_id, *, (loan_status = 'Charged Off')::INT AS bad_loan
    FROM $read_loan_csv JOIN $assign_surrogate_keys USING (file_name, line_no)
    WHERE loan_status IN ('Fully Paid', 'Charged Off')
)
SELECT * FROM $filled_loans
