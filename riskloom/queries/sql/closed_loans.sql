-- The raw rows whose outcome is known, with their label.
SELECT *, (loan_status = 'Charged Off')::INT AS bad_loan
FROM raw_loans
WHERE loan_status IN ('Fully Paid', 'Charged Off')
