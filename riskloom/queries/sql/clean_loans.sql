WITH labelled AS $closed_loans
SELECT * FROM $filled_loans
