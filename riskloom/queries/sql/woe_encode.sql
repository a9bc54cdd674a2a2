SELECT loan_id,
    max(woe) FILTER (feature = 'int_rate') AS int_rate_woe,
    max(woe) FILTER (feature = 'term') AS term_woe,
    max(woe) FILTER (feature = 'dti') AS dti_woe,
    max(woe) FILTER (feature = 'fico_range_low') AS fico_range_low_woe,
    max(woe) FILTER (feature = 'annual_inc') AS annual_inc_woe,
    max(woe) FILTER (feature = 'revol_util') AS revol_util_woe,
    max(woe) FILTER (feature = 'loan_amnt') AS loan_amnt_woe,
    max(woe) FILTER (feature = 'open_acc') AS open_acc_woe,
    bad_loan
FROM $binned_values
GROUP BY loan_id, bad_loan
