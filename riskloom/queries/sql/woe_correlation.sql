WITH cells AS $binned_values
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.woe, b.woe), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (loan_id)
GROUP BY ALL
