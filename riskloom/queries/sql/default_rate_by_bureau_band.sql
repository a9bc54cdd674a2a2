WITH points AS (
    SELECT (fico_range_low + fico_range_high) / 2 AS x, bad_loan FROM $closed_loans
), span AS (
    SELECT if(min(x) < max(x), 0, if(min(x) = 0, 0.001, 0.001 * abs(min(x)))) AS margin,
        min(x) - margin AS low, max(x) + margin AS high, 0.001 * (max(x) - min(x)) AS lead_in
    FROM points HAVING count(x) > 0
), bands AS (
    SELECT band_no,
        if(band_no = 1, low - lead_in, low + (band_no - 1) * ((high - low) / 15)) AS lo,
        if(band_no = 15, high, low + band_no * ((high - low) / 15)) AS hi
    FROM (SELECT *, unnest(generate_series(1, 15))::INT AS band_no FROM span)
)
SELECT band_no, lo, hi, count(x) AS loans, count(*) FILTER (bad_loan = 1) AS defaults,
    avg(bad_loan) AS default_rate
FROM bands LEFT JOIN points ON x > lo AND x <= hi
GROUP BY ALL
