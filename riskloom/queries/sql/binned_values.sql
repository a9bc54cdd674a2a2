-- One row per booked loan and saved feature, with its saved bin, which is null for a missing value.
SELECT cell.*, bin_no, coalesce(woe, 0) AS woe
FROM $loan_values AS cell
LEFT JOIN scorecard_bins AS bin ON bin.feature = cell.feature AND x >= lo AND x < hi
WHERE cell.feature IN (SELECT feature FROM scorecard_bins)
