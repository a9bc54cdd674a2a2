WITH costs AS (
    SELECT feature, bin_no,
        max(points) FILTER (bin_no IS NOT NULL) OVER (PARTITION BY feature) - points AS points_lost
    FROM $scorecard_points
)
SELECT loan_id, credit_score,
    row_number() OVER (PARTITION BY loan_id ORDER BY points_lost DESC, cell.feature)::INT AS reason_no,
    cell.feature, points_lost
FROM $score_with_saved_model
JOIN $binned_values AS cell USING (loan_id)
JOIN costs ON costs.feature = cell.feature AND costs.bin_no IS NOT DISTINCT FROM cell.bin_no
WHERE credit_score < 660 AND points_lost > 0
QUALIFY reason_no <= 3
