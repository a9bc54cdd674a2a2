SELECT feature, iv AS information_value, rank() OVER (ORDER BY iv DESC)::INT AS sort_rank
FROM $binning_table
WHERE bin_label = 'Totals' AND iv > 0.10
