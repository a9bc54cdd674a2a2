WITH texts AS (
    SELECT column_name, unnest(['plain', 'percent']) AS reading,
        unnest([cell, replace(cell, '%', '')]) AS text
    FROM raw_loans UNPIVOT INCLUDE NULLS (cell FOR column_name IN (term, int_rate, emp_length))
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN text::DOUBLE END AS x
    FROM texts
)
SELECT column_name, reading, count(*) - count(text) AS missing, count(x) AS converted,
    count(text) - count(x) AS lost, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM numbers
GROUP BY ALL
