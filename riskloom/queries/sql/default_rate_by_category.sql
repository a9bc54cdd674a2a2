SELECT feature, category, count(*) AS loans, sum(bad_loan)::BIGINT AS defaults,
    sum(bad_loan) / count(*) AS default_rate,
    rank() OVER (PARTITION BY feature ORDER BY sum(bad_loan) / count(*) DESC)::INT AS sort_rank
FROM $closed_loans UNPIVOT (category FOR feature IN (grade, home_ownership, verification_status, term))
GROUP BY feature, category
