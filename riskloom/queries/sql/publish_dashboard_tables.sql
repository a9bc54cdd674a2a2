SELECT 'kpi_summary' AS dataset, count(*) AS row_count FROM $kpi_summary
UNION ALL SELECT 'risk_tier_summary', count(*) FROM $risk_tier_summary
UNION ALL SELECT 'score_distribution', count(*) FROM $score_distribution
UNION ALL SELECT 'decile_analysis', count(*) FROM $decile_analysis
UNION ALL SELECT 'iv_feature_importance', count(*) FROM $iv_feature_importance
UNION ALL SELECT 'grade_analysis', count(*) FROM $grade_analysis
UNION ALL SELECT 'home_ownership_analysis', count(*) FROM $home_ownership_analysis
UNION ALL SELECT 'scored_sample', least(count(*), 50000) FROM scored_loans
