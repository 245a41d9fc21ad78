-- include: margin_inputs
SELECT trade_date, all_margin_purchase, sample_margin_purchase, sample_active_count,
       CASE WHEN all_margin_purchase <> 0 THEN sample_margin_purchase / all_margin_purchase END AS sample_coverage
FROM coverage
