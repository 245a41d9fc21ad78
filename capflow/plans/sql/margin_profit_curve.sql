-- include: margin_inputs
SELECT evaluation_date, cumulative_entry_amount, profitable_amount, profit_ratio, profitable_batch_count, total_batch_count
FROM curve
