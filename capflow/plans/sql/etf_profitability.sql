-- include: etf_inputs
, per_index AS (
    SELECT r.index_code, r.index_name, r.index_order,
           coalesce(sum(d.estimated_subscription_amount), 0.0) AS subscription_amount,
           coalesce(sum(d.profitable_amount_60_trade_days), 0.0) AS profitable_amount_60_trade_days,
           coalesce(sum(d.profitable_amount_to_date), 0.0) AS profitable_amount_to_date,
           count(d.subscription_date) AS subscription_batches,
           count(d.subscription_date) FILTER (WHERE d.completed_60_trade_days) AS completed_60_trade_day_batches
    FROM universe_definitions r
    LEFT JOIN index_days d ON d.index_code = r.index_code
    WHERE (SELECT breaches FROM universe_breaches) = 0
    GROUP BY r.index_code, r.index_name, r.index_order
),
with_all AS (
    SELECT * FROM per_index
    UNION ALL
    SELECT 'ALL', '总体', 99,
           coalesce(sum(subscription_amount), 0.0), coalesce(sum(profitable_amount_60_trade_days), 0.0),
           coalesce(sum(profitable_amount_to_date), 0.0), coalesce(sum(subscription_batches), 0),
           coalesce(sum(completed_60_trade_day_batches), 0)
    FROM per_index
)
SELECT index_code, index_name, index_order,
       subscription_amount::DOUBLE AS subscription_amount,
       profitable_amount_60_trade_days::DOUBLE AS profitable_amount_60_trade_days,
       profitable_amount_to_date::DOUBLE AS profitable_amount_to_date,
       subscription_batches::BIGINT AS subscription_batches,
       completed_60_trade_day_batches::BIGINT AS completed_60_trade_day_batches,
       CASE WHEN subscription_amount > 0 THEN profitable_amount_60_trade_days / subscription_amount END AS profitable_capital_ratio_60_trade_days,
       CASE WHEN subscription_amount > 0 THEN profitable_amount_to_date / subscription_amount END AS profitable_capital_ratio_to_date
FROM with_all
