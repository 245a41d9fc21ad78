-- include: margin_inputs
, every_bar AS (
    -- One bar per security, day and flag, as for the sample; unknown exchanges form their own key.
    SELECT * FROM bars WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY exchange, security_code, trade_date, adjust_flag
        ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, amount DESC NULLS LAST
    ) = 1
)
SELECT r.trade_date, r.exchange, r.security_code, a.close, r.close AS close_unadjusted, r.volume, r.amount
FROM every_bar r
JOIN every_bar a ON a.exchange IS NOT DISTINCT FROM r.exchange AND a.security_code = r.security_code
                AND a.trade_date = r.trade_date AND a.adjust_flag = '1'
WHERE r.adjust_flag = '3'
