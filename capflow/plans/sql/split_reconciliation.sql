-- include: etf_inputs
, pairs AS (
    SELECT fund_code, lag(date) OVER w AS previous_date, date, total_shares / lag(total_shares) OVER w AS share_factor
    FROM shares WINDOW w AS (PARTITION BY fund_code ORDER BY date)
),
compared AS (
    SELECT p.*, b.unit_nav / a.unit_nav AS nav_factor,
           (SELECT product(s.split_ratio) FROM splits s
            WHERE s.fund_code = p.fund_code AND s.split_date > p.previous_date AND s.split_date <= p.date) AS recorded_ratio
    FROM pairs p
    LEFT JOIN navs b ON b.fund_code = p.fund_code AND b.trade_date = p.previous_date
    LEFT JOIN navs a ON a.fund_code = p.fund_code AND a.trade_date = p.date
    WHERE p.previous_date IS NOT NULL
),
judged AS (
    SELECT *, CASE
        WHEN recorded_ratio IS NOT NULL AND nav_factor IS NULL THEN 'unchecked'
        WHEN abs(share_factor - recorded_ratio) <= 0.1::DOUBLE * recorded_ratio AND abs(nav_factor - recorded_ratio) <= 0.1::DOUBLE * recorded_ratio THEN 'confirmed'
        WHEN recorded_ratio IS NOT NULL THEN 'contradicted'
        WHEN abs(share_factor - nav_factor) <= 0.1::DOUBLE * nav_factor
             AND (least(share_factor, nav_factor) >= 1.5 OR greatest(share_factor, nav_factor) <= 1 / 1.5::DOUBLE) THEN 'unrecorded'
    END AS status
    FROM compared
)
SELECT fund_code, previous_date, date, recorded_ratio, share_factor, nav_factor, status FROM judged WHERE status IS NOT NULL
