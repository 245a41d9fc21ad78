-- Clean inputs of the ETF subscription study, written plainly for DuckDB over the landed
-- feed tables.  Later files append their own common table expressions and a final SELECT.
WITH
universe_trim AS (
    SELECT
        regexp_replace(index_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS index_code,
        regexp_replace(index_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS index_name,
        TRY_CAST(index_order AS INTEGER) AS index_order,
        regexp_replace(fund_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS fund_code,
        regexp_replace(fund_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS fund_name,
        regexp_replace(tracking_target, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS tracking_target
    FROM fund_index_map
),
universe_definitions AS (
    SELECT DISTINCT index_code, index_name, index_order FROM universe_trim
),
universe_breaches AS (
    SELECT count(*) AS breaches FROM (
        SELECT 1 FROM universe_trim
        WHERE index_code IS NULL OR index_code = '' OR index_name IS NULL OR index_name = ''
           OR index_order IS NULL OR fund_code IS NULL OR fund_code = '' OR fund_name IS NULL
           OR fund_name = '' OR tracking_target IS NULL OR tracking_target = ''
        UNION ALL
        SELECT 1 FROM universe_trim WHERE NOT regexp_full_match(fund_code, '[0-9]{6}')
        UNION ALL
        SELECT 1 FROM universe_trim GROUP BY fund_code HAVING count(*) > 1
        UNION ALL
        SELECT 1 FROM universe_definitions GROUP BY index_code HAVING count(*) > 1
        UNION ALL
        SELECT 1 FROM universe_definitions GROUP BY index_name HAVING count(*) > 1
        UNION ALL
        SELECT 1 FROM universe_definitions GROUP BY index_order HAVING count(*) > 1
        UNION ALL
        SELECT 1 WHERE (SELECT count(*) FROM universe_trim) = 0
    )
),
universe AS (
    SELECT * FROM universe_trim WHERE (SELECT breaches FROM universe_breaches) = 0
),
share_rows AS (
    SELECT
        ingest_seq,
        exchange,
        CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS fund_code,
        fund_name,
        stat_date AS date,
        CASE WHEN isnan(total_shares) THEN NULL ELSE total_shares END AS total_shares
    FROM (
        SELECT *, regexp_replace(regexp_replace(fund_code, '\.0$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS c
        FROM etf_share_feed
    )
),
shares_latest AS (
    SELECT * FROM share_rows
    WHERE date IS NOT NULL AND (total_shares IS NULL OR total_shares <> 0)
    QUALIFY row_number() OVER (PARTITION BY fund_code, date ORDER BY ingest_seq DESC) = 1
),
shares AS (
    SELECT fund_code, exchange, fund_name, date, total_shares FROM shares_latest WHERE total_shares > 0
),
nav_rows AS (
    SELECT
        ingest_seq,
        CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS fund_code,
        trade_date,
        CASE WHEN isnan(unit_nav) THEN NULL ELSE unit_nav END AS unit_nav,
        CASE WHEN isnan(daily_return_pct) THEN NULL ELSE daily_return_pct END AS daily_return_pct
    FROM (
        SELECT *, regexp_replace(regexp_replace(fund_code, '\.0$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS c
        FROM etf_nav_feed
    )
),
navs AS (
    SELECT fund_code, trade_date, unit_nav, daily_return_pct FROM (
        SELECT * FROM nav_rows
        WHERE unit_nav IS NOT NULL AND trade_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY fund_code, trade_date ORDER BY ingest_seq DESC) = 1
    )
    WHERE unit_nav > 0
),
split_rows AS (
    SELECT
        CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS fund_code,
        split_date,
        split_type,
        split_ratio_text,
        CASE WHEN regexp_full_match(split_ratio_text, '\s*1\s*:\s*\d+(?:\.\d+)?\s*')
             THEN TRY_CAST(regexp_extract(split_ratio_text, '^\s*1\s*:\s*(\d+(?:\.\d+)?)\s*$', 1) AS DOUBLE)
        END AS split_ratio
    FROM (
        SELECT *, regexp_replace(regexp_replace(fund_code, '\.0$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS c
        FROM etf_split_feed
    )
),
splits AS (
    SELECT DISTINCT fund_code, split_date, split_type, split_ratio FROM split_rows WHERE split_ratio > 0
),
dividend_rows AS (
    SELECT DISTINCT
        CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS fund_code,
        record_date,
        ex_date,
        CASE WHEN isnan(cash_dividend_per_share) THEN NULL ELSE cash_dividend_per_share END AS cash_dividend_per_share,
        payment_date
    FROM (
        SELECT *, regexp_replace(regexp_replace(fund_code, '\.0$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS c
        FROM etf_dividend_feed
    )
    WHERE CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END IN (
        SELECT regexp_replace(fund_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FROM fund_index_map
    )
),
dividend_valid AS (
    SELECT * FROM dividend_rows
    WHERE record_date IS NOT NULL AND ex_date IS NOT NULL AND cash_dividend_per_share > 0
),
dividends AS (
    SELECT v.* FROM dividend_valid v
    WHERE NOT EXISTS (
        SELECT 1 FROM dividend_valid o
        WHERE o.fund_code = v.fund_code AND o.record_date = v.record_date AND o.ex_date = v.ex_date
          AND o.payment_date IS NOT DISTINCT FROM v.payment_date
          AND o.cash_dividend_per_share <> v.cash_dividend_per_share
    )
),
as_of AS (
    SELECT max(trade_date) AS as_of_date FROM (
        SELECT trade_date FROM navs
        WHERE fund_code IN (SELECT fund_code FROM universe)
        GROUP BY trade_date
        HAVING count(DISTINCT fund_code) = (SELECT count(DISTINCT fund_code) FROM universe)
    )
),
cut AS (
    SELECT fund_code, date, total_shares FROM shares
    WHERE fund_code IN (SELECT fund_code FROM universe) AND date <= (SELECT as_of_date FROM as_of)
),
share_bounds AS (
    SELECT fund_code, min(date) AS first_date, max(date) AS last_date FROM cut GROUP BY fund_code
),
combined_splits AS (
    SELECT s.fund_code, s.split_date,
           string_agg(DISTINCT s.split_type, '、' ORDER BY s.split_type) AS split_type,
           product(s.split_ratio) AS split_ratio,
           min(b.first_date) AS first_date
    FROM splits s JOIN share_bounds b ON b.fund_code = s.fund_code
    WHERE s.split_date BETWEEN b.first_date AND b.last_date
    GROUP BY s.fund_code, s.split_date
),
misaligned_splits AS (
    SELECT fund_code, split_date, 'no_share_row' AS problem FROM combined_splits cs
    WHERE NOT EXISTS (SELECT 1 FROM cut c WHERE c.fund_code = cs.fund_code AND c.date = cs.split_date)
    UNION ALL
    SELECT fund_code, split_date, 'first_row' AS problem FROM combined_splits WHERE split_date = first_date
),
flows AS (
    SELECT c.fund_code, c.date, c.total_shares,
           lag(c.total_shares) OVER (PARTITION BY c.fund_code ORDER BY c.date) AS previous_total_shares,
           cs.split_date, cs.split_type, cs.split_ratio
    FROM cut c LEFT JOIN combined_splits cs ON cs.fund_code = c.fund_code AND cs.split_date = c.date
),
net AS (
    SELECT fund_code, date, total_shares, previous_total_shares, split_ratio, split_date, split_type,
           total_shares - previous_total_shares AS unadjusted_share_change,
           total_shares - previous_total_shares * coalesce(split_ratio, 1.0::DOUBLE) AS net_subscription_shares
    FROM flows
),
timeline AS (
    SELECT fund_code, trade_date, unit_nav,
           row_number() OVER (PARTITION BY fund_code ORDER BY trade_date) - 1 AS nav_position
    FROM navs
    WHERE fund_code IN (SELECT fund_code FROM universe) AND trade_date <= (SELECT as_of_date FROM as_of)
),
as_of_rows AS (
    SELECT fund_code, nav_position AS as_of_position, unit_nav AS as_of_unit_nav
    FROM timeline WHERE trade_date = (SELECT as_of_date FROM as_of)
),
entered AS (
    SELECT n.fund_code, n.date AS subscription_date, n.net_subscription_shares,
           e.unit_nav AS entry_unit_nav, e.nav_position AS entry_position,
           a.as_of_position, a.as_of_unit_nav,
           e.nav_position + 60 <= a.as_of_position AS completed_60_trade_days
    FROM net n
    JOIN timeline e ON e.fund_code = n.fund_code AND e.trade_date = n.date
    JOIN as_of_rows a ON a.fund_code = n.fund_code
    WHERE n.net_subscription_shares > 0
),
horizon AS (
    SELECT b.*, t.trade_date AS return_60_date, t.unit_nav AS return_60_unit_nav
    FROM entered b
    JOIN timeline t ON t.fund_code = b.fund_code
     AND t.nav_position = CASE WHEN b.completed_60_trade_days THEN b.entry_position + 60 ELSE b.as_of_position END
),
with_cash AS (
    SELECT h.*, (SELECT as_of_date FROM as_of) AS as_of_date,
           coalesce((SELECT sum(d.cash_dividend_per_share) FROM dividends d
                     WHERE d.fund_code = h.fund_code AND h.subscription_date < d.record_date
                       AND d.payment_date <= h.return_60_date), 0.0::DOUBLE) AS cash_dividend_per_share_60_trade_days,
           coalesce((SELECT sum(d.cash_dividend_per_share) FROM dividends d
                     WHERE d.fund_code = h.fund_code AND h.subscription_date < d.record_date
                       AND d.payment_date <= (SELECT as_of_date FROM as_of)), 0.0::DOUBLE) AS cash_dividend_per_share_to_date
    FROM horizon h
),
batches AS (
    SELECT w.fund_code, w.subscription_date, u.index_code, u.index_name, u.index_order, u.fund_name,
           w.net_subscription_shares, w.entry_unit_nav, w.as_of_date, w.as_of_unit_nav,
           w.return_60_date, w.return_60_unit_nav, w.completed_60_trade_days,
           w.net_subscription_shares * w.entry_unit_nav AS estimated_subscription_amount,
           w.cash_dividend_per_share_60_trade_days, w.cash_dividend_per_share_to_date,
           (w.return_60_unit_nav + w.cash_dividend_per_share_60_trade_days - w.entry_unit_nav) / w.entry_unit_nav AS return_60_trade_days,
           (w.as_of_unit_nav + w.cash_dividend_per_share_to_date - w.entry_unit_nav) / w.entry_unit_nav AS return_to_date
    FROM with_cash w JOIN universe u ON u.fund_code = w.fund_code
),
valued AS (
    SELECT *,
           return_60_trade_days > 0 AS profitable_60_trade_days,
           return_to_date > 0 AS profitable_to_date,
           CASE WHEN return_60_trade_days > 0 THEN estimated_subscription_amount ELSE 0.0::DOUBLE END AS profitable_amount_60_trade_days,
           CASE WHEN return_to_date > 0 THEN estimated_subscription_amount ELSE 0.0::DOUBLE END AS profitable_amount_to_date,
           estimated_subscription_amount * return_60_trade_days AS weighted_return_60_trade_days,
           estimated_subscription_amount * return_to_date AS weighted_return_to_date
    FROM batches
),
index_days AS (
    SELECT index_code, index_name, index_order, subscription_date,
           sum(estimated_subscription_amount) AS estimated_subscription_amount,
           sum(profitable_amount_60_trade_days) AS profitable_amount_60_trade_days,
           sum(profitable_amount_to_date) AS profitable_amount_to_date,
           sum(weighted_return_60_trade_days) AS weighted_sum_60,
           sum(weighted_return_to_date) AS weighted_sum_to_date,
           bool_and(completed_60_trade_days) AS completed_60_trade_days
    FROM valued GROUP BY index_code, index_name, index_order, subscription_date
)
