-- Clean inputs and the fixed sample of the margin study, written plainly for DuckDB over
-- the landed feed tables.  The default sample threshold is 0.8.
WITH
margin_rows AS (
    SELECT ingest_seq, trade_date, exchange,
           CASE WHEN length(security_code) < 6 THEN lpad(security_code, 6, '0') ELSE security_code END AS security_code,
           security_name,
           CASE WHEN isnan(financing_buy_amount) THEN NULL ELSE financing_buy_amount END AS financing_buy_amount
    FROM margin_feed
),
margin AS (
    SELECT trade_date, exchange, security_code, security_name, financing_buy_amount FROM margin_rows
    QUALIFY row_number() OVER (PARTITION BY trade_date, exchange, security_code ORDER BY ingest_seq DESC) = 1
),
master_rows AS (
    SELECT
        CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS security_code,
        CASE lower(split_part(bs_code, '.', 1)) WHEN 'sh' THEN 'SSE' WHEN 'sz' THEN 'SZSE' END AS exchange,
        bs_code,
        code_name AS security_name,
        CASE type WHEN '1' THEN 'stock' WHEN '2' THEN 'index' WHEN '3' THEN 'other'
                  WHEN '4' THEN 'convertible_bond' WHEN '5' THEN 'etf' ELSE 'unknown' END AS security_type,
        TRY_CAST(ipo_date AS DATE) AS ipo_date,
        TRY_CAST(out_date AS DATE) AS out_date,
        status AS listing_status
    FROM (SELECT *, CASE WHEN contains(bs_code, '.') THEN regexp_extract(bs_code, '[^.]*$') ELSE bs_code END AS c FROM security_list)
),
master AS (
    SELECT * FROM master_rows m
    WHERE m.exchange IS NULL OR (
        SELECT count(*) FROM master_rows o WHERE o.exchange = m.exchange AND o.security_code = m.security_code
    ) = 1
),
first_day AS (
    SELECT min(trade_date) AS day FROM margin
),
day_rows AS (
    SELECT * FROM margin WHERE trade_date = (SELECT day FROM first_day) AND financing_buy_amount > 0
),
ranked AS (
    SELECT trade_date, exchange, security_code, security_name, financing_buy_amount,
           row_number() OVER w AS rank,
           sum(financing_buy_amount::DECIMAL(38, 6)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(financing_buy_amount::DECIMAL(38, 6)) OVER () AS day_total
    FROM day_rows
    WINDOW w AS (ORDER BY financing_buy_amount DESC, exchange, security_code)
),
selected AS (
    SELECT trade_date, exchange, security_code, security_name, financing_buy_amount, rank,
           running::DOUBLE AS cumulative_amount,
           running::DOUBLE / day_total::DOUBLE AS cumulative_ratio
    FROM ranked
    WHERE (running - financing_buy_amount::DECIMAL(38, 6))::DOUBLE / day_total::DOUBLE < 0.8
),
typed AS (
    SELECT s.*, coalesce(m.security_type, 'unknown') AS security_type
    FROM selected s LEFT JOIN master m ON m.exchange = s.exchange AND m.security_code = s.security_code
),
sample AS (
    SELECT trade_date, exchange, security_code, security_name, financing_buy_amount, rank, cumulative_amount,
           cumulative_ratio, security_type,
           CASE security_type WHEN 'stock' THEN '股票' WHEN 'etf' THEN 'ETF' WHEN 'convertible_bond' THEN '可转债'
                              WHEN 'index' THEN '指数' WHEN 'unknown' THEN '未匹配' ELSE security_type END AS security_type_name,
           CASE security_type WHEN 'stock' THEN 0 WHEN 'etf' THEN 1 WHEN 'convertible_bond' THEN 2
                              WHEN 'index' THEN 3 WHEN 'unknown' THEN 4 ELSE 5 END::INTEGER AS security_type_order,
           row_number() OVER (PARTITION BY security_type ORDER BY financing_buy_amount DESC, rank) AS type_rank
    FROM typed
),
bars AS (
    SELECT
        CASE lower(split_part(bs_code, '.', 1)) WHEN 'sh' THEN 'SSE' WHEN 'sz' THEN 'SZSE' END AS exchange,
        CASE WHEN length(c) < 6 THEN lpad(c, 6, '0') ELSE c END AS security_code,
        TRY_CAST(trade_date AS DATE) AS trade_date,
        adjust_flag,
        TRY_CAST(NULLIF(trim(close), '') AS DOUBLE) AS close,
        TRY_CAST(NULLIF(trim(volume), '') AS DOUBLE) AS volume,
        TRY_CAST(NULLIF(trim(amount), '') AS DOUBLE) AS amount
    FROM (SELECT *, CASE WHEN contains(bs_code, '.') THEN regexp_extract(bs_code, '[^.]*$') ELSE bs_code END AS c FROM daily_bars)
),
sample_bars AS (
    -- One bar per security, day and flag: repeats collapse, conflicting ones keep the
    -- greatest close, then volume, then amount, with missing values lowest.
    SELECT * FROM bars b
    WHERE (b.exchange, b.security_code) IN (SELECT (exchange, security_code) FROM selected)
    QUALIFY row_number() OVER (
        PARTITION BY exchange, security_code, trade_date, adjust_flag
        ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, amount DESC NULLS LAST
    ) = 1
),
prices AS (
    SELECT r.trade_date, r.exchange, r.security_code, a.close, r.close AS close_unadjusted, r.volume, r.amount
    FROM sample_bars r
    JOIN sample_bars a ON a.exchange = r.exchange AND a.security_code = r.security_code
                      AND a.trade_date = r.trade_date AND a.adjust_flag = '1'
    WHERE r.adjust_flag = '3'
),
entries AS (
    SELECT m.trade_date, m.exchange, m.security_code, m.financing_buy_amount,
           p.amount / p.volume * p.close / p.close_unadjusted AS entry_price
    FROM margin m
    JOIN prices p ON p.trade_date = m.trade_date AND p.exchange = m.exchange AND p.security_code = m.security_code
    WHERE (m.exchange, m.security_code) IN (SELECT (exchange, security_code) FROM selected)
      AND m.financing_buy_amount > 0 AND p.volume > 0 AND p.close_unadjusted > 0
),
marked AS (
    SELECT e.trade_date AS entry_date, e.exchange, e.security_code, p.trade_date AS evaluation_date,
           e.financing_buy_amount, e.entry_price, p.close,
           CASE WHEN e.entry_price <> 0 THEN p.close / e.entry_price - 1 END AS "return",
           coalesce(CASE WHEN e.entry_price = 0 THEN p.close > 0 ELSE p.close / e.entry_price - 1 > 0 END, false) AS profitable
    FROM entries e
    JOIN prices p ON p.exchange = e.exchange AND p.security_code = e.security_code AND p.trade_date >= e.trade_date
),
curve AS (
    SELECT evaluation_date,
           sum(financing_buy_amount) AS cumulative_entry_amount,
           coalesce(sum(financing_buy_amount) FILTER (WHERE profitable), 0.0) AS profitable_amount,
           coalesce(sum(financing_buy_amount) FILTER (WHERE profitable), 0.0) / sum(financing_buy_amount) AS profit_ratio,
           count(*) FILTER (WHERE profitable) AS profitable_batch_count,
           count(*) AS total_batch_count
    FROM marked GROUP BY evaluation_date
),
coverage AS (
    SELECT m.trade_date,
           sum(m.financing_buy_amount::DECIMAL(38, 6))::DOUBLE AS all_margin_purchase,
           coalesce(sum(m.financing_buy_amount::DECIMAL(38, 6)) FILTER (WHERE s.security_code IS NOT NULL), 0)::DOUBLE AS sample_margin_purchase,
           count(DISTINCT m.security_code) FILTER (WHERE s.security_code IS NOT NULL) AS sample_active_count
    FROM margin m
    LEFT JOIN (SELECT DISTINCT exchange, security_code FROM selected) s
      ON s.exchange = m.exchange AND s.security_code = m.security_code
    GROUP BY m.trade_date
)
