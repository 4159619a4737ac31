"""Expected-result SQL (DuckDB dialect) for the jobs on markets, positions and policies over time, written
independently of the Spark code; see :mod:`ledgerlake.plans.expected_sql` for the conventions."""

from __future__ import annotations

from ledgerlake.plans.expected_sql import _POLICY_ORDER, _date, _norm, _round, _ts, with_layers


def _valid(x: str) -> str:
    return f"CASE WHEN {x} > 0 AND NOT isnan({x}) THEN {x} END AS {x}"


_QUOTES = f"""
silver_quotes AS (
    SELECT instrument, "time", open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY instrument, "time"
            ORDER BY close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS n
        FROM (SELECT instrument, {_ts('"timestamp"')} AS "time", {_valid('open')}, {_valid('high')}, {_valid('low')}, {_valid('close')},
                     CASE WHEN volume > 0 THEN volume END AS volume
              FROM market_data)
        WHERE instrument IS NOT NULL AND "time" IS NOT NULL)
    WHERE n = 1),
daily_prices AS (
    SELECT CAST("time" AS DATE) AS quote_date, instrument,
           arg_min(open, "time") FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, "time") FILTER (WHERE close IS NOT NULL) AS close,
           CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
    FROM silver_quotes GROUP BY 1, 2)"""


def _also(ctes: str, select: str) -> str:
    """A query over the layers and further CTEs."""
    return with_layers("SELECT 1").rsplit("\nSELECT 1", 1)[0] + f",\n{ctes.strip()}\n{select.strip()}\n"


MARKET_DATA_REFRESH = _also(_QUOTES, "SELECT * FROM daily_prices")

TRADE_QUOTE_CHECK = _also(
    _QUOTES,
    """
SELECT t.trade_id, t.instrument, t.desk_id, t.trade_timestamp, t.price, q."time" AS quote_time, q.close AS quote_close,
       (t.price - q.close) / q.close AS deviation,
       CASE WHEN q.close IS NOT NULL THEN coalesce(t.price < q.low, FALSE) OR coalesce(t.price > q.high, FALSE) END AS outside_range
FROM silver_trades t ASOF LEFT JOIN (SELECT * FROM silver_quotes WHERE close IS NOT NULL) q
  ON t.instrument = q.instrument AND t.trade_timestamp >= q."time\"""",
)

_SETTLED = """
settled AS (SELECT *, CAST(trade_timestamp AS DATE) AS trade_date FROM silver_trades WHERE status = 'SETTLED' AND trade_timestamp IS NOT NULL)"""

DESK_POSITIONS_VALUED = _also(
    f"""{_QUOTES}, {_SETTLED},
pairs AS (SELECT desk_id, instrument, min(trade_date) AS first FROM settled GROUP BY 1, 2),
grid AS (SELECT d.trade_date, p.desk_id, p.instrument FROM pairs p JOIN (SELECT DISTINCT trade_date FROM settled) d ON d.trade_date >= p.first),
held AS (
    SELECT g.trade_date, g.desk_id, g.instrument,
           CAST(coalesce(sum(CASE t.trade_type WHEN 'BUY' THEN t.quantity WHEN 'SELL' THEN -t.quantity ELSE 0 END), 0) AS BIGINT) AS position,
           sum(CASE t.trade_type WHEN 'BUY' THEN -t.trade_value WHEN 'SELL' THEN t.trade_value ELSE 0.0 END) AS cash
    FROM grid g JOIN settled t
      ON t.desk_id IS NOT DISTINCT FROM g.desk_id AND t.instrument IS NOT DISTINCT FROM g.instrument AND t.trade_date <= g.trade_date
    GROUP BY 1, 2, 3),
valued AS (
    SELECT h.*, q.close AS close_price, CASE WHEN position = 0 THEN 0.0 ELSE position * q.close END AS market_value
    FROM held h ASOF LEFT JOIN (SELECT * FROM daily_prices WHERE close IS NOT NULL) q
      ON h.instrument = q.instrument AND h.trade_date >= q.quote_date),
total AS (SELECT *, cash + market_value AS total_pnl, row_number() OVER w AS n FROM valued WINDOW w AS (PARTITION BY desk_id, instrument ORDER BY trade_date))""",
    """
SELECT trade_date, desk_id, instrument, position, cash, close_price, market_value, total_pnl,
       CASE WHEN n = 1 THEN total_pnl ELSE total_pnl - lag(total_pnl) OVER (PARTITION BY desk_id, instrument ORDER BY trade_date) END AS day_pnl
FROM total""",
)

REALISED_TRADING_GAINS = _also(
    f"""{_SETTLED},
placed AS (
    SELECT desk_id, instrument, trade_type, trade_date, price, sum(quantity) OVER w AS last, sum(quantity) OVER w - quantity AS first
    FROM settled WHERE trade_type IN ('BUY', 'SELL')
    WINDOW w AS (PARTITION BY desk_id, instrument, trade_type ORDER BY trade_timestamp, trade_id, price, quantity ROWS UNBOUNDED PRECEDING)),
closed AS (
    SELECT greatest(b.trade_date, s.trade_date) AS close_date, b.desk_id, b.instrument,
           least(b.last, s.last) - greatest(b.first, s.first) AS units, s.price - b.price AS gain
    FROM placed b JOIN placed s
      ON b.trade_type = 'BUY' AND s.trade_type = 'SELL' AND b.desk_id IS NOT DISTINCT FROM s.desk_id
     AND b.instrument IS NOT DISTINCT FROM s.instrument AND b.first < s.last AND s.first < b.last)""",
    """
SELECT close_date, desk_id, instrument, CAST(sum(units) AS BIGINT) AS closed_quantity, sum(units * gain) AS realised_gain
FROM closed GROUP BY 1, 2, 3""",
)

_HISTORY = f"""
versions AS (
    SELECT *, {_ts('created_at')} AS valid_from, row_number() OVER (PARTITION BY policy_id, created_at ORDER BY {_POLICY_ORDER}) AS n
    FROM policies WHERE policy_id IS NOT NULL AND {_ts('created_at')} IS NOT NULL),
policy_history AS (
    SELECT policy_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
           lead(valid_from) OVER w IS NULL AS is_current, customer_id, {_norm('policy_type')} AS policy_type, {_date('start_date')} AS start_date,
           {_date('end_date')} AS end_date, premium_amount, currency, {_norm('status')} AS status, agent_id
    FROM versions WHERE n = 1 WINDOW w AS (PARTITION BY policy_id ORDER BY valid_from))"""

POLICY_HISTORY = _also(_HISTORY, "SELECT * FROM policy_history")

CLAIMS_COVER_CHECK = _also(
    _HISTORY,
    """
SELECT c.claim_id, c.policy_id, c.claim_date, c.claim_amount, h.version, h.status AS policy_status,
       CASE WHEN c.policy_id NOT IN (SELECT policy_id FROM policy_history) THEN 'unknown_policy'
            WHEN c.claim_date IS NULL THEN 'no_claim_date'
            WHEN NOT coalesce(c.claim_date >= h.start_date AND c.claim_date < h.end_date, FALSE) THEN 'outside_cover'
            WHEN h.status = 'CANCELLED' THEN 'cancelled' ELSE 'covered' END AS verdict
FROM silver_claims c ASOF LEFT JOIN policy_history h
  ON c.policy_id = h.policy_id AND CAST(c.claim_date AS TIMESTAMP) + INTERVAL 1 DAY > h.valid_from""",
)

MONTHLY_EARNED_LOSS_RATIO = _also(
    """
covered AS (
    SELECT policy_type, premium_amount, start_date, end_date,
           unnest(CASE WHEN end_date > start_date
                       THEN generate_series(date_trunc('month', start_date)::TIMESTAMP, (end_date - 1)::TIMESTAMP, INTERVAL 1 MONTH)
                       ELSE [NULL::TIMESTAMP] END)::DATE AS month
    FROM silver_policies),
earned AS (
    SELECT policy_type, month, count(*) AS policies,
           sum(CASE WHEN month IS NULL THEN premium_amount
                    ELSE premium_amount * (least(end_date, (month + INTERVAL 1 MONTH)::DATE) - greatest(start_date, month)) / (end_date - start_date) END) AS premium
    FROM covered GROUP BY 1, 2),
incurred AS (
    SELECT p.policy_type, date_trunc('month', c.claim_date)::DATE AS month, count(*) AS claims, sum(c.claim_amount) AS amount
    FROM silver_claims c LEFT JOIN silver_policies p ON c.policy_id = p.policy_id GROUP BY 1, 2)""",
    f"""
SELECT policy_type, month, policies, earned_premium, claims, incurred,
       {_round('CASE WHEN earned_premium <> 0 THEN incurred / earned_premium END', 4)} AS loss_ratio
FROM (SELECT coalesce(e.policy_type, i.policy_type) AS policy_type, coalesce(e.month, i.month) AS month, coalesce(policies, 0) AS policies,
             coalesce(premium, 0.0) AS earned_premium, coalesce(claims, 0) AS claims, coalesce(amount, 0.0) AS incurred
      FROM earned e FULL JOIN incurred i ON e.policy_type IS NOT DISTINCT FROM i.policy_type AND e.month IS NOT DISTINCT FROM i.month)""",
)

CLAIMS_RESERVE_ESTIMATE = _also(
    """
dated AS (
    SELECT p.policy_type, year(claim_date) * 12 + month(claim_date) AS m, year(c.created_at) * 12 + month(c.created_at) AS f, claim_amount,
           date_trunc('month', claim_date)::DATE AS claim_month
    FROM silver_claims c LEFT JOIN silver_policies p ON c.policy_id = p.policy_id
    WHERE claim_date IS NOT NULL AND c.created_at IS NOT NULL),
newest AS (SELECT max(greatest(m, f)) AS v, max(greatest(m, f)) - min(m) AS lags FROM dated),
grown AS (
    SELECT policy_type, k, sum(CASE WHEN greatest(f - m, 0) <= k + 1 THEN claim_amount ELSE 0 END) AS after,
           sum(CASE WHEN greatest(f - m, 0) <= k THEN claim_amount ELSE 0 END) AS before
    FROM dated, newest, (SELECT unnest(range(0, (SELECT lags FROM newest))) AS k) WHERE m + k + 1 <= v GROUP BY 1, 2),
factors AS (SELECT policy_type, k, CASE WHEN abs(before) > 1e-6 THEN after / before ELSE 1.0 END AS factor FROM grown),
reported AS (SELECT policy_type, m, claim_month, count(*) AS claims, sum(claim_amount) AS reported FROM dated GROUP BY 1, 2, 3)""",
    """
SELECT policy_type, claim_month, claims, reported, reported * growth AS ultimate, reported * growth - reported AS reserve
FROM (SELECT r.*, coalesce((SELECT product(factor) FROM factors f, newest WHERE f.policy_type IS NOT DISTINCT FROM r.policy_type AND k >= v - r.m), 1.0) AS growth
      FROM reported r)""",
)

_RAW_FIELDS = """regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""

LANDING_QUARANTINE_INGEST = f"""
WITH feed_columns AS (
    SELECT * FROM (VALUES
        ('policies', ['policy_id', 'customer_id', 'policy_type', 'start_date', 'end_date', 'premium_amount', 'currency', 'status', 'agent_id', 'created_at']),
        ('claims', ['claim_id', 'policy_id', 'claim_date', 'claim_amount', 'currency', 'status', 'description', 'handler_id', 'created_at']),
        ('trades', ['trade_id', 'instrument', 'trade_type', 'quantity', 'price', 'currency', 'trader_id', 'desk_id', 'trade_timestamp', 'settlement_date', 'status'])
    ) t(feed, names)),
raw AS (SELECT file_path, line_no, line, {_RAW_FIELDS} AS fields FROM feed_lines),
body AS (
    SELECT r.*, h.fields AS header, list_sort(h.fields) = list_sort(c.names) AS fits
    FROM raw r JOIN raw h ON h.file_path = r.file_path AND h.line_no = 1 JOIN feed_columns c ON c.feed = split_part(r.file_path, '/', 2)
    WHERE r.line_no <> 1 AND r.line <> ''),
amounts AS (
    SELECT *, trim(fields[list_position(header, 'quantity')], '"') AS whole,
           list_transform(['premium_amount', 'claim_amount', 'price'], lambda x: trim(fields[list_position(header, x)], '"')) AS decimals
    FROM body)
SELECT * FROM (
    SELECT file_path, line_no,
           CASE WHEN NOT fits THEN 'bad_header' WHEN len(fields) < len(header) THEN 'too_few_fields'
                WHEN len(fields) > len(header) THEN 'too_many_fields'
                WHEN (coalesce(whole, '') <> '' AND TRY_CAST(whole AS INTEGER) IS NULL)
                  OR len(list_filter(decimals, lambda x: coalesce(x, '') <> '' AND TRY_CAST(x AS DOUBLE) IS NULL)) > 0 THEN 'bad_number' END AS reason,
           line
    FROM amounts)
WHERE reason IS NOT NULL
"""

EXPECTED_HISTORY_SQL: dict[str, str] = {
    "landing_quarantine_ingest": LANDING_QUARANTINE_INGEST,
    "market_data_refresh": MARKET_DATA_REFRESH,
    "trade_quote_check": TRADE_QUOTE_CHECK,
    "desk_positions_valued": DESK_POSITIONS_VALUED,
    "realised_trading_gains": REALISED_TRADING_GAINS,
    "policy_history": POLICY_HISTORY,
    "claims_cover_check": CLAIMS_COVER_CHECK,
    "monthly_earned_loss_ratio": MONTHLY_EARNED_LOSS_RATIO,
    "claims_reserve_estimate": CLAIMS_RESERVE_ESTIMATE,
}
