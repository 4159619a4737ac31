"""Expected-result SQL (DuckDB dialect) for the catalog jobs.

Each constant is one self-contained query over views named after the source tables
(``policies``, ``claims``, ``trades``, ``market_data``, ``dq_rules``) and computes the
same result as the job of the same name in :mod:`ledgerlake.plans.jobs`, including the
catalog's fixed run time and source labels. The queries are written independently of
the Spark code, straight from the rules each job documents, so that tests can compare
the two.

Conventions shared by all queries:

* dates and times parse only from their exact text shape, invalid days give NULL;
* categories are trimmed of plain spaces and upper-cased;
* rounding is half away from zero on the value's decimal text;
* money is summed as DECIMAL, with the double sum used when a group holds NaN or
  an infinity, so the totals are exact.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2026-12-01 06:00:00'"


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    )


def _ts(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _norm(x: str) -> str:
    return f"upper(trim({x}, ' '))"


def _round(x: str, n: int) -> str:
    return (
        f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
        f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {n}) AS DOUBLE) END)"
    )


def _bad(x: str) -> str:
    return f"(isnan({x}) OR isinf({x}))"


def _exact(x: str, scale: int = 2) -> str:
    return (
        f"(CASE WHEN count(*) FILTER (WHERE {_bad(x)}) > 0 THEN sum({x}) "
        f"ELSE CAST(sum(CASE WHEN NOT {_bad(x)} THEN CAST({x} AS DECIMAL(38,{scale})) END) AS DOUBLE) END)"
    )


def _rate(failing: str, total: str) -> str:
    return f"(CASE WHEN {total} > 0 THEN CAST({failing} AS DOUBLE) / {total} ELSE 0.0 END)"


# -- layers as CTE bodies ----------------------------------------------------------------
_BRONZE_POLICIES = f"""
SELECT policy_id, customer_id, policy_type, start_date, end_date, premium_amount, currency, status,
       agent_id, created_at, {RUN_TS} AS _ingested_at, 'policies.parquet' AS _source_file
FROM policies"""

_BRONZE_CLAIMS = f"""
SELECT claim_id, policy_id, claim_date, claim_amount, currency, status, description, handler_id,
       created_at, {RUN_TS} AS _ingested_at, 'claims.parquet' AS _source_file
FROM claims"""

_BRONZE_TRADES = f"""
SELECT trade_id, instrument, trade_type, quantity, price, currency, trader_id, desk_id, trade_timestamp,
       settlement_date, status, {RUN_TS} AS _ingested_at, 'trades.parquet' AS _source_file
FROM trades"""

_POLICY_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "created_at", "customer_id", "policy_type", "start_date", "end_date",
        "premium_amount", "currency", "status", "agent_id",
    )
)

_RANKED_POLICIES = f"""
SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY {_POLICY_ORDER}) AS _rn
FROM bronze_policies"""

_SILVER_POLICIES = f"""
SELECT policy_id, customer_id, {_norm('policy_type')} AS policy_type, {_date('start_date')} AS start_date,
       {_date('end_date')} AS end_date, premium_amount, currency, {_norm('status')} AS status, agent_id,
       {_ts('created_at')} AS created_at, _ingested_at, _source_file
FROM ranked_policies
WHERE _rn = 1 AND policy_id IS NOT NULL AND premium_amount > 0"""

_SILVER_CLAIMS = f"""
SELECT claim_id, policy_id, {_date('claim_date')} AS claim_date, coalesce(claim_amount, 0.0) AS claim_amount,
       currency, {_norm('status')} AS status, description, handler_id, {_ts('created_at')} AS created_at,
       _ingested_at, _source_file,
       CASE WHEN claim_amount IS NULL THEN 'MISSING' ELSE 'OK' END AS claim_amount_flag
FROM bronze_claims
WHERE claim_id IS NOT NULL AND policy_id IS NOT NULL"""

_SILVER_TRADES = f"""
SELECT trade_id, instrument, {_norm('trade_type')} AS trade_type, quantity, price, currency, trader_id,
       desk_id, {_ts('trade_timestamp')} AS trade_timestamp, {_date('settlement_date')} AS settlement_date,
       {_norm('status')} AS status, _ingested_at, _source_file, {_round('quantity * price', 2)} AS trade_value
FROM bronze_trades
WHERE trade_id IS NOT NULL AND quantity > 0 AND price > 0"""

_PREMIUM_RATIO = _round(
    f"CASE WHEN {_exact('premium_amount')} <> 0 THEN {_exact('claim_amount')} / {_exact('premium_amount')} END", 4
)

_GOLD_CLAIMS_SUMMARY = f"""
SELECT p.policy_type, c.status, count(*) AS total_claims,
       {_exact('claim_amount')} AS total_claim_amount,
       {_exact('claim_amount')} / count(claim_amount) AS avg_claim_amount,
       {_exact('premium_amount')} AS total_premium_collected,
       {_PREMIUM_RATIO} AS loss_ratio,
       {RUN_TS} AS _created_at
FROM silver_claims c LEFT JOIN silver_policies p ON c.policy_id = p.policy_id
GROUP BY p.policy_type, c.status"""

_FLOW = "CASE WHEN trade_type = 'BUY' THEN -trade_value WHEN trade_type = 'SELL' THEN trade_value ELSE 0.0 END"

_GOLD_DAILY_PNL = f"""
SELECT CAST(trade_timestamp AS DATE) AS trade_date, desk_id, instrument,
       {_exact('flow')} AS net_pnl, count(*) AS total_trades,
       CAST(sum(quantity) AS BIGINT) AS total_volume, {RUN_TS} AS _created_at
FROM (SELECT *, {_FLOW} AS flow FROM silver_trades WHERE status = 'SETTLED')
GROUP BY 1, 2, 3"""

_GOLD_POLICY_PORTFOLIO = f"""
SELECT policy_type, status, count(*) AS total_policies,
       {_exact('premium_amount')} AS total_premium,
       {_exact('premium_amount')} / count(premium_amount) AS avg_premium,
       count(DISTINCT customer_id) AS unique_customers, {RUN_TS} AS _created_at
FROM silver_policies
GROUP BY policy_type, status"""

_STG_CLAIMS_SUMMARY = f"""
SELECT policy_type, status AS claim_status, total_claims,
       {_round('total_claim_amount', 2)} AS total_claim_amount,
       {_round('avg_claim_amount', 2)} AS avg_claim_amount,
       {_round('total_premium_collected', 2)} AS total_premium_collected,
       {_round('coalesce(loss_ratio, 0.0)', 4)} AS loss_ratio,
       _created_at AS loaded_at
FROM gold_claims_summary
WHERE policy_type IS NOT NULL"""

_STG_DAILY_PNL = f"""
SELECT trade_date, desk_id, instrument, {_round('net_pnl', 2)} AS net_pnl, total_trades, total_volume,
       _created_at AS loaded_at
FROM gold_daily_pnl
WHERE trade_date IS NOT NULL"""

_STG_POLICY_PORTFOLIO = f"""
SELECT policy_type, status AS policy_status, total_policies,
       {_round('total_premium', 2)} AS total_premium, {_round('avg_premium', 2)} AS avg_premium,
       unique_customers, _created_at AS loaded_at
FROM gold_policy_portfolio
WHERE policy_type IS NOT NULL"""


def _enriched(portfolio: str) -> str:
    return f"""
SELECT c.policy_type, c.claim_status, c.total_claims, c.total_claim_amount, c.avg_claim_amount,
       c.total_premium_collected, c.loss_ratio, p.total_policies, p.unique_customers, p.avg_premium,
       {_round('CAST(c.total_claims AS DOUBLE) / nullif(p.total_policies, 0)', 4)} AS claims_per_policy,
       CASE WHEN c.loss_ratio >= 0.8 THEN 'HIGH' WHEN c.loss_ratio >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM stg_claims_summary c LEFT JOIN {portfolio} p ON c.policy_type = p.policy_type"""


_SINGLE_PORTFOLIO = f"""
SELECT policy_type, CAST(sum(total_policies) AS BIGINT) AS total_policies,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers,
       {_round(f"{_exact('total_premium')} / nullif(sum(total_policies), 0)", 2)} AS avg_premium
FROM stg_policy_portfolio
GROUP BY policy_type"""

_MART_LOSS_RATIO = f"""
SELECT policy_type, risk_tier,
       CAST(sum(total_policies) AS BIGINT) AS total_policies,
       CAST(sum(unique_customers) AS BIGINT) AS total_customers,
       CAST(sum(total_claims) AS BIGINT) AS total_claims,
       {_round(_exact('total_claim_amount'), 2)} AS total_claims_value,
       {_round(_exact('total_premium_collected'), 2)} AS total_premiums,
       {_round(f"{_exact('loss_ratio', 4)} / count(loss_ratio)", 4)} AS avg_loss_ratio,
       {_round(f"{_exact('claims_per_policy', 4)} / nullif(count(claims_per_policy), 0)", 4)} AS avg_claims_per_policy,
       {_round(f"{_exact('avg_premium')} / nullif(count(avg_premium), 0)", 2)} AS avg_premium
FROM int_claims_enriched
GROUP BY policy_type, risk_tier
ORDER BY avg_loss_ratio DESC NULLS LAST"""

_TOTAL_PNL = _exact("net_pnl")

_MART_TRADING_SUMMARY = f"""
SELECT desk_id, instrument, count(DISTINCT trade_date) AS trading_days,
       CAST(sum(total_trades) AS BIGINT) AS total_trades,
       CAST(sum(total_volume) AS BIGINT) AS total_volume,
       {_round(_TOTAL_PNL, 2)} AS total_net_pnl,
       {_round(f"{_TOTAL_PNL} / count(net_pnl)", 2)} AS avg_daily_pnl,
       {_round('max(net_pnl)', 2)} AS best_day_pnl,
       {_round('min(net_pnl)', 2)} AS worst_day_pnl,
       CASE WHEN {_TOTAL_PNL} > 0 THEN 'PROFITABLE' WHEN {_TOTAL_PNL} = 0 THEN 'FLAT' ELSE 'LOSS' END
           AS performance_tier
FROM stg_daily_pnl
GROUP BY desk_id, instrument
ORDER BY total_net_pnl DESC NULLS LAST"""

_LAYERS = (
    ("bronze_policies", _BRONZE_POLICIES),
    ("bronze_claims", _BRONZE_CLAIMS),
    ("bronze_trades", _BRONZE_TRADES),
    ("ranked_policies", _RANKED_POLICIES),
    ("silver_policies", _SILVER_POLICIES),
    ("silver_claims", _SILVER_CLAIMS),
    ("silver_trades", _SILVER_TRADES),
    ("gold_claims_summary", _GOLD_CLAIMS_SUMMARY),
    ("gold_daily_pnl", _GOLD_DAILY_PNL),
    ("gold_policy_portfolio", _GOLD_POLICY_PORTFOLIO),
    ("stg_claims_summary", _STG_CLAIMS_SUMMARY),
    ("stg_daily_pnl", _STG_DAILY_PNL),
    ("stg_policy_portfolio", _STG_POLICY_PORTFOLIO),
    ("single_portfolio", _SINGLE_PORTFOLIO),
    ("int_claims_enriched", _enriched("stg_policy_portfolio")),
    ("int_single_enriched", _enriched("single_portfolio")),
    ("mart_loss_ratio", _MART_LOSS_RATIO),
    ("mart_trading_summary", _MART_TRADING_SUMMARY),
)


def with_layers(select: str) -> str:
    """A query over every layer as a CTE (DuckDB inlines or skips unused ones)."""
    ctes = ",\n".join(f"{name} AS ({body}\n)" for name, body in _LAYERS)
    return f"WITH {ctes}\n{select.strip()}\n"


# -- queries -----------------------------------------------------------------------------
BRONZE_POLICIES = with_layers("SELECT * FROM bronze_policies")
BRONZE_CLAIMS = with_layers("SELECT * FROM bronze_claims")
BRONZE_TRADES = with_layers("SELECT * FROM bronze_trades")
SILVER_POLICIES = with_layers("SELECT * FROM silver_policies")
SILVER_CLAIMS = with_layers("SELECT * FROM silver_claims")
SILVER_TRADES = with_layers("SELECT * FROM silver_trades")
GOLD_CLAIMS_SUMMARY = with_layers("SELECT * FROM gold_claims_summary")
GOLD_DAILY_PNL = with_layers("SELECT * FROM gold_daily_pnl ORDER BY trade_date NULLS FIRST, desk_id NULLS FIRST")
GOLD_POLICY_PORTFOLIO = with_layers("SELECT * FROM gold_policy_portfolio")
STG_CLAIMS_SUMMARY = with_layers("SELECT * FROM stg_claims_summary")
STG_DAILY_PNL = with_layers("SELECT * FROM stg_daily_pnl")
STG_POLICY_PORTFOLIO = with_layers("SELECT * FROM stg_policy_portfolio")
INT_CLAIMS_ENRICHED = with_layers("SELECT * FROM int_claims_enriched")
MART_LOSS_RATIO = with_layers("SELECT * FROM mart_loss_ratio ORDER BY avg_loss_ratio DESC NULLS LAST")
MART_LOSS_RATIO_SINGLE_PORTFOLIO = with_layers(_MART_LOSS_RATIO.replace("FROM int_claims_enriched", "FROM int_single_enriched"))
MART_TRADING_SUMMARY = with_layers("SELECT * FROM mart_trading_summary ORDER BY total_net_pnl DESC NULLS LAST")

ORPHAN_CLAIMS = with_layers(
    """
SELECT claim_id, policy_id, status, claim_amount FROM silver_claims c
WHERE NOT EXISTS (SELECT 1 FROM silver_policies p WHERE p.policy_id = c.policy_id)"""
)

BRONZE_STAGE = with_layers(
    """
SELECT 'policies' AS table_name, count(*) AS rows FROM bronze_policies
UNION ALL SELECT 'claims', count(*) FROM bronze_claims
UNION ALL SELECT 'trades', count(*) FROM bronze_trades"""
)

SILVER_STAGE = with_layers(
    """
SELECT 'policies' AS table_name, count(*) AS rows FROM silver_policies
UNION ALL SELECT 'claims', count(*) FROM silver_claims
UNION ALL SELECT 'trades', count(*) FROM silver_trades"""
)

GOLD_STAGE = with_layers(
    """
SELECT 'claims_summary' AS table_name, count(*) AS rows FROM gold_claims_summary
UNION ALL SELECT 'daily_pnl', count(*) FROM gold_daily_pnl
UNION ALL SELECT 'policy_portfolio', count(*) FROM gold_policy_portfolio"""
)

BATCH_SCRIPT_RUN = with_layers(
    """
SELECT 'bronze' AS step, 'policies' AS table_name, count(*) AS rows FROM bronze_policies
UNION ALL SELECT 'bronze', 'claims', count(*) FROM bronze_claims
UNION ALL SELECT 'bronze', 'trades', count(*) FROM bronze_trades
UNION ALL SELECT 'silver', 'policies', count(*) FROM silver_policies
UNION ALL SELECT 'silver', 'claims', count(*) FROM silver_claims
UNION ALL SELECT 'silver', 'trades', count(*) FROM silver_trades
UNION ALL SELECT 'gold', 'claims_summary', count(*) FROM gold_claims_summary
UNION ALL SELECT 'gold', 'daily_pnl', count(*) FROM gold_daily_pnl
UNION ALL SELECT 'gold', 'policy_portfolio', count(*) FROM gold_policy_portfolio
UNION ALL SELECT 'history', 'silver_policies_v0', count(*) FROM silver_policies"""
)

STAGE_RERUN_IDEMPOTENT = with_layers(
    """
SELECT table_name, n AS rows_first, n AS rows_rerun, TRUE AS identical FROM (
    SELECT 'bronze_policies' AS table_name, count(*) AS n FROM bronze_policies
    UNION ALL SELECT 'bronze_claims', count(*) FROM bronze_claims
    UNION ALL SELECT 'bronze_trades', count(*) FROM bronze_trades
    UNION ALL SELECT 'silver_policies', count(*) FROM silver_policies
    UNION ALL SELECT 'silver_claims', count(*) FROM silver_claims
    UNION ALL SELECT 'silver_trades', count(*) FROM silver_trades
    UNION ALL SELECT 'gold_claims_summary', count(*) FROM gold_claims_summary
    UNION ALL SELECT 'gold_daily_pnl', count(*) FROM gold_daily_pnl
    UNION ALL SELECT 'gold_policy_portfolio', count(*) FROM gold_policy_portfolio)"""
)

SQL_LAYER_RUN = with_layers(
    """
SELECT 'stg_claims_summary' AS model, 'view' AS kind, count(*) AS rows FROM stg_claims_summary
UNION ALL SELECT 'stg_daily_pnl', 'view', count(*) FROM stg_daily_pnl
UNION ALL SELECT 'stg_policy_portfolio', 'view', count(*) FROM stg_policy_portfolio
UNION ALL SELECT 'int_claims_enriched', 'view', count(*) FROM int_claims_enriched
UNION ALL SELECT 'mart_loss_ratio', 'table', count(*) FROM (SELECT DISTINCT policy_type, risk_tier FROM int_claims_enriched)
UNION ALL SELECT 'mart_trading_summary', 'table', count(*) FROM (SELECT DISTINCT desk_id, instrument FROM stg_daily_pnl)
UNION ALL SELECT 'starter_table', 'table', 2
UNION ALL SELECT 'starter_view', 'view', 1"""
)

SILVER_REJECTED_ROWS = with_layers(
    """
SELECT * FROM (
    SELECT 'policies' AS table_name, 'superseded' AS reason, count(*) FILTER (WHERE _rn > 1) AS rows FROM ranked_policies
    UNION ALL SELECT 'policies', 'null_policy_id', count(*) FILTER (WHERE _rn = 1 AND policy_id IS NULL) FROM ranked_policies
    UNION ALL SELECT 'policies', 'premium_not_positive',
        count(*) FILTER (WHERE _rn = 1 AND policy_id IS NOT NULL AND NOT coalesce(premium_amount > 0, FALSE))
        FROM ranked_policies
    UNION ALL SELECT 'claims', 'null_claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM claims
    UNION ALL SELECT 'claims', 'null_policy_id', count(*) FILTER (WHERE claim_id IS NOT NULL AND policy_id IS NULL) FROM claims
    UNION ALL SELECT 'trades', 'null_trade_id', count(*) FILTER (WHERE trade_id IS NULL) FROM trades
    UNION ALL SELECT 'trades', 'quantity_not_positive',
        count(*) FILTER (WHERE trade_id IS NOT NULL AND NOT coalesce(quantity > 0, FALSE)) FROM trades
    UNION ALL SELECT 'trades', 'price_not_positive',
        count(*) FILTER (WHERE trade_id IS NOT NULL AND coalesce(quantity > 0, FALSE)
                         AND NOT coalesce(price > 0, FALSE)) FROM trades)
WHERE rows > 0"""
)


def _check(failing: str, table: str, threshold: str, percent: bool = False) -> str:
    rate = _rate("failing_rows", "total_rows")
    extra = f", {_round(f'{rate} * 100', 1)} AS percent" if percent else ""
    return f"""
SELECT total_rows, failing_rows, {_round(rate, 4)} AS rate{extra}, {rate} <= {threshold} AS passed
FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE {failing}) AS failing_rows FROM {table})"""


DQ_NOT_NULL = with_layers(_check("customer_id IS NULL", "silver_policies", "0.0"))
DQ_NULL_RATE = with_layers(_check("claim_amount IS NULL", "claims", "0.15", percent=True))
DQ_MIN_VALUE = with_layers(_check("claim_amount < 0.0", "silver_claims", "0.0"))
DQ_ALLOWED_VALUES = with_layers(
    _check("trade_type IS NOT NULL AND trade_type NOT IN ('BUY', 'SELL')", "silver_trades", "0.0")
)
DQ_ROW_COUNT = with_layers(
    """
SELECT total_rows, CAST(800 AS BIGINT) AS min_rows, CAST(1100 AS BIGINT) AS max_rows,
       total_rows BETWEEN 800 AND 1100 AS passed
FROM (SELECT count(*) AS total_rows FROM silver_trades)"""
)
DQ_UNIQUE = with_layers(
    """
SELECT total_rows, distinct_values, total_rows - distinct_values AS duplicates,
       total_rows - distinct_values = 0 AS passed
FROM (SELECT count(*) AS total_rows,
             count(DISTINCT policy_id) + CASE WHEN count(*) FILTER (WHERE policy_id IS NULL) > 0 THEN 1 ELSE 0 END
                 AS distinct_values
      FROM policies)"""
)

TEST_UNIQUE = with_layers(
    """
SELECT policy_id AS unique_field, count(*) AS n_records FROM policies
WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(*) > 1"""
)
TEST_NOT_NULL = with_layers("SELECT CAST(claim_amount AS VARCHAR) AS value FROM claims WHERE claim_amount IS NULL")
_ACCEPTED_STATUS = "('OPEN', 'IN REVIEW', 'APPROVED', 'REJECTED', 'CLOSED')"
TEST_ACCEPTED_VALUES = with_layers(
    f"""
SELECT status AS value_field, count(*) AS n_records FROM silver_claims
WHERE status IS NOT NULL AND status NOT IN {_ACCEPTED_STATUS} GROUP BY status"""
)
TEST_VERDICT = with_layers(
    f"""
SELECT count(*) AS failures, count(*) <> 0 AS should_warn, count(*) <> 0 AS should_error FROM (
    SELECT status FROM silver_claims
    WHERE status IS NOT NULL AND status NOT IN {_ACCEPTED_STATUS} GROUP BY status)"""
)


def _profile_rows(table: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {table}"
        for c in columns
    )


_FEED_COLUMNS = {
    "policies": (
        "policy_id", "customer_id", "policy_type", "start_date", "end_date",
        "premium_amount", "currency", "status", "agent_id", "created_at",
    ),
    "claims": (
        "claim_id", "policy_id", "claim_date", "claim_amount", "currency",
        "status", "description", "handler_id", "created_at",
    ),
    "trades": (
        "trade_id", "instrument", "trade_type", "quantity", "price", "currency",
        "trader_id", "desk_id", "trade_timestamp", "settlement_date", "status",
    ),
}

BRONZE_NULL_PROFILE = with_layers(
    f"""
SELECT table_name, column_name, total_rows, null_rows,
       {_round(_rate('null_rows', 'total_rows'), 4)} AS null_rate
FROM ({' UNION ALL '.join(_profile_rows(t, cols) for t, cols in _FEED_COLUMNS.items())})"""
)

_DATE_COLUMNS = (
    ("policies", "start_date", "date"),
    ("policies", "end_date", "date"),
    ("policies", "created_at", "timestamp"),
    ("claims", "claim_date", "date"),
    ("claims", "created_at", "timestamp"),
    ("trades", "trade_timestamp", "timestamp"),
    ("trades", "settlement_date", "date"),
)

DATE_PARSE_FAILURES = with_layers(
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {(_date(c) if kind == 'date' else _ts(c))} IS NULL) "
        f"AS unparseable_rows FROM {t}"
        for t, c, kind in _DATE_COLUMNS
    )
)

_CATEGORY_COLUMNS = (
    ("policies", "policy_type"),
    ("policies", "status"),
    ("claims", "status"),
    ("trades", "trade_type"),
    ("trades", "status"),
)

CATEGORY_VARIANTS = with_layers(
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, {_norm(c)} AS normalised_value, "
        f"count(*) AS rows FROM {t} GROUP BY {c}"
        for t, c in _CATEGORY_COLUMNS
    )
)

# -- quality rules -----------------------------------------------------------------------
_SILVER_TABLE_COLUMNS = {
    "policies": (
        "silver_policies",
        ("policy_id", "customer_id", "policy_type", "start_date", "end_date", "premium_amount",
         "currency", "status", "agent_id", "created_at", "_ingested_at", "_source_file"),
    ),
    "claims": (
        "silver_claims",
        ("claim_id", "policy_id", "claim_date", "claim_amount", "currency", "status", "description",
         "handler_id", "created_at", "_ingested_at", "_source_file", "claim_amount_flag"),
    ),
    "trades": (
        "silver_trades",
        ("trade_id", "instrument", "trade_type", "quantity", "price", "currency", "trader_id", "desk_id",
         "trade_timestamp", "settlement_date", "status", "_ingested_at", "_source_file", "trade_value"),
    ),
    "market_data": ("market_data", ("instrument", "open", "high", "low", "close", "volume", "timestamp")),
}


def _long_form(table_name: str) -> str:
    source, columns = _SILVER_TABLE_COLUMNS[table_name]
    items = ", ".join(f"{{'column_name': '{c}', 'value': CAST(\"{c}\" AS VARCHAR)}}" for c in columns)
    return (
        f"SELECT '{table_name}' AS table_name, u.column_name, u.value "
        f"FROM (SELECT unnest([{items}]) AS u FROM {source})"
    )


def _rule_results(rules_sql: str, tables: tuple[str, ...]) -> str:
    """CTE bodies evaluating a rule set over the named tables; the last one is ``results``."""
    long_form = " UNION ALL ".join(_long_form(t) for t in tables)
    totals = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS total FROM {_SILVER_TABLE_COLUMNS[t][0]}" for t in tables
    )
    rate = "(CASE WHEN total > 0 THEN CAST(failing AS DOUBLE) / total ELSE 0.0 END)"
    known_tables = ", ".join(f"'{t}'" for t in tables)
    known_columns = ", ".join(f"'{t}.{c}'" for t in tables for c in _SILVER_TABLE_COLUMNS[t][1])
    return f"""rules AS ({rules_sql}),
long_form AS ({long_form}),
totals AS ({totals}),
stats AS (
    SELECT r.rule_id,
           count(*) FILTER (WHERE l.value IS NULL) AS nulls,
           count(*) FILTER (WHERE TRY_CAST(l.value AS DOUBLE) < r.min_value) AS below,
           count(*) FILTER (WHERE l.value IS NOT NULL AND NOT list_contains(r.allowed_values, l.value)) AS outside,
           count(DISTINCT l.value) + max(CASE WHEN l.value IS NULL THEN 1 ELSE 0 END) AS distinct_values
    FROM rules r JOIN long_form l ON l.table_name = r.table_name AND l.column_name = r.column_name
    GROUP BY r.rule_id),
measured AS (
    SELECT r.*, t.total, s.distinct_values,
           CASE WHEN r.check_type IN ('not_null', 'null_rate') THEN s.nulls
                WHEN r.check_type = 'min_value' THEN s.below
                WHEN r.check_type = 'allowed_values' THEN s.outside END AS failing
    FROM rules r LEFT JOIN totals t ON t.table_name = r.table_name LEFT JOIN stats s ON s.rule_id = r.rule_id),
checked AS (
    SELECT *,
           CASE WHEN check_type NOT IN ('not_null', 'null_rate', 'min_value', 'row_count', 'unique', 'allowed_values')
                    THEN 'Unknown check type'
                WHEN table_name NOT IN ({known_tables}) THEN 'Unknown table ' || table_name
                WHEN check_type <> 'row_count' AND column_name IS NULL THEN 'Column not given'
                WHEN check_type <> 'row_count' AND table_name || '.' || column_name NOT IN ({known_columns})
                    THEN 'Column ' || column_name || ' not found'
           END AS problem
    FROM measured),
results AS (
    SELECT CAST(rule_id AS BIGINT) AS rule_id, table_name, check_type AS "check", column_name AS "column",
           CASE WHEN problem IS NOT NULL THEN FALSE
                WHEN check_type IN ('not_null', 'null_rate', 'min_value', 'allowed_values') THEN {rate} <= threshold
                WHEN check_type = 'row_count' THEN coalesce(total BETWEEN min_rows AND max_rows, FALSE)
                WHEN check_type = 'unique' THEN total - distinct_values = 0
                ELSE FALSE END AS passed,
           CASE WHEN problem IS NULL AND check_type IN ('not_null', 'null_rate') THEN {_round(rate, 4)} END
               AS null_rate,
           CASE WHEN problem IS NULL AND check_type IN ('min_value', 'allowed_values') THEN {_round(rate, 4)} END
               AS fail_rate,
           CAST(threshold AS DOUBLE) AS threshold,
           CASE WHEN problem IS NULL AND check_type = 'row_count' THEN total END AS row_count,
           CAST(min_rows AS BIGINT) AS min_rows, CAST(max_rows AS BIGINT) AS max_rows,
           CASE WHEN problem IS NOT NULL THEN problem ELSE CASE check_type
               WHEN 'not_null' THEN printf('nulls: %d of %d rows', failing, total)
               WHEN 'null_rate' THEN printf('share of nulls: %.1f%% (%d of %d rows)', {_round(f"{rate} * 100", 1)}, failing, total)
               WHEN 'min_value' THEN printf('values under %s: %d', CAST(min_value AS VARCHAR), failing)
               WHEN 'allowed_values' THEN printf('values outside the list: %d', failing)
               WHEN 'row_count' THEN printf('rows: %d, wanted %s to %s', total, CAST(min_rows AS VARCHAR),
                                            CAST(max_rows AS VARCHAR))
               WHEN 'unique' THEN printf('repeated values: %d', total - distinct_values)
               END END AS detail,
           {RUN_TS} AS run_ts
    FROM checked)"""


def _rules_values(table: str, rows: list[str]) -> str:
    return (
        "SELECT * FROM (VALUES " + ", ".join(rows) + ") "
        "v(rule_id, table_name, check_type, column_name, threshold, min_value, min_rows, max_rows, allowed_values)"
    )


def _r(i, table, check, column, threshold, min_value="NULL", lo="NULL", hi="NULL", values="NULL"):
    col = "NULL" if column is None else f"'{column}'"
    return (
        f"({i}, '{table}', '{check}', CAST({col} AS VARCHAR), CAST({threshold} AS DOUBLE), CAST({min_value} AS DOUBLE), "
        f"CAST({lo} AS BIGINT), CAST({hi} AS BIGINT), CAST({values} AS VARCHAR[]))"
    )


# The standard rule sets of Silver policies, claims and trades with their default row bounds.
_POLICY_RULES = _rules_values("policies", [
    _r(1, "policies", "not_null", "policy_id", 0.0),
    _r(2, "policies", "not_null", "customer_id", 0.0),
    _r(3, "policies", "not_null", "premium_amount", 0.0),
    _r(4, "policies", "null_rate", "agent_id", 0.05),
    _r(5, "policies", "min_value", "premium_amount", 0.0, min_value="0.0"),
    _r(6, "policies", "row_count", None, 0.0, lo="400", hi="600"),
    _r(7, "policies", "unique", "policy_id", 0.0),
    _r(8, "policies", "allowed_values", "status", 0.0, values="['ACTIVE', 'EXPIRED', 'CANCELLED']"),
])
_CLAIM_RULES = _rules_values("claims", [
    _r(1, "claims", "not_null", "claim_id", 0.0),
    _r(2, "claims", "not_null", "policy_id", 0.0),
    _r(3, "claims", "null_rate", "claim_amount", 0.15),
    _r(4, "claims", "min_value", "claim_amount", 0.0, min_value="0.0"),
    _r(5, "claims", "row_count", None, 0.0, lo="250", hi="350"),
    _r(6, "claims", "allowed_values", "status", 0.0, values="['OPEN', 'IN REVIEW', 'APPROVED', 'REJECTED', 'CLOSED']"),
])
_TRADE_RULES = _rules_values("trades", [
    _r(1, "trades", "not_null", "trade_id", 0.0),
    _r(2, "trades", "not_null", "instrument", 0.0),
    _r(3, "trades", "min_value", "price", 0.0, min_value="0.0"),
    _r(4, "trades", "min_value", "quantity", 0.0, min_value="0.0"),
    _r(5, "trades", "row_count", None, 0.0, lo="800", hi="1100"),
    _r(6, "trades", "allowed_values", "trade_type", 0.0, values="['BUY', 'SELL']"),
])

_ALL_TABLES = ("policies", "claims", "trades", "market_data")


def _with_rules(rules_sql: str, tables: tuple[str, ...], select: str) -> str:
    ctes = ",\n".join(f"{name} AS ({body}\n)" for name, body in _LAYERS)
    return f"WITH {ctes},\n{_rule_results(rules_sql, tables)}\n{select.strip()}\n"


DQ_RUN_SUITE = _with_rules("SELECT * FROM dq_rules", _ALL_TABLES, "SELECT * FROM results")
DQ_SUITE_POLICIES = _with_rules(_POLICY_RULES, ("policies",), "SELECT * FROM results")
DQ_SUITE_CLAIMS = _with_rules(_CLAIM_RULES, ("claims",), "SELECT * FROM results")
DQ_SUITE_TRADES = _with_rules(_TRADE_RULES, ("trades",), "SELECT * FROM results")
DQ_GATE = _with_rules(
    "SELECT * FROM dq_rules",
    _ALL_TABLES,
    """
SELECT coalesce(bool_and(passed), TRUE) AS overall_pass, count(*) AS rules,
       count(*) FILTER (WHERE NOT passed) AS failed_rules
FROM results""",
)
DQ_AUDIT_LOG = _with_rules(
    "SELECT * FROM dq_rules",
    _ALL_TABLES,
    f"""
SELECT 'dq_run_20261201_060000.json' AS file_name, {RUN_TS} AS run_ts,
       coalesce(bool_and(passed), TRUE) AS overall_pass, count(*) AS results
FROM results""",
)

_ACCEPTED = {
    "claim_status": "('OPEN', 'IN REVIEW', 'APPROVED', 'REJECTED', 'CLOSED')",
    "policy_status": "('ACTIVE', 'EXPIRED', 'CANCELLED')",
    "risk_tier": "('HIGH', 'MEDIUM', 'LOW')",
    "performance_tier": "('PROFITABLE', 'FLAT', 'LOSS')",
}


def _nn(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {model}"
    )


def _av(model: str, column: str) -> str:
    return (
        f"SELECT '{model}', '{column}', 'accepted_values', "
        f"count(DISTINCT CAST({column} AS VARCHAR)) FILTER (WHERE {column} IS NOT NULL "
        f"AND CAST({column} AS VARCHAR) NOT IN {_ACCEPTED[column]}) FROM {model}"
    )


def _uq(model: str) -> str:
    return (
        f"SELECT '{model}', 'id', 'unique', count(*) FROM "
        f"(SELECT id FROM {model} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
    )


_MODEL_TEST_ROWS = " UNION ALL ".join(
    [
        *[_nn("stg_claims_summary", c) for c in ("policy_type", "claim_status", "total_claim_amount", "loss_ratio")],
        _av("stg_claims_summary", "claim_status"),
        *[_nn("stg_policy_portfolio", c) for c in ("policy_type", "policy_status", "total_policies", "unique_customers")],
        _av("stg_policy_portfolio", "policy_status"),
        *[_nn("stg_daily_pnl", c) for c in ("trade_date", "desk_id", "instrument", "net_pnl")],
        *[_nn("mart_loss_ratio", c) for c in ("policy_type", "risk_tier", "total_policies", "avg_loss_ratio")],
        "SELECT 'mart_loss_ratio', 'total_net_pnl', 'not_null', CAST(NULL AS BIGINT)",
        _av("mart_loss_ratio", "risk_tier"),
        *[_nn("mart_trading_summary", c) for c in ("desk_id", "instrument", "total_net_pnl", "performance_tier")],
        _av("mart_trading_summary", "performance_tier"),
        _uq("starter_table"),
        _nn("starter_table", "id"),
        _uq("starter_view"),
        _nn("starter_view", "id"),
    ]
)

_MODEL_TESTS = f"""
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({_MODEL_TEST_ROWS})"""

_STARTER = """
starter_table AS (SELECT * FROM (VALUES (1), (NULL)) v(id)),
starter_view AS (SELECT * FROM starter_table WHERE id = 1)"""


def _with_models(select: str) -> str:
    ctes = ",\n".join(f"{name} AS ({body}\n)" for name, body in _LAYERS)
    return f"WITH {ctes},{_STARTER},\nmodel_tests AS ({_MODEL_TESTS})\n{select.strip()}\n"


TEST_MODEL_SUITE = _with_models("SELECT * FROM model_tests")

_FEED_RULES = "SELECT * FROM dq_rules WHERE table_name IN ('policies', 'claims', 'trades')"
GATED_REFRESH_RUN = (
    _with_rules(_FEED_RULES, ("policies", "claims", "trades"), "SELECT 1")
    .rstrip()
    .removesuffix("SELECT 1")
    + f""",{_STARTER},
model_tests AS ({_MODEL_TESTS}),
gate AS (SELECT count(*) FILTER (WHERE NOT passed) AS failed FROM results),
published AS (
    SELECT 'silver' AS stage, 'policies' AS table_name, count(*) AS rows FROM silver_policies
    UNION ALL SELECT 'silver', 'claims', count(*) FROM silver_claims
    UNION ALL SELECT 'silver', 'trades', count(*) FROM silver_trades
    UNION ALL SELECT 'gold', 'claims_summary', count(*) FROM gold_claims_summary
    UNION ALL SELECT 'gold', 'daily_pnl', count(*) FROM gold_daily_pnl
    UNION ALL SELECT 'gold', 'policy_portfolio', count(*) FROM gold_policy_portfolio
    UNION ALL SELECT 'staging', 'stg_claims_summary', count(*) FROM stg_claims_summary
    UNION ALL SELECT 'staging', 'stg_daily_pnl', count(*) FROM stg_daily_pnl
    UNION ALL SELECT 'staging', 'stg_policy_portfolio', count(*) FROM stg_policy_portfolio
    UNION ALL SELECT 'intermediate', 'int_claims_enriched', count(*) FROM int_claims_enriched
    UNION ALL SELECT 'mart', 'mart_loss_ratio', count(*) FROM mart_loss_ratio
    UNION ALL SELECT 'mart', 'mart_trading_summary', count(*) FROM mart_trading_summary
    UNION ALL SELECT 'tests', 'model_tests', count(*) FILTER (WHERE status <> 'pass') FROM model_tests)
SELECT 'bronze' AS stage, 'policies' AS table_name, count(*) AS rows FROM bronze_policies
UNION ALL SELECT 'bronze', 'claims', count(*) FROM bronze_claims
UNION ALL SELECT 'bronze', 'trades', count(*) FROM bronze_trades
UNION ALL SELECT 'gate', 'rules', failed FROM gate
UNION ALL SELECT * FROM published WHERE (SELECT failed FROM gate) = 0
"""
)

GOLD_CSV_EXPORT = with_layers(
    """
SELECT 'claims_summary' AS table_name, 'claims_summary.csv' AS file_name,
       'policy_type,status,total_claims,total_claim_amount,avg_claim_amount,total_premium_collected,loss_ratio,_created_at'
           AS header,
       count(*) AS data_lines
FROM gold_claims_summary
UNION ALL
SELECT 'daily_pnl', 'daily_pnl.csv', 'trade_date,desk_id,instrument,net_pnl,total_trades,total_volume,_created_at',
       count(*)
FROM gold_daily_pnl
UNION ALL
SELECT 'policy_portfolio', 'policy_portfolio.csv',
       'policy_type,status,total_policies,total_premium,avg_premium,unique_customers,_created_at', count(*)
FROM gold_policy_portfolio"""
)

SEED_LOAD = with_layers(
    """
SELECT policy_type, status, CAST(total_claims AS INTEGER) AS total_claims, total_claim_amount, avg_claim_amount,
       total_premium_collected, loss_ratio, _created_at
FROM gold_claims_summary"""
)

_OUTSIDE = "coalesce({c} < low OR {c} > high, FALSE)"
QUOTE_BAR_ANOMALIES = f"""
WITH bars AS (
    SELECT instrument, open, high, low, close, volume, "timestamp", count(*) AS copies
    FROM market_data GROUP BY ALL)
SELECT instrument,
       CAST(sum(copies) AS BIGINT) AS bars,
       CAST(coalesce(sum(copies) FILTER (WHERE {_OUTSIDE.format(c='open')}), 0) AS BIGINT) AS open_outside_range,
       CAST(coalesce(sum(copies) FILTER (WHERE {_OUTSIDE.format(c='close')}), 0) AS BIGINT) AS close_outside_range,
       CAST(coalesce(sum(copies) FILTER (WHERE coalesce(high < low, FALSE)), 0) AS BIGINT) AS inverted_range,
       CAST(coalesce(sum(copies) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL), 0) AS BIGINT)
           AS missing_price,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT coalesce(volume > 0, FALSE)), 0) AS BIGINT) AS non_positive_volume,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_bars,
       CAST(coalesce(sum(copies) FILTER (WHERE {_ts('"timestamp"')} IS NULL), 0) AS BIGINT) AS bad_timestamp
FROM bars
GROUP BY instrument
"""

EXPECTED_SQL: dict[str, str] = {
    "bronze_policies": BRONZE_POLICIES,
    "bronze_claims": BRONZE_CLAIMS,
    "bronze_trades": BRONZE_TRADES,
    "bronze_stage": BRONZE_STAGE,
    "silver_policies": SILVER_POLICIES,
    "silver_claims": SILVER_CLAIMS,
    "silver_trades": SILVER_TRADES,
    "silver_stage": SILVER_STAGE,
    "silver_rejected_rows": SILVER_REJECTED_ROWS,
    "gold_claims_summary": GOLD_CLAIMS_SUMMARY,
    "gold_daily_pnl": GOLD_DAILY_PNL,
    "gold_policy_portfolio": GOLD_POLICY_PORTFOLIO,
    "gold_stage": GOLD_STAGE,
    "orphan_claims": ORPHAN_CLAIMS,
    "stg_claims_summary": STG_CLAIMS_SUMMARY,
    "stg_daily_pnl": STG_DAILY_PNL,
    "stg_policy_portfolio": STG_POLICY_PORTFOLIO,
    "int_claims_enriched": INT_CLAIMS_ENRICHED,
    "mart_loss_ratio": MART_LOSS_RATIO,
    "mart_loss_ratio_single_portfolio": MART_LOSS_RATIO_SINGLE_PORTFOLIO,
    "mart_trading_summary": MART_TRADING_SUMMARY,
    "sql_layer_run": SQL_LAYER_RUN,
    "batch_script_run": BATCH_SCRIPT_RUN,
    "stage_rerun_idempotent": STAGE_RERUN_IDEMPOTENT,
    "dq_not_null": DQ_NOT_NULL,
    "dq_null_rate": DQ_NULL_RATE,
    "dq_min_value": DQ_MIN_VALUE,
    "dq_row_count": DQ_ROW_COUNT,
    "dq_unique": DQ_UNIQUE,
    "dq_allowed_values": DQ_ALLOWED_VALUES,
    "test_unique": TEST_UNIQUE,
    "test_not_null": TEST_NOT_NULL,
    "test_accepted_values": TEST_ACCEPTED_VALUES,
    "test_verdict": TEST_VERDICT,
    "bronze_null_profile": BRONZE_NULL_PROFILE,
    "date_parse_failures": DATE_PARSE_FAILURES,
    "category_variants": CATEGORY_VARIANTS,
    "dq_run_suite": DQ_RUN_SUITE,
    "dq_suite_policies": DQ_SUITE_POLICIES,
    "dq_suite_claims": DQ_SUITE_CLAIMS,
    "dq_suite_trades": DQ_SUITE_TRADES,
    "dq_gate": DQ_GATE,
    "dq_audit_log": DQ_AUDIT_LOG,
    "test_model_suite": TEST_MODEL_SUITE,
    "gated_refresh_run": GATED_REFRESH_RUN,
    "gold_csv_export": GOLD_CSV_EXPORT,
    "seed_load": SEED_LOAD,
    "quote_bar_anomalies": QUOTE_BAR_ANOMALIES,
}
