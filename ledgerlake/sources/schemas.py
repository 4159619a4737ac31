"""Declared schemas of the three delivered feeds and of the quote table.

Feeds arrive as CSV, so every field is text except the declared numbers; dates and
times stay text until Silver parses them. Columns bind by position, in this order.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POLICY_SCHEMA = _schema(
    ("policy_id", StringType()),
    ("customer_id", StringType()),
    ("policy_type", StringType()),
    ("start_date", StringType()),
    ("end_date", StringType()),
    ("premium_amount", DoubleType()),
    ("currency", StringType()),
    ("status", StringType()),
    ("agent_id", StringType()),
    ("created_at", StringType()),
)

CLAIM_SCHEMA = _schema(
    ("claim_id", StringType()),
    ("policy_id", StringType()),
    ("claim_date", StringType()),
    ("claim_amount", DoubleType()),
    ("currency", StringType()),
    ("status", StringType()),
    ("description", StringType()),
    ("handler_id", StringType()),
    ("created_at", StringType()),
)

TRADE_SCHEMA = _schema(
    ("trade_id", StringType()),
    ("instrument", StringType()),
    ("trade_type", StringType()),
    ("quantity", IntegerType()),
    ("price", DoubleType()),
    ("currency", StringType()),
    ("trader_id", StringType()),
    ("desk_id", StringType()),
    ("trade_timestamp", StringType()),
    ("settlement_date", StringType()),
    ("status", StringType()),
)

MARKET_DATA_SCHEMA = _schema(
    ("instrument", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("timestamp", StringType()),
)

DQ_RULE_SCHEMA = _schema(
    ("rule_id", LongType()),
    ("table_name", StringType()),
    ("check_type", StringType()),
    ("column_name", StringType()),
    ("threshold", DoubleType()),
    ("min_value", DoubleType()),
    ("min_rows", LongType()),
    ("max_rows", LongType()),
    ("allowed_values", ArrayType(StringType())),
)

FEED_SCHEMAS: dict[str, StructType] = {
    "policies": POLICY_SCHEMA,
    "claims": CLAIM_SCHEMA,
    "trades": TRADE_SCHEMA,
}

#: The three delivered feeds in landing order.
FEEDS = ("policies", "claims", "trades")
