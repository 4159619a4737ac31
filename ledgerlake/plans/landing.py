"""Landing of delivered lines by the column names in their files' headers, with unfit lines set aside.

Reading delivered files by position (:mod:`ledgerlake.sources.csv_feed`) loads reordered columns misplaced and
broken numbers as NULL. Here every line after a header either lands in its feed's Bronze table, each field under its
own name, or is kept unchanged in the feed's quarantine table with a reason. Each feed's lines are read, judged and
written once; both tables become visible together.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType

from ledgerlake.sources.audit import run_ts_literal
from ledgerlake.sources.schemas import FEED_SCHEMAS, FEEDS
from ledgerlake.sources.store import Part, TableStore

SHAPES = {IntegerType(): r"^[+-]?[0-9]+$", DoubleType(): r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"}
QUARANTINE_COLUMNS = ("file_path", "line_no", "reason", "line")
#: A quoted field, from the line's start or a comma on; commas in it part no fields.
QUOTED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


def field_count(line: Column) -> Column:
    """How many fields a line has."""
    bare = F.regexp_replace(line, QUOTED, "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def fields(line: Column, count: int) -> Column:
    """The first `count` fields of a line as texts; empty and missing ones are NULL."""
    names = [f"f{i}" for i in range(count)]
    read = F.from_csv(line, ", ".join(f"{n} string" for n in names), {"quote": '"', "escape": '"', "maxCharsPerColumn": "-1"})
    return F.transform(F.array(*[read[n] for n in names]), lambda field: F.nullif(field, F.lit("")))


def _number(text: Column, kind: DataType) -> Column:
    return F.when(text.rlike(SHAPES[kind]), text.try_cast(kind))


def judged_lines(lines: DataFrame, feed: str, run_ts: datetime | None) -> DataFrame:
    """The lines of one feed's files (file_path, line_no, line) as Bronze rows, with `reason` where a line is unfit.

    reason is the first that applies: bad_header, too_few_fields, too_many_fields, bad_number. Headers and empty
    lines give no row. Unfit lines keep `line` and have no feed columns; landed ones have no `line`.
    """
    schema = FEED_SCHEMAS[feed]
    own = lines.where(F.col("file_path").startswith(f"landing/{feed}/"))
    header = fields(F.col("line"), len(schema))
    names = F.array(*[F.lit(n) for n in schema.names])
    fits = (field_count(F.col("line")) == len(schema)) & (F.size(F.array_intersect(header, names)) == len(schema))
    headers = own.where("line_no = 1").select("file_path", F.when(fits, F.transform(names, lambda n: F.array_position(header, n).cast("int"))).alias("places"))

    body = own.where("line_no != 1 and line != ''").join(headers, "file_path", "left")
    body = body.withColumns({"_n": field_count(F.col("line")), "_fields": fields(F.col("line"), len(schema))})
    texts = {f.name: F.element_at("_fields", F.element_at("places", i + 1)) for i, f in enumerate(schema.fields)}
    values = {f.name: _number(texts[f.name], f.dataType) if f.dataType in SHAPES else texts[f.name] for f in schema.fields}
    broken = F.lit(False)
    for f in schema.fields:
        if f.dataType in SHAPES:
            broken = broken | (texts[f.name].isNotNull() & values[f.name].isNull())
    reason = (
        F.when(F.col("places").isNull(), "bad_header")
        .when(F.col("_n") < len(schema), "too_few_fields")
        .when(F.col("_n") > len(schema), "too_many_fields")
        .when(broken, "bad_number")
    )
    judged = body.withColumn("reason", reason)
    landed = F.col("reason").isNull()
    return judged.select(
        *[F.when(landed, value).alias(name) for name, value in values.items()],
        run_ts_literal(run_ts).alias("_ingested_at"),
        F.col("file_path").alias("_source_file"),
        "file_path",
        "line_no",
        "reason",
        F.when(~landed, F.col("line")).alias("line"),
    )


def quarantine_ingest(lines: DataFrame, store: TableStore, run_ts: datetime | None) -> DataFrame:
    """Replace `bronze_<feed>` and `quarantine_<feed>` of the three feeds with what the delivered lines hold; returns
    all quarantined lines."""
    pending = []
    for feed in FEEDS:
        judged = judged_lines(lines, feed, run_ts)
        bronze = Part(f"bronze_{feed}", F.col("reason").isNull(), (*FEED_SCHEMAS[feed].names, "_ingested_at", "_source_file"))
        aside = Part(f"quarantine_{feed}", F.col("reason").isNotNull(), QUARANTINE_COLUMNS)
        pending.append(store.prepare_parts(judged, [bronze, aside]))
    store.commit(*pending)
    first, *others = [store.read(f"quarantine_{feed}") for feed in FEEDS]
    for other in others:
        first = first.unionByName(other)
    return first
