"""A versioned table store on plain Parquet.

Every overwrite of a table writes a new directory ``<root>/<table>/v<n>-<attempt>`` and,
only after Spark's job commit succeeded, appends one row to the store's commit log
``<root>/_commits`` naming that directory. Readers resolve a table through the log, so

* the current contents are the newest committed version,
* every earlier version stays readable by number (time travel by version),
* a write that is stopped half-way never becomes visible: its directory is not in
  the log, and the next attempt writes a directory of its own, which makes stage
  retries idempotent. Nothing is ever deleted or overwritten in place.

A keyed table can also be changed by merges (:meth:`TableStore.prepare_merge`). A merge
writes only the rows that it brings, and readers see the newest row of each key. Once
the rows merged since the last whole write are as many as the rows of that write, the
next merge writes the whole table again. So the work of all merges together grows with
the rows merged, not with table size times the number of merges.

Row counts are taken while writing with ``DataFrame.observe``, so reporting "rows
written" does not run the plan a second time. The store assumes one writer per table
at a time; it is not a transaction log for concurrent writers.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerlake.operators.dedup import latest_per_key

_LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", LongType(), False),
        StructField("rows", LongType(), True),
        StructField("schema_json", StringType(), False),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampType(), False),
        # Set for merges only: the table's key, and the version that last wrote the whole table.
        StructField("merge_key", StringType(), True),
        StructField("base_version", LongType(), True),
    ]
)

#: Columns of merged rows that readers don't see: what makes a row newer than others of its key, and
#: whether the key is absent from the table while this row is its newest.
MERGE_ORDER = "_merge_order"
MERGE_DELETED = "_merge_deleted"

#: Merges after which the whole table is written again however small they were, so that a read opens few folders.
MAX_MERGES = 64


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one table write; ``rows`` counts the rows written (for a merge, not the whole table's)."""

    table_name: str
    accepted: bool
    version: int | None
    rows: int | None
    reason: str | None = None


@dataclass(frozen=True)
class PendingWrites:
    """Table versions that are written but not yet visible to readers of the store."""

    results: list[WriteResult]
    records: list[tuple]
    frames: dict[str, DataFrame]


@dataclass(frozen=True)
class Part:
    """The rows of a DataFrame that belong to one table, and the columns that it takes."""

    table_name: str
    rows: Column
    columns: tuple[str, ...]


class SchemaMismatch(ValueError):
    """Raised by :meth:`TableStore.write` with ``check_schema=True`` and ``strict=True``, and by merges."""


def schema_conflicts(stored: StructType, incoming: StructType) -> list[str]:
    """Differences that make ``incoming`` unacceptable for a table stored as ``stored``.

    Column names compare case-sensitively and in any order; each column's type must be
    equal. Nullability is not compared.
    """
    have = {f.name: f.dataType for f in stored.fields}
    new = {f.name: f.dataType for f in incoming.fields}
    problems = [f"missing column {n}" for n in have if n not in new]
    problems += [f"unexpected column {n}" for n in new if n not in have]
    problems += [
        f"column {n} has type {new[n].simpleString()}, table has {have[n].simpleString()}"
        for n in have
        if n in new and have[n] != new[n]
    ]
    return problems


class TableStore:
    """Versioned Parquet tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str, *, fresh: bool = False):
        """Open the store at ``root``; ``fresh=True`` declares a folder the caller just
        created, so the (empty) commit log need not be read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: list[dict] | None = [] if fresh else None

    # -- paths and log ---------------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, table_name: str, version: int) -> str:
        """Folder holding a committed version (the attempt that was committed); for a merge, the rows it wrote."""
        entry = self._entry(table_name, version)
        if entry is None:
            raise KeyError(f"table {table_name!r} has no committed version {version} in {self.root}")
        return entry["path"]

    def _attempt_path(self, table_name: str, version: int) -> str:
        return f"{self.root}/{table_name}/v{version}-{uuid.uuid4().hex[:12]}"

    def _entries(self) -> list[dict]:
        """Committed log entries; loaded once per store object, then kept current by
        this object's own commits (the store assumes a single writer)."""
        if self._cache is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._cache = [r.asDict() for r in rows]
        return self._cache

    def refresh(self) -> None:
        """Forget the cached log, for example after another process wrote to the store."""
        self._cache = None

    def history(self, table_name: str | None = None) -> DataFrame:
        """Committed versions, one row per write: table_name, version, rows, committed_at."""
        rows = [
            tuple(e[name] for name in _LOG_SCHEMA.fieldNames())
            for e in self._entries()
            if table_name is None or e["table_name"] == table_name
        ]
        return self.spark.createDataFrame(rows, _LOG_SCHEMA).select("table_name", "version", "rows", "committed_at")

    def _entry(self, table_name: str, version: int | None = None) -> dict | None:
        found = [
            e
            for e in self._entries()
            if e["table_name"] == table_name and (version is None or e["version"] == version)
        ]
        return max(found, key=lambda e: e["version"]) if found else None

    def versions(self, table_name: str) -> list[int]:
        return sorted(int(e["version"]) for e in self._entries() if e["table_name"] == table_name)

    def current_version(self, table_name: str) -> int | None:
        entry = self._entry(table_name)
        return None if entry is None else int(entry["version"])

    def exists(self, table_name: str) -> bool:
        return self.current_version(table_name) is not None

    def rows(self, table_name: str) -> int:
        """Rows of the newest committed version, as counted when it was written; a merged table is counted now."""
        entry = self._entry(table_name)
        if entry is None:
            raise KeyError(f"table {table_name!r} has no committed version in {self.root}")
        return int(entry["rows"]) if entry["merge_key"] is None else self.read(table_name).count()

    def schema(self, table_name: str) -> StructType | None:
        entry = self._entry(table_name)
        if entry is None:
            return None
        stored = StructType.fromJson(json.loads(entry["schema_json"]))
        return StructType([f for f in stored.fields if f.name not in (MERGE_ORDER, MERGE_DELETED)])

    # -- reads -----------------------------------------------------------------------
    def read(self, table_name: str, version: int | None = None) -> DataFrame:
        """The newest committed version, or the given version number."""
        entry = self._entry(table_name, version)
        if entry is None:
            which = "any version" if version is None else f"version {version}"
            raise KeyError(f"table {table_name!r} has no committed {which} in {self.root}")
        if entry["merge_key"] is not None:
            return self._newest_rows(entry).where(~F.col(MERGE_DELETED)).drop(MERGE_ORDER, MERGE_DELETED)
        schema = StructType.fromJson(json.loads(entry["schema_json"]))
        return self.spark.read.schema(schema).parquet(entry["path"])

    def _last_merge(self, table_name: str) -> dict | None:
        merges = [e for e in self._entries() if e["table_name"] == table_name and e["merge_key"] is not None]
        return max(merges, key=lambda e: e["version"]) if merges else None

    def has_merges(self, table_name: str) -> bool:
        return self._last_merge(table_name) is not None

    def _merges_up_to(self, entry: dict) -> list[dict]:
        """The last whole write before a merged version and the merges since, in order."""
        found = [
            e
            for e in self._entries()
            if e["table_name"] == entry["table_name"]
            and e["base_version"] == entry["base_version"]
            and e["version"] <= entry["version"]
        ]
        return sorted(found, key=lambda e: e["version"])

    def _newest_rows(self, entry: dict) -> DataFrame:
        """The newest row of every key of a merged version, deleted keys included."""
        rows = self._merged_rows(entry)
        return rows if entry["version"] == entry["base_version"] else latest_per_key(rows, entry["merge_key"], [MERGE_ORDER])

    def _merged_rows(self, entry: dict) -> DataFrame:
        paths = [e["path"] for e in self._merges_up_to(entry)]
        return self.spark.read.schema(StructType.fromJson(json.loads(entry["schema_json"]))).parquet(*paths)

    # -- writes ----------------------------------------------------------------------
    def write(
        self,
        table_name: str,
        df: DataFrame,
        *,
        check_schema: bool = False,
        strict: bool = False,
        partition_by: list[str] | None = None,
    ) -> WriteResult:
        """Replace a table's contents with ``df`` as a new version.

        With ``check_schema`` a write whose column names or types differ from the stored
        table is refused: nothing is written and the result says why (or
        :class:`SchemaMismatch` is raised when ``strict``).
        """
        return self.write_many({table_name: df}, check_schema=check_schema, strict=strict, partition_by=partition_by)[0]

    def write_many(
        self,
        tables: dict[str, DataFrame],
        *,
        check_schema: bool = False,
        strict: bool = False,
        partition_by: list[str] | None = None,
    ) -> list[WriteResult]:
        """Replace several tables and commit them together with one log record batch.

        Only when all writes succeeded are the new versions committed, so readers switch
        to all of them at once (a stage publishes atomically). Refused writes (schema
        check) are reported and not committed; the others still are.
        """
        return self.commit(self.prepare(tables, check_schema=check_schema, strict=strict, partition_by=partition_by))

    def prepare(
        self,
        tables: dict[str, DataFrame],
        *,
        check_schema: bool = False,
        strict: bool = False,
        partition_by: list[str] | None = None,
    ) -> PendingWrites:
        """Write the next version of several tables without publishing any of them.

        The written files can be read through the result's ``frames``, for example to
        check them, before :meth:`commit` makes them current.
        """
        results: list[WriteResult] = []
        records = []
        frames: dict[str, DataFrame] = {}
        for table_name, df in tables.items():
            latest = self._entry(table_name)
            if check_schema and latest is not None:
                problems = schema_conflicts(self.schema(table_name), df.schema)
                if problems:
                    reason = "; ".join(problems)
                    if strict:
                        raise SchemaMismatch(f"{table_name}: {reason}")
                    results.append(WriteResult(table_name, False, None, None, reason))
                    continue
            version = 0 if latest is None else int(latest["version"]) + 1
            path = self._attempt_path(table_name, version)
            rows = self._write_counted(df, path, partition_by)
            records.append((table_name, version, rows, df.schema.json(), path, datetime.now(timezone.utc), None, None))
            results.append(WriteResult(table_name, True, version, rows))
            frames[table_name] = self.spark.read.schema(df.schema).parquet(path)
        return PendingWrites(results, records, frames)

    @staticmethod
    def _write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
        observation = Observation()
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return int(observation.get["rows"])

    def prepare_merge(self, table_name: str, changes: DataFrame, key: str, order: str, deleted: str) -> PendingWrites:
        """Write rows that insert, replace or delete keys of a table, without publishing them.

        ``changes`` has one row per key, and two columns that readers don't see, named by ``order`` and
        ``deleted``. A row takes effect unless the table already has one of the same key that is greater by
        ``order``, so merges may come in any order. Where ``deleted`` is true, the key leaves the table, and
        older rows that come later don't bring it back. Merges build on earlier merges only: a version that
        :meth:`write` put between them is replaced.
        """
        rows = changes.withColumnsRenamed({order: MERGE_ORDER, deleted: MERGE_DELETED})
        latest, last = self._entry(table_name), self._last_merge(table_name)
        version = base = 0 if latest is None else int(latest["version"]) + 1
        if last is not None:
            stored = StructType.fromJson(json.loads(last["schema_json"]))
            have, new = ({f"{f.name} {f.dataType.simpleString()}" for f in s.fields} for s in (stored, rows.schema))
            if have != new or last["merge_key"] != key:
                raise SchemaMismatch(f"{table_name}: merges by {last['merge_key']} take other columns: {sorted(have ^ new)}")
            whole, *since = self._merges_up_to(last)
            if len(since) < MAX_MERGES and sum(e["rows"] for e in since) < whole["rows"]:
                base = int(last["base_version"])
            else:
                rows = latest_per_key(self._merged_rows(last).unionByName(rows), key, [MERGE_ORDER])
        path = self._attempt_path(table_name, version)
        count = self._write_counted(rows, path)
        record = (table_name, version, count, rows.schema.json(), path, datetime.now(timezone.utc), key, base)
        return PendingWrites([WriteResult(table_name, True, version, count)], [record], {})

    def prepare_parts(self, df: DataFrame, parts: list[Part]) -> PendingWrites:
        """Write the next versions of several tables in one pass over ``df``, each row to the first part that takes it.

        All parts' files lie in one folder, parted by table; rows that no part takes are left out.
        """
        folder, by = f"{self.root}/_parted/{uuid.uuid4().hex}", "_table"
        table = F.lit(None).cast("string")
        for part in reversed(parts):
            table = F.when(part.rows, part.table_name).otherwise(table)
        observation = Observation()
        counts = [F.count_if(F.col(by) == part.table_name).alias(part.table_name) for part in parts]
        df.withColumn(by, table).where(F.col(by).isNotNull()).observe(observation, *counts).write.partitionBy(by).parquet(folder)
        results, records, frames = [], [], {}
        for part in parts:
            path, rows = f"{folder}/{by}={part.table_name}", int(observation.get[part.table_name])
            own = df.select(*part.columns)
            if not rows:
                own.limit(0).write.parquet(path)
            latest = self._entry(part.table_name)
            version = 0 if latest is None else int(latest["version"]) + 1
            records.append((part.table_name, version, rows, own.schema.json(), path, datetime.now(timezone.utc), None, None))
            results.append(WriteResult(part.table_name, True, version, rows))
            frames[part.table_name] = self.spark.read.schema(own.schema).parquet(path)
        return PendingWrites(results, records, frames)

    def commit(self, *pending: PendingWrites) -> list[WriteResult]:
        """Publish prepared writes, all with one log record batch."""
        records = [record for p in pending for record in p.records]
        if records:
            self.spark.createDataFrame(records, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
            self._entries().extend(dict(zip(_LOG_SCHEMA.fieldNames(), r)) for r in records)
        return [result for p in pending for result in p.results]
