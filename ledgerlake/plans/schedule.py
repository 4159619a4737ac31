"""The daily refresh as an operated run: retries, time limit, alerts, completion marker.

A scheduler (cron, a workflow service) starts :func:`scheduled_refresh` once a day. The
run retries the refresh when it raises (a lost executor, a storage hiccup) but not when
the quality gate fails, because the same data would fail again; it calls an alert hook on
failure and, while the run still goes on, once its time limit is over; and it appends a
completion marker record that downstream consumers can wait for. Retrying is safe
because every stage only adds table versions (see :mod:`ledgerlake.sources.store`).
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from ledgerlake.plans.pipeline import RefreshOutcome
from ledgerlake.sources.audit import as_utc

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = StructType(
    [
        StructField("attempt", IntegerType()),
        StructField("status", StringType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("detail", StringType()),
    ]
)


@dataclass(frozen=True)
class RunPolicy:
    """Operating limits of the daily run."""

    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=2)
    time_limit: timedelta = timedelta(hours=2)


def _log_alert(status: str, detail: str) -> None:
    log.error("daily refresh %s: %s", status, detail)


def scheduled_refresh(
    spark: SparkSession,
    refresh: Callable[[], RefreshOutcome],
    runs_dir: str,
    run_ts: datetime,
    policy: RunPolicy = RunPolicy(),
    alert: Callable[[str, str], None] = _log_alert,
) -> DataFrame:
    """Run ``refresh`` under ``policy``; returns one row per attempt plus a final row.

    Attempt rows have status ``error`` (retried), ``gate_failed`` or ``succeeded``; the
    final row (attempt 0) has status ``succeeded``, ``failed`` or ``late`` and is also
    appended to ``<runs_dir>/run_<yyyyMMdd_HHmmss>`` as the completion marker.
    """
    started = datetime.now(timezone.utc)
    late = threading.Event()

    def overdue() -> None:
        late.set()
        alert("late", f"still running after {policy.time_limit}")

    limit = threading.Timer(policy.time_limit.total_seconds(), overdue)
    limit.daemon = True
    limit.start()
    rows = []
    final, detail = "failed", "no attempt ran"
    for attempt in range(1, policy.retries + 2):
        begun = datetime.now(timezone.utc)
        try:
            outcome = refresh()
        except Exception as exc:
            rows.append((attempt, "error", begun, datetime.now(timezone.utc), f"{type(exc).__name__}: {exc}"))
            detail = f"attempt {attempt} raised {type(exc).__name__}"
            if attempt <= policy.retries:
                time.sleep(policy.retry_delay.total_seconds())
                continue
            break
        if outcome.passed:
            rows.append((attempt, "succeeded", begun, datetime.now(timezone.utc), "published"))
            final, detail = "succeeded", "published"
        else:
            rows.append((attempt, "gate_failed", begun, datetime.now(timezone.utc), f"audit {outcome.audit_path}"))
            final, detail = "failed", "quality gate failed"
        break
    limit.cancel()
    limit.join()
    finished = datetime.now(timezone.utc)
    if final == "succeeded" and late.is_set():
        final, detail = "late", f"finished after {finished - started}"
    if final == "failed":
        alert(final, detail)
    rows.append((0, final, started, finished, detail))
    report = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    marker = f"{runs_dir.rstrip('/')}/run_{as_utc(run_ts).strftime('%Y%m%d_%H%M%S')}/{uuid.uuid4().hex[:12]}"
    report.where("attempt = 0").coalesce(1).write.mode("errorifexists").json(marker)
    return report
