"""Batch-by-batch upsert of policy deliveries into Silver policies.

A merge reduces its delivery to the newest version of each policy, cleans these rows and
merges them into ``silver_policies`` by policy id. A stored row is replaced only by a newer
version. A newest version that is invalid deletes the policy, and the store remembers that
version, so an older one delivered later cannot bring the policy back. After every merge
Silver equals a full clean of all deliveries so far, in any batch order. A merge takes work
in proportion to its delivery, apart from the occasional rewrite of the whole table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.bronze import bronze_policies
from ledgerlake.plans.silver import POLICY_VERSION_ORDER, is_valid_policy, latest_policy_versions, type_policies
from ledgerlake.sources.store import TableStore, WriteResult

SILVER_TABLE = "silver_policies"

#: Raw newest versions, as kept by lakes whose Silver policies were not yet merged by key.
EARLIER_STATE_TABLE = "policy_versions"


def merge_policy_batch(
    store: TableStore, batch: DataFrame, run_ts: datetime | None = None, source: str = "batch"
) -> WriteResult:
    """Merge one delivery of policy rows; returns the write of the new Silver version."""
    landed = bronze_policies(batch, run_ts, source).where(F.col("policy_id").isNotNull())
    if store.exists(EARLIER_STATE_TABLE) and not store.has_merges(SILVER_TABLE):
        landed = store.read(EARLIER_STATE_TABLE).unionByName(landed)
    delivered = latest_policy_versions(landed)
    marks = {
        # Versions are compared as delivered, since cleaning can make different texts equal.
        "_delivered": F.struct(*POLICY_VERSION_ORDER, "_ingested_at", "_source_file"),
        "_invalid": ~F.coalesce(is_valid_policy(), F.lit(False)),
    }
    changes = type_policies(delivered.withColumns(marks))
    return store.commit(store.prepare_merge(SILVER_TABLE, changes, "policy_id", "_delivered", "_invalid"))[0]
