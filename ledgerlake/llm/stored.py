"""Intermediate tables in the folder that a cluster's machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.session import work_root


def stored(df: DataFrame) -> DataFrame:
    """`df`, computed once and read from the session's checkpoint folder from now on, so that lost executors
    cost no recomputation."""
    work_root(df.sparkSession)  # a local session without a checkpoint folder gets one
    return df.checkpoint()
