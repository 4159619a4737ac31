import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources.store import SchemaMismatch, TableStore


def test_versions_stay_readable_after_overwrite(spark, scratch):
    store = TableStore(spark, scratch)
    r0 = store.write("t", spark.range(10))
    r1 = store.write("t", spark.range(3))
    assert (r0.version, r0.rows, r1.version, r1.rows) == (0, 10, 1, 3)
    assert store.read("t").count() == 3
    assert store.read("t", version=0).count() == 10
    assert store.versions("t") == [0, 1]
    # A second store object on the same folder sees the same committed versions.
    assert TableStore(spark, scratch).read("t", version=0).count() == 10


def test_uncommitted_write_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(5))
    # A stopped attempt leaves files in an attempt folder but no commit record.
    spark.range(99).write.parquet(f"{scratch}/t/v1-stopped")
    reopened = TableStore(spark, scratch)
    assert reopened.current_version("t") == 0
    assert reopened.read("t").count() == 5
    retried = reopened.write("t", spark.range(7))
    assert retried.version == 1 and reopened.read("t").count() == 7
    assert reopened.version_path("t", 1) != f"{scratch}/t/v1-stopped"


def test_schema_checked_write(spark, scratch):
    store = TableStore(spark, scratch)
    base = spark.range(4).withColumn("price", F.col("id") * 1.5)
    assert store.write("t", base, check_schema=True).accepted
    refused = store.write("t", base.withColumn("price", F.col("price").cast("string")), check_schema=True)
    assert not refused.accepted and "price" in refused.reason
    assert not store.write("t", base.withColumnRenamed("price", "Price"), check_schema=True).accepted
    assert store.read("t").count() == 4
    assert store.write("t", base.where("id < 2").select("price", "id"), check_schema=True).accepted
    assert store.read("t").count() == 2
    with pytest.raises(SchemaMismatch):
        store.write("t", base.drop("price"), check_schema=True, strict=True)


def test_missing_table_raises_key_error(spark, scratch):
    with pytest.raises(KeyError):
        TableStore(spark, os.path.join(scratch, "none")).read("t")


def test_a_stage_commits_all_tables_or_none(spark, scratch):
    store = TableStore(spark, scratch, fresh=True)
    store.write_many({"a": spark.range(2), "b": spark.range(3)})
    failing = spark.range(4).select(F.raise_error(F.lit("stopped mid-stage")).alias("id"))
    with pytest.raises(Exception):
        store.write_many({"a": spark.range(9), "b": failing})
    reopened = TableStore(spark, scratch)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (2, 3)
    assert reopened.versions("a") == [0]
