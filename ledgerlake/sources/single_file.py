"""Small results as one file under a fixed name, on any storage that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_single_file(df: DataFrame, target: str, file_format: str, **options: object) -> None:
    """Write ``df`` as the single file ``target``, replacing an earlier file of that name.

    Spark writes a part file into a new hidden folder beside the target; one rename then
    puts it in place, so readers see the earlier file or the new one, never a part of it.
    All rows pass through one task: use it for aggregates and reports only.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staged = f"{target.rpartition('/')[0]}/_staged-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.mode("errorifexists").format(file_format).options(**options).save(staged)
    folder = hadoop.Path(staged)
    files = folder.getFileSystem(conf)
    (part,) = files.globStatus(hadoop.Path(f"{staged}/part-*"))
    place = files.makeQualified(hadoop.Path(target))
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(place.toUri(), conf).rename(part.getPath(), place, replace)
    files.delete(folder, True)
