"""Corpus jobs over a folder of Parquet tables: documents, labels, pages and embeddings.

Each job runs one operator over its whole table and returns a compact result by id, with digests in place of
texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, html_text, metric_search, near_dedup, packing, quality_rules, repeated_text, secrets, simhash, toxicity, weak_quality
from ledgerlake.llm.sampling import bounded_sample
from ledgerlake.llm.stored import stored

#: The one special token of the vocabulary that documents are packed with.
END_OF_TEXT = (("<|endoftext|>", 50_256),)
#: Labelled texts that the toxicity scorer learns from at most.
TOXICITY_TEXTS = 5_000
#: Documents below this chance of being good are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they are."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [secrets.count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex", "token", "key")]
    return found.select("doc_id", *counts[:3], _digest(secrets.span_list(base)).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"), *counts[3:])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones; the rest are held
    out to measure it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = documents.select("doc_id").where(~held_out).join(_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    # The texts of so few rows are fetched by their ids, so that no others are moved.
    chosen = bounded_sample(labelled.where(F.col("toxic").isin(0, 1)), TOXICITY_TEXTS)
    scored = toxicity.score(documents, toxicity.train(documents.join(F.broadcast(chosen), "doc_id"), most=TOXICITY_TEXTS), output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group to keep."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    left = repeated_text.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, and whether it and its source pass."""
    measured = stored(quality_rules.measure(_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate")
    return quality_rules.judge(measured).select("doc_id", *columns)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document, and the bytes that they decode to, as digests."""
    both = bpe.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), bpe.rank_file("byte_bpe_multi_50k.tiktoken"))
    ids = _digest(F.array_join(F.col("ids").cast("array<string>"), ","))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return metric_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """A row for each piece of each document, with its place in a sequence of 2048 tokens."""
    spark = documents.sparkSession
    with open(bpe.rank_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def encode():
        encoder = bpe.encoding(ranks.value, END_OF_TEXT)
        return lambda text: bpe.encode_text(encoder, text)

    return packing.pack(documents.select("doc_id", "text"), encode)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a training sequence of 2048 tokens for every piece of every document."""
    return pack_documents(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that every document is good, learned without labels, and whether it is kept."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = weak_quality.score(documents, weak_quality.train(documents))
    return scored.select("doc_id", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"))


def reject_low_quality(documents: DataFrame) -> DataFrame:
    """The documents that the learned scorer doesn't reject."""
    scored = weak_quality.score(documents, weak_quality.train(documents), output="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of texts that share 80 % of their shingles or more. Rows that share an id count
    as one document."""
    kept = near_dedup.near_duplicates(documents, percent=80).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Documents without the passages that earlier ones hold. A character cut in two goes as a whole."""
    cut = repeated_text.remove_repeats(documents.drop("n_chars"), readable=True)
    return cut.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Documents with their credentials masked."""
    return secrets.redact(documents).withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the group of documents that close fingerprints connect."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))
