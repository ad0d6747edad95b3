"""Named corpus queries: each takes a session and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import decontamination, exact_dedup, filter_audit, packing, personal_data, pieces, quality, secrets, sharding, simhash, toxicity, warc
from restock.llm.linear import fold
from restock.plans.workspace import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the offending sentences; a quarter of the labels is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = toxicity.train(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    scored = toxicity.score(docs, weights)
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted", "offending")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, none above 16 MiB of text."""
    return sharding.shards(_table(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s.kind.isin(*kinds))


def _span_report(found: DataFrame, patterns: tuple[str, ...]) -> DataFrame:
    """Counts of pattern finds by kind, a digest of them, and all spans as text."""
    counts = [F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in patterns]
    base = _of_kinds(*patterns)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return _span_report(secrets.find_secrets(_table(spark, folder, "documents")), secrets.PATTERNS)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and of the text decoded from them."""
    return pieces.encode(_table(spark, folder, "documents"), with_ids=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    pages = _table(spark, folder, "pages")
    records = warc.read(warc.write(warc.classify(pages), fresh_path(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "url"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = quality.train(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    scored = quality.score(docs, weights)
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, folder, "documents")
    return _span_report(personal_data.find_personal_data(docs, personal_data.train(docs)), personal_data.PATTERNS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    return packing.pack(_table(spark, folder, "documents"), with_ids=False)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters keep and remove of every source's documents, in each order of the filters."""
    return filter_audit.audit(filter_audit.failures(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
