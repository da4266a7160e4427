"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, benchmark
passages are cut out, personal data is replaced by its kind, and what is left is
packed. Each stage reads all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.llm import decontamination, personal_data, queries, simhash, toxicity
from flowlex.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject; null and empty texts stay."""
    lexicon = queries.toxicity_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    A repeated row stays once. Rows without an id stay, as do different texts under one id.
    """
    groups = simhash.near_duplicate_groups(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()).dropDuplicates(["text"]))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that consist of little else go."""
    cleaned = decontamination.remove_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose e-mail addresses, numbers and the like are replaced by their kind."""
    cleaned = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the documents' bytes, one row per piece of a document."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder; each result is stored and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
