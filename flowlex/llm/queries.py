"""The operators of this package applied to the tables of a data folder.

Each function takes the session and the folder and returns the whole result of one
operator with its production parameters, texts and spans reduced to counts and digests.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.llm import (
    archives, byte_repeats, decontamination, embeddings, manifest, packing, passages, personal_data, search,
    simhash, token_counts, toxicity)
from flowlex.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens)``: how many vocabulary pieces each document has."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", token_counts.token_count(
        F.col("text"), token_counts.load_vocabulary()).alias("n_tokens"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: groups of embeddings that nearly coincide within a label."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.LexiconAutomaton:
    """The lexicon learned from the labels of the documents that are not held out."""
    return toxicity.learn_lexicon(docs, labels.where(~_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely each document is toxic."""
    docs = _table(spark, data_dir, "documents")
    lexicon = toxicity_lexicon(docs, _table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", _held_out().alias("held_out"),
                         toxicity.toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``: benchmark text inside documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_overlap(docs, _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "overlap.n_words", n_hit.alias("n_hit"),
                        F.size("overlap.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: groups of documents with nearly equal fingerprints."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _kept(separator: bytes | None) -> Column:
    """``(n, n_removed, kept_sha256)`` of a text without its spans, counted in words or, without a separator, bytes."""
    fields = [("n", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]

    @F.arrow_udf("n bigint, n_removed bigint, kept_sha256 string")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, cuts in zip(texts, spans, strict=True):
            text, parts, done = text.as_py(), [], 0
            units = text if separator is None else text.split()
            for cut in cuts.as_py():
                parts.append(units[done:cut["start"]])
                done = cut["end"]
            parts.append(units[done:])
            left = sum(map(len, parts))
            rest = b"".join(parts) if separator is None else separator.join(u for part in parts for u in part)
            rows.append((len(units), len(units) - left, hashlib.sha256(rest).hexdigest()))
        return pa.array(rows, pa.struct(fields))

    return kept("text", "spans").alias("kept")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)``: documents without passages that earlier ones hold."""
    found = passages.repeated_passages(_table(spark, data_dir, "documents")).select("doc_id", _kept(b" "))
    return found.select("doc_id", F.col("kept.n").alias("n_words"), "kept.n_removed", "kept.kept_sha256")


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``: documents without long strings that occur twice."""
    found = byte_repeats.repeated_bytes(_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("spans").cast("bigint").alias("n_spans"), _kept(None))
    return found.select("doc_id", F.col("kept.n").alias("n_bytes"), "kept.n_removed", "n_spans", "kept.kept_sha256")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``: personal data in each document."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    always = F.filter("found", lambda s: s["kind"].isin(*personal_data.ALWAYS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.ALWAYS),
                        F.sha2(joined(always), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training sequences for a byte-level model: a token per UTF-8 byte and an end mark per document."""
    return packing.pack(docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n_tokens")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per piece of a document: its training sequence and its place there."""
    return pack_documents(_table(spark, data_dir, "documents"))


def document_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``: does each document prove unchanged?

    To show what the witnesses catch, half of the documents are checked without their line breaks.
    """
    columns = ("doc_id", "source", "lang", "n_chars")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", manifest.row_digest(*columns, "text").alias("leaf"),
        manifest.row_digest(*columns, F.coalesce(altered, "text")).alias("held"))
    proved = manifest.prove(docs)
    proof = F.array_join(F.transform("witness", lambda s: F.concat(s["before"], s["after"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                         manifest.folded(F.col("held"), F.col("witness")).alias("folded_root")).withColumn(
                             "verified", F.col("folded_root") == F.col("root"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)``: pages read back from their web archive.

    Every page is looked up by its URL in the capture index of the archives just written.
    """
    pages, folder = _table(spark, data_dir, "pages"), run_dir(spark, "archives")
    index = archives.build_index(archives.write_archives(pages, folder), folder)
    wanted = pages.select(archives.capture_key(F.col("url")).alias("key"))
    found = archives.find_captures(wanted, index, folder)
    return archives.read_records(found, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the 20 documents closest in wording to each benchmark item."""
    return search.ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
