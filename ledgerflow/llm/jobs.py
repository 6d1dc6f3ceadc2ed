"""One function of ``(spark, data_dir)`` for each corpus query.

Every function reads whole tables and derives a compact result (digests,
counts, flags) from the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    archives, byte_pairs, divergence, fingerprints, language_model, lines, outliers, page_text, passages, repeats, slots, weak_labels,
)
from ledgerflow.llm.tables import corpus_table, stored
from ledgerflow.session import new_run_folder

SHARDS = 24


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's token ids and decoded bytes."""
    tokens = byte_pairs.read_ranks(rank_file())
    encoded = byte_pairs.encode(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), tokens)
    return byte_pairs.decode(encoded, tokens).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are in benchmark windows, and of which items."""
    found = passages.find_passages(
        corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents spread over shards of nearly equal bytes by virtual slots.

    A null text has no bytes and the checksum of an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = corpus_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    records = stored(
        records.withColumn("virtual_slot", slots.slot_of(F.col("doc_id"), F.col("text_crc32"))), "shard-records")
    slot_map = slots.save_map(
        slots.edit_map(slots.weigh(records), SHARDS), new_run_folder(spark, "slot-map"))
    return slots.place(records, slot_map, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id that near-duplicate links reach."""
    marked = stored(
        fingerprints.add_fingerprint(corpus_table(spark, data_dir, "documents"), ["doc_id"]), "marked")
    return fingerprints.near_duplicates(marked).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    docs = corpus_table(spark, data_dir, "documents")
    counted = stored(outliers.measure(docs, ["doc_id", "lang", "source"]), "counted")
    return outliers.judge(counted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe each record.

    Size and digest of a revisit are those of the payload it refers to.
    """
    folder = new_run_folder(spark, "warc")
    archives.write_archives(corpus_table(spark, data_dir, "pages"), folder)
    records = stored(
        archives.read_archives(spark, folder).select(
            "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.split_part("record", F.lit(":"), F.lit(4)).alias("payload_digest"), "record_type", "refers_to", "record"), "records")
    full = records.where("record_type = 'response'").select("record", "payload_bytes")
    return records.drop("payload_bytes").join(full, "record").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document are repeated boilerplate, and the digest of the rest."""
    marked = lines.mark_repeated_lines(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return marked.select(
        "doc_id",
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        F.sha2(F.coalesce(lines.text_without(F.col("removed")), F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, from a scorer trained on weak labels."""
    docs = corpus_table(spark, data_dir, "documents")
    _, weights = weak_labels.train(docs, stored(outliers.measure(docs, []), "counted"))
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return weak_labels.score(
        docs.withColumn("has_words", F.coalesce(has_words, F.lit(False))), weights, ["doc_id", "has_words"]
    ).select("doc_id", "score", (F.col("has_words") & (F.col("score") >= weak_labels.KEEP_FROM)).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that long strings repeated anywhere cover, and the rest's digest."""
    docs = corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row"))
    return repeats.remove_repeats(docs, ["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document by a model of six sevenths of them."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7))
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", (fold == 2).alias("held_out"))
    trie = language_model.train(docs.where("NOT held_out"))
    return language_model.score(docs, trie, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def main_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without the parts that its site repeats."""
    return page_text.extract_text(corpus_table(spark, data_dir, "pages"), ["page_id", "url"]).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_templates")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return divergence.audit_sources(corpus_table(spark, data_dir, "documents").select("text", "lang", "source"))
