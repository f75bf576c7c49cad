"""One runnable function per step: (spark, tables_dir) -> DataFrame.

``tables_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.llm import (jaccard_join, licenses, line_rules, mixing, packing, personal_data, quality_model, sharding,
                          toxicity, web_archives)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by an overlap of at least 90 percent of their 3-word shingles."""
    return jaccard_join.near_duplicates(_read(spark, tables_dir, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_read(spark, tables_dir, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and listed as read back from them."""
    records = web_archives.archive_and_verify(spark, _read(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts per kind, a digest of the fixed patterns' spans, and all spans."""
    found = personal_data.personal_spans(_read(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 3, 1 and 2 takes from each document."""
    return (mixing.mix_sources(_read(spark, tables_dir, "documents"))
                  .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return line_rules.judged(_read(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or granted in each document."""
    return licenses.scan_licenses(_read(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    return quality_model.quality_scores(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones."""
    return toxicity.toxicity_scores(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of near equal bytes."""
    return (sharding.byte_balanced_shards(_read(spark, tables_dir, "documents"), 16)
                    .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                            F.lit(None).cast("int").alias("grown_shard")))
