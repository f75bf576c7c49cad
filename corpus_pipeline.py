"""Documents to training sequences in five stages, each written as Parquet for the next.

Quality rules reject poor documents, one document of each group of near duplicates stays,
personal data is masked, sources are mixed to target weights, and the result is packed into
token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecomlens.llm.jaccard_join import without_near_duplicates
from ecomlens.llm.jobs import vocabulary
from ecomlens.llm.line_rules import passing
from ecomlens.llm.mixing import mixed_documents
from ecomlens.llm.packing import pack_documents
from ecomlens.llm.personal_data import without_personal_data
from ecomlens.llm.tables import saved


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its 5-word shingles."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return without_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its target."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
