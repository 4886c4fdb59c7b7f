"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir), where ``docs`` is what the stage
before it kept, and returns a DataFrame.  Every stage's result is written to
shared storage and read again by the next one, so a failure or a lost
executor repeats only its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.llm import host_rules, ordinal_quality, packing, simhash_groups, winnowing
from carepulse.llm.stored import stored, table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a host that mostly does."""
    return host_rules.keep_sound_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that the rated ones say are good, neither poor nor toxic."""
    rated, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    return ordinal_quality.keep_good_documents(docs, rated, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_groups.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return winnowing.drop_contaminated(docs, table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a sequence."""
    return packing.pack(packing.tokenized_pieces(docs))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
