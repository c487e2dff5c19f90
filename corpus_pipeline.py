"""From raw documents to packed training sequences.

Toxic documents, near-duplicates and documents that quote benchmarks are
dropped, personal data is masked, and what remains is packed into sequences.
Each stage is written as Parquet before the next one reads it, so a failed run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import decontaminate, packing, pii, simhash, toxicity
from meterline.llm.storage import limit_batches, stored
from meterline.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the ``labels`` table, finds harmless."""
    model = toxicity.trained_on_tables(spark, docs, tables_dir)
    return docs.filter(model.column(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    limit_batches(spark)
    parts = decontaminate.item_windows(read_table(spark, tables_dir, "benchmark"))
    return docs.filter(decontaminate.benchmark_hits(F.col("text"), parts)["n_hit"] == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with ``<email>`` and the like in place of personal data."""
    limit_batches(spark)
    field = pii.ShapeField(pii.labelled_sentences())
    masked = docs.withColumn("text", pii.redacted(F.col("text"), field))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
