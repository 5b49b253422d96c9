"""Documents made ready for training, in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark passages go, credentials are masked, and what is left is packed
into sequences. Each stage is written as Parquet before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm.decontamination import without_benchmark_passages
from sessionkit.llm.packing import pack_documents
from sessionkit.llm.queries import table, toxicity_model
from sessionkit.llm.secrets import without_secrets
from sessionkit.llm.simhash import one_of_each_group
from sessionkit.llm.storage import stored
from sessionkit.llm.toxicity import toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier holds for harmless."""
    score = toxicity_score(F.col("text"), toxicity_model(docs, spark, sf_dir))
    return docs.where(score < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    return without_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark.

    Where the table states lengths, they follow the new texts.
    """
    masked = docs.withColumn("text", without_secrets(F.col("text")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, one row for each piece of a document."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table of documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
