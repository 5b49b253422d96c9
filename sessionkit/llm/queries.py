"""Corpus operations over the tables of a data folder.

Each function takes ``(spark, base_dir)`` and covers the whole of its table.
Results carry ids, counts and digests in place of long texts. Tokenizer files
are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionkit.llm import decontamination, quality, secrets, toxicity
from sessionkit.llm.chat import chat_examples, read_conversations
from sessionkit.llm.html_text import extracted_text
from sessionkit.llm.licences import licence_passages
from sessionkit.llm.nearest import nearest_vectors
from sessionkit.llm.packing import pack_documents
from sessionkit.llm.prefix_trie import ends_digests, prefix_trie
from sessionkit.llm.simhash import near_duplicate_groups
from sessionkit.llm.token_counts import section_token_counts


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each line of each document, counted in the document as a whole."""
    return section_token_counts(table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(table(spark, base_dir, "documents"))


def licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of the documents that state a licence."""
    return licence_passages(table(spark, base_dir, "documents"))


def exact_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every fiftieth vector."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = table(spark, base_dir, "pages")
    text = pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """Fitted on the labelled documents that are not held out."""
    labels = table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document and whether its label was kept from training."""
    docs = table(spark, base_dir, "documents")
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(docs, spark, base_dir))
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2,048 tokens."""
    packed = pack_documents(table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations, read back from their training examples."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(chat_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document occurs in evaluation items, and in which."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    hits = decontamination.with_benchmark_hits(docs, table(spark, base_dir, "benchmark"))
    n_hit = decontamination.covered_words("hits.spans")
    return hits.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind and where they stand."""
    docs = table(spark, base_dir, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    by_shape = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *map(of, ("assign", "access", "hex")),
        F.sha2(listed(by_shape), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Each beginning that conversations share, with a digest of those it ends.

    ``saved_tokens`` counts a token for each byte.
    """
    trie = prefix_trie(turns, conv_ids)
    return trie.nodes.join(ends_digests(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document and whether its label was kept from training.

    Labels of one document in four, by a checksum of the id, are kept. The length
    of a document, as the table states it, is the metadata that counts.
    """
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    length = F.floor(F.log2(F.col("n_chars") + 1))
    model = quality.fit_quality(docs, labels.where(~kept), [length])
    score = quality.quality_score(F.col("text"), model, [length])
    return docs.select(
        "doc_id", F.coalesce(kept, F.lit(False)).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
