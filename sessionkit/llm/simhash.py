"""Groups of near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits are near when they differ in at most two. Counting
the set bits of each two-bit segment maps a fingerprint to a point on a grid of
32 dimensions, where the Manhattan distance never exceeds the number of
differing bits. Near fingerprints therefore share a grid cell at most one step
from either, and a fingerprint alone in all its cells has no partner. The few
others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionkit.llm.components import components
from sessionkit.llm.storage import stored, utf8, with_key
from sessionkit.llm.words import word_runs

SEED = 42
_LOW_BITS = 0x5555555555555555


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    A-Z are lower-cased; words end at ASCII white space. A text with fewer
    words is one shingle, and one without words has fingerprint 0.
    """
    ones, total, last = np.zeros(64), 0, []
    for words in word_runs(data.lower()):
        words = last + words
        last = words[-shingle_words + 1 :] if shingle_words > 1 else []
        shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles]
        if hashes:
            ones += _bit_counts(np.array(hashes, "<u8"))
            total += len(hashes)
    if not total and last:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ones(len(bits), np.float32) @ bits.astype(np.float32)


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int = 3) -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed long, for each row."""
    rows = with_key(docs, doc_id, text)
    schema = T.StructType([rows.schema["key"], T.StructField("bits", T.LongType())])

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([fingerprint(t, shingle_words) for t in utf8(part["text"])], "<u8")
            yield pa.RecordBatch.from_arrays(
                [part["key"], pa.array(found.view("<i8"))], names=["key", "bits"]
            )

    return rows.mapInArrow(hashed, schema)


def _one_step_cells(bits: Column) -> Column:
    """The grid cell of a fingerprint and those one step away.

    A cell is the 32 segment counts, each 0 to 2, in two bits of a long.
    """
    low, high = (x.bitwiseAND(F.lit(_LOW_BITS)) for x in (bits, F.shiftrightunsigned(bits, 1)))
    both = F.shiftleft(low.bitwiseAND(high), 1)
    cell = low.bitwiseXOR(high).bitwiseOR(both)

    def steps(segment: Column) -> Column:
        count = F.call_function("shiftright", cell, segment * 2).bitwiseAND(3)

        def to(other: Column) -> Column:
            changed = count.bitwiseXOR(other)
            return cell.bitwiseXOR(F.call_function("shiftleft", changed, segment * 2))

        return F.array(F.when(count < 2, to(count + 1)), F.when(count > 0, to(count - 1)))

    moved = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(31)), steps))
    return F.array_compact(F.concat(F.array(cell), moved))


def _one_bit_words(bits: Column) -> Column:
    """A fingerprint and the 64 words that differ from it in one bit."""
    flipped = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)),
    )
    return F.concat(F.array(bits), flipped)


def near_links(distinct_bits: DataFrame) -> DataFrame:
    """Links ``(node, other)`` that connect all fingerprints within two bits.

    Fingerprints that share a word one bit from each differ in at most two
    bits, and each such pair shares one. Linking all sharers of a word to the
    smallest of them connects every near pair without listing the pairs.
    """
    # Each fingerprint becomes some fifty rows, which its size here does not show.
    tasks = int(distinct_bits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_cell = Window.partitionBy("cell").orderBy("bits")
    crowded = (
        distinct_bits.repartition(tasks)
        .select("bits", F.explode(_one_step_cells(F.col("bits"))).alias("cell"))
        .select("bits", F.lag("bits").over(by_cell).alias("l"), F.lead("bits").over(by_cell).alias("r"))
        .where("l IS NOT NULL OR r IS NOT NULL")
        .select("bits")
        .distinct()
    )
    by_word = Window.partitionBy("word").orderBy("bits")
    return (
        crowded.select("bits", F.explode(_one_bit_words(F.col("bits"))).alias("word"))
        .select(F.col("bits").alias("node"), F.first("bits").over(by_word).alias("other"))
        .where("node != other")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest id that links lead to, the row's own
    included. Null and empty texts have fingerprint 0 and are linked like any
    other. Equal rows share a group. Null ids are never the smallest; a group
    of nothing else has a null ``component_id``.
    """
    rows = stored(fingerprints(docs, doc_id, text, shingle_words), "simhash")
    classes = rows.groupBy("bits").agg(F.min("key").alias("least"))
    roots = components(near_links(rows.select("bits").distinct()))
    rooted = classes.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    labels = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(labels, "root"), "bits").select(
        F.col("key").alias("doc_id"),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id.

    Rows without an id come after all others. Rows that share an id but not a
    text are told apart by a hash of the text; of repeated rows one stays.
    """
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), doc_id, F.xxhash64(text).alias("text"))
    # Packed, so that no column of the documents can clash with the added ones.
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), F.col(text).alias("text")), "key", "text")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    copies = Window.partitionBy("key").orderBy(F.lit(0))
    return (
        rows.join(kept, "key", "left_semi")
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
        .select("row.*")
    )
