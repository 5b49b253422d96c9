"""Passages of evaluation items inside training documents.

Items and documents are cut into windows of ten words. Of each window the
smallest hash of five words in a row is kept; neighbouring windows mostly share
it. A document and an item with an equal window also share that hash, so a join
of the distinct hashes finds every text worth a closer look. Only the windows of
those texts that stand around a shared hash are joined with the items' windows,
word by word, and the hits that overlap are put together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from sessionkit.llm.storage import batches, stored, utf8
from sessionkit.llm.words import word_runs

WINDOW = 10
GRAM = 5

#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
_NORMAL = bytes(
    ord(c.lower()) if (c := chr(i)).isalnum() or i >= 0x80 else 0x20 for i in range(0x80)
) + bytes(range(0x80, 0x100))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

SPANS = T.ArrayType(T.ArrayType(T.LongType()))
_ARROW_SPANS = pa.list_(pa.list_(pa.int64()))


def _runs(text: bytes) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text in runs that overlap by all but one word of a window.

    Each run comes with the position of its first word.
    """
    count, last = 0, []
    for run in word_runs(text.translate(_NORMAL)):
        words = last + run
        yield count - len(last), words
        count += len(run)
        last = words[-WINDOW + 1 :]


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_prints(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, its smallest hash of five words in a row.

    Windows of fewer than five words have one hash, of all their words.
    """
    size = min(GRAM, length)
    windows = len(hashes) - length + 1
    if windows < 1:
        return np.zeros(0, np.int64)
    grams = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        grams = (grams ^ (grams >> np.uint64(29))) * _FACTOR + hashes[i : i + len(grams)]
    least = np.minimum.reduce([grams[i : i + windows] for i in range(length - size + 1)])
    return least.view(np.int64)


def word_count(text: bytes) -> int:
    """Number of words of a text."""
    inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 0x20
    return int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(inside[:1].sum())


def union(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def item_windows(benchmark: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """``item``, ``length``, ``print`` and ``window`` (its words) of each window of the items."""
    schema = pa.schema(
        [("item", pa.string()), ("length", pa.int32()), ("print", pa.int64()), ("window", pa.binary())]
    )

    def cut(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in texts:
                for item, text in zip(batch["item"].to_pylist(), utf8(batch["text"]), strict=True):
                    length = min(WINDOW, word_count(text))
                    for _, words in _runs(text):
                        prints = window_prints(_hashes(words), length) if length else []
                        for i, value in enumerate(prints):
                            yield item, length, value, b" ".join(words[i : i + length])

        return batches(rows(), schema)

    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")
    )
    return items.dropna().mapInArrow(cut, "item string, length int, print long, window binary")


def _text_prints(lengths: list[int]) -> Callable[[Column], Column]:
    """The distinct hashes that the windows of a text keep."""

    def find(texts: pa.Array) -> pa.Array:
        found, ends = [np.zeros(0, np.int64)], [0]
        for at in range(0, len(texts), 500):
            for text in utf8(texts.slice(at, 500)):
                own = [found[0]]
                for _, words in _runs(text):
                    hashes = _hashes(words)
                    own += [np.unique(window_prints(hashes, n)) for n in lengths]
                found.append(np.unique(np.concatenate(own)) if len(own) > 2 else own[-1])
                ends.append(ends[-1] + len(found[-1]))
        return pa.LargeListArray.from_arrays(ends, np.concatenate(found)).cast(pa.list_(pa.int64()))

    return F.arrow_udf(find, T.ArrayType(T.LongType()))


def _windows_with(lengths: list[int]) -> Callable[..., Column]:
    """The different windows of a text that keep one of some hashes, and where they stand."""
    kind = pa.list_(pa.struct([("window", pa.binary()), ("spans", _ARROW_SPANS)]))

    def find(texts: pa.Array, shared: pa.Array) -> pa.Array:
        out = []
        for text, prints in zip(texts, shared, strict=True):
            wanted = prints.values.to_numpy()
            found: dict[bytes, list[tuple[int, int]]] = {}
            for first, words in _runs((text.as_py() or "").encode()):
                hashes = _hashes(words)
                for n in lengths:
                    for i in np.flatnonzero(np.isin(window_prints(hashes, n), wanted)).tolist():
                        spans = found.setdefault(b" ".join(words[i : i + n]), [])
                        if spans and first + i <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(spans[-1][1], first + i + n))
                        else:
                            spans.append((first + i, first + i + n))
            out.append([{"window": w, "spans": s} for w, s in found.items()])
        return pa.array(out, kind)

    return F.arrow_udf(find, T.ArrayType(T.StructType().add("window", "binary").add("spans", SPANS)))


@F.arrow_udf(SPANS)
def _united(groups: pa.Array) -> pa.Array:
    """All spans of several lists in one."""
    return pa.array(
        [union(tuple(s) for spans in row for s in spans) for row in groups.to_pylist()], _ARROW_SPANS
    )


@F.arrow_udf(T.LongType())
def _words(texts: pa.Array) -> pa.Array:
    counts = []
    for at in range(0, len(texts), 500):
        counts += map(word_count, utf8(texts.slice(at, 500)))
    return pa.array(counts, pa.int64())


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str
) -> DataFrame:
    """``digest`` of each different text with a hit, its ``spans`` and its ``items``.

    The texts are read twice: for their hashes, and for the windows around the
    shared ones. Copies of a text count once from the first join on.
    """
    windows = stored(item_windows(benchmark, item_id, item_text), "item-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # ten at most
    texts = docs.select(F.col(text).cast("string").alias("text")).where("text <> ''")

    # Equal short ids of different texts only add windows to compare.
    prints = texts.select(
        F.xxhash64("text").alias("text_id"), F.explode(_text_prints(lengths)("text")).alias("print")
    )
    shared = prints.join(windows.select("print").distinct(), "print", "left_semi")
    near = stored(shared.groupBy("text_id").agg(F.collect_set("print").alias("prints")), "shared-hashes")

    compared = texts.withColumn("text_id", F.xxhash64("text")).join(near, "text_id")
    found = compared.select(
        _digest(F.col("text")).alias("digest"),
        F.explode(_windows_with(lengths)("text", "prints")).alias("found"),
    ).select("digest", "found.*")
    known = windows.groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))
    hits = found.join(known, "window").groupBy("digest").agg(
        F.collect_set("spans").alias("spans"), F.collect_set("items").alias("items")
    )
    return stored(
        hits.select(
            "digest",
            _united("spans").alias("spans"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
        ),
        "benchmark-passages",
    )


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "hits",
) -> DataFrame:
    """``docs`` with a column ``into`` that says which words occur in items.

    It holds ``n_words``; ``spans``, the word positions ``[start, end)`` covered
    by ten consecutive words of an item, joined where they touch; and ``items``,
    the ids (as strings, sorted) of the items with such windows. An item of
    fewer than ten words counts as one window; one without words, or without an
    id, is left out. A null or empty text has no words. Rows and other columns
    stay as they are; a column that is named ``into`` already is replaced.
    """
    hits = benchmark_passages(docs, benchmark, text, item_id, item_text)
    words = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != into]).alias("row"),
        _digest(words).alias("digest"),
        _words(words).alias("n_words"),
    )
    none = F.array()
    return rows.join(hits, "digest", "left").select(
        "row.*",
        F.struct(
            "n_words",
            F.coalesce("spans", none.cast(SPANS)).alias("spans"),
            F.coalesce("items", none.cast("array<string>")).alias("items"),
        ).alias(into),
    )


def without_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that :func:`with_benchmark_hits` finds no item in, unchanged."""
    hits = benchmark_passages(docs, benchmark, text, item_id, item_text).select("digest")
    same = _digest(docs[text].cast("string")) == hits["digest"]
    return docs.join(hits, same, "left_anti")


def covered_words(spans: str) -> F.Column:
    """Number of word positions in a column of spans."""
    lengths = F.transform(spans, lambda s: s[1] - s[0])
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
