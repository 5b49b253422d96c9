"""Token counts of the sections of a document.

A document is encoded once and as a whole, since tokens at the seams of
separately encoded sections would differ. The byte span of each token then
tells which section it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sessionkit.llm.storage import with_key
from sessionkit.llm.tokens import bpe


def section_starts(data: bytes) -> np.ndarray:
    """Byte offsets at which the lines of a text begin; a line keeps its line feed."""
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x0A) + 1
    starts = np.concatenate([[0], breaks])
    return starts[:-1] if len(starts) > 1 and starts[-1] == len(data) else starts


def tokens_by_section(token_lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens of each section.

    Both the tokens and the sections lie side by side in text order. A token
    that reaches over a boundary counts where its first byte lies.
    """
    first_bytes = np.cumsum(token_lengths) - token_lengths
    section = np.searchsorted(starts, first_bytes, side="right") - 1
    return np.bincount(section, minlength=len(starts))


def _characters_before(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Code points that begin before each byte offset."""
    if data.isascii():
        return offsets
    begins = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(begins)])[offsets]


def section_token_counts(
    docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each line of each document with the tokens that begin in it.

    Columns: ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (code
    points, end exclusive), ``n_tokens``. The counts of a document add up to
    its token count as a whole. A null or empty text is one empty section;
    repeated rows are counted each on their own.
    """
    rows = with_key(docs, doc_id, text)
    schema = T.StructType(
        [T.StructField("doc_id", rows.schema["key"].dataType)]
        + [T.StructField(c, T.IntegerType()) for c in ("section", "start", "end", "n_tokens")]
    )

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe(tokenizer_dir)
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                yield _count(part.slice(at, 1000), tokenizer)

    return rows.mapInArrow(count, schema)


def _count(part: pa.RecordBatch, tokenizer) -> pa.RecordBatch:
    sections, begins, ends, counts = [], [], [], []
    for text in part["text"].to_pylist():
        data = (text or "").encode()
        starts = section_starts(data)
        ids = np.frombuffer(tokenizer.encode(text or ""), "<u4")
        counts.append(tokens_by_section(tokenizer.byte_lengths[ids], starts))
        borders = _characters_before(data, np.append(starts, len(data)))
        sections.append(np.arange(len(starts)))
        begins.append(borders[:-1])
        ends.append(borders[1:])
    document = np.repeat(np.arange(part.num_rows), [len(x) for x in sections])
    numbers = [np.concatenate(x).astype(np.int32) for x in (sections, begins, ends, counts)]
    return pa.RecordBatch.from_arrays(
        [part["key"].take(pa.array(document)), *map(pa.array, numbers)],
        names=["doc_id", "section", "start", "end", "n_tokens"],
    )
