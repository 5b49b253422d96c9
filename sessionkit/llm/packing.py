"""Packing tokenized documents into sequences of a fixed length.

Each task keeps a bounded number of open sequences and places each document
where it leaves the least room. When it fits nowhere, the fullest sequence is
filled up with the document's first tokens and written, so written sequences
have no padding. What a task still holds at its end becomes full sequences and
one remainder; the remainders of many tasks are joined the same way.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sessionkit.llm.storage import batches, stored, with_key
from sessionkit.llm.tokens import bpe

END_OF_DOCUMENT = 1
#: Remainders of so many tasks meet in one; each such group ends in one padded sequence.
TASKS_PER_MERGE = 256
_BYTES = 4


@dataclass(frozen=True, slots=True)
class Piece:
    """Consecutive token ids of one document (32-bit, little-endian)."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // _BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _BYTES
        return (
            Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[at:], self.doc_tokens),
        )


def fill(pieces, length: int) -> Iterator[list[Piece]]:
    """Sequences of ``length`` tokens from pieces in order; the last may be shorter."""
    held: list[Piece] = []
    room = length
    for piece in pieces:
        while len(piece) >= room:
            head, piece = piece.cut(room)
            yield [*held, head]
            held, room = [], length
        if len(piece):
            held.append(piece)
            room -= len(piece)
    if held:
        yield held


class OpenSequences:
    """Best-fit placement among at most ``most`` open sequences."""

    def __init__(self, length: int, most: int):
        self._length = length
        self._most = most
        self._rooms: list[tuple[int, int]] = []
        self._held: dict[int, list[Piece]] = {}
        self._made = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this fills."""
        while len(piece) >= self._length:
            head, piece = piece.cut(self._length)
            yield [head]
        while len(piece):
            at = bisect_left(self._rooms, (len(piece), -1))
            if at < len(self._rooms):
                room, number = self._rooms.pop(at)
            elif len(self._rooms) < self._most:
                room, number = self._length, self._made
                self._made += 1
                self._held[number] = []
            else:
                room, number = self._rooms.pop(0)
            head, piece = piece.cut(min(room, len(piece)))
            self._held[number].append(head)
            if len(head) == room:
                yield self._held.pop(number)
            else:
                insort(self._rooms, (room - len(head), number))

    def close(self) -> Iterator[list[Piece]]:
        """What is still open, joined; only the last sequence can be short."""
        yield from fill((p for held in self._held.values() for p in held), self._length)
        self._held, self._rooms = {}, []


def _rows(sequence: list[Piece], number: int) -> Iterator[tuple]:
    offset = 0
    for p in sequence:
        yield p.doc_id, p.start, len(p), p.ids, p.doc_tokens, number, offset
        offset += len(p)


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    length: int = 2048,
    open_sequences: int = 64,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    One row for each piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (32-bit little-endian values), ``doc_tokens`` (with
    the closing id 1), ``sequence_id`` and ``offset`` (place in the sequence,
    from 0 without gaps). Each token lies in exactly one piece. A null or empty
    text is the closing id alone; repeated rows are packed each on their own.
    An empty table gives no rows.
    """
    rows = with_key(docs, doc_id, text)
    schema = T.StructType(
        [
            T.StructField("doc_id", rows.schema["key"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    closing = END_OF_DOCUMENT.to_bytes(_BYTES, "little")

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe(tokenizer_dir)
        task = TaskContext.get().partitionId()
        packer = OpenSequences(length, open_sequences)

        def sequences() -> Iterator[list[Piece]]:
            for part in parts:
                for key, value in zip(part["key"].to_pylist(), part["text"], strict=True):
                    ids = tokenizer.encode(value.as_py() or "") + closing
                    yield from packer.add(Piece(key, 0, ids, len(ids) // _BYTES))
            yield from packer.close()

        def out() -> Iterator[tuple]:
            for i, sequence in enumerate(sequences()):
                short = sum(map(len, sequence)) < length
                for row in _rows(sequence, task << 32 | i):
                    yield (*row, task if short else None)

        yield from batches(out(), arrow)

    with_task = T.StructType([*schema, T.StructField("task", T.IntegerType())])
    arrow, arrow_pieces = to_arrow_schema(with_task), to_arrow_schema(schema)
    packed = stored(rows.mapInArrow(pack, with_task), "packing")

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("task", "ascending"), ("offset", "ascending")])
        fields = (group[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))
        joined = fill((Piece(*p) for p in zip(*fields, strict=True)), length)
        first = 1 << 62 | key[0].as_py() << 32
        rows = (row for i, s in enumerate(joined, first) for row in _rows(s, i))
        return pa.Table.from_batches(batches(rows, arrow_pieces), arrow_pieces)

    remainders = (
        packed.where("task IS NOT NULL")
        .groupBy(F.expr(f"task div {TASKS_PER_MERGE}"))
        .applyInArrow(merge, schema)
    )
    return packed.where("task IS NULL").drop("task").unionByName(remainders)

