"""The trie of conversations: which beginnings they share, and how often.

Each conversation is a path of turns. Sorted by their paths, conversations with
the same beginning lie side by side, so a shard of the sorted table can finish
every node whose members it holds. Only nodes on the paths where the table was
split have members in several shards. That skeleton is known from how many turns
the paths on both sides of each split have in common. Its nodes get one row of
partial counts from each shard, and their sums are the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from hashlib import blake2b, sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.llm.storage import batches, stored

#: Bytes that stand for a turn in a path.
_WIDTH = 16
#: A larger skeleton is joined like any other table.
MOST_ROWS_TO_BROADCAST = 100_000

_NODE = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")]
    + [("ends", pa.list_(pa.int64())), ("split", pa.bool_())]
)
_NODE_SQL = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_bytes long, ends array<long>, split boolean"
)


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row for each distinct beginning, the empty one included.

    Columns: ``node`` (a digest of the beginning), ``conv_id`` (the smallest
    conversation with it), ``depth`` (its turns), ``parent_conv_id`` (that of
    the beginning one turn shorter), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes from here on), and ``saved_bytes``: what storing each node's
    last text once saves from here on.

    ``ends`` says which conversations a node ends: ``node`` and ``conv_ids``,
    ascending. A node with very many has several rows with ranges of ids.
    """

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame, conv_ids: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id``, ``path`` (16 bytes for each turn) and ``sizes`` (bytes of each text)."""
    said_by, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(said_by), said_by, said), 256), 1, 2 * _WIDTH)
    step = F.struct(F.col(turn).alias("turn"), digest.alias("digest"), F.octet_length(said).alias("size"))
    steps = turns.select(F.col(conv_id).cast("long").alias("conv_id"), step.alias("step"))
    if conv_ids is not None:
        known = conv_ids.select(F.col(conv_id).cast("long").alias("conv_id"))
        steps = steps.unionByName(known, allowMissingColumns=True)
    return (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))
    )


def _turns_in_common(one: Column, other: Column) -> Column:
    """How many turns two paths begin with alike; null if either is missing."""

    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([None if None in p else len(commonprefix(p)) // _WIDTH for p in pairs], pa.int32())

    return F.arrow_udf(count, "int")(one, other)


def _splits(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each shard, how deep its first path is shared with the shard before, and its last with the next.

    The driver gets two numbers for each shard; -1 means that there is no such shard.
    """
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")
    shared = ends.select("shard", "first", F.lag("last").over(order).alias("before")).select(
        "shard", F.coalesce(_turns_in_common(F.col("first"), F.col("before")), F.lit(-1)).alias("depth")
    )
    found = sorted(tuple(r) for r in shared.collect())
    after = [*found[1:], (None, -1)]
    return {shard: (before, then) for (shard, before), (_, then) in zip(found, after, strict=False)}


@dataclass(slots=True)
class _Open:
    """A node whose members are still being read. The counts are those of this shard."""

    key: bytes
    turn: bytes
    size: int
    continued: bool
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    inner: bool = False
    ends: list[int] = field(default_factory=list)
    #: Rows of finished children, which wait for this node's smallest conversation.
    waiting: list[list] = field(default_factory=list)


def _close(stack: list[_Open], after: int) -> Iterator[list]:
    """Finish the deepest open node; ``after`` is the depth down to which nodes go on in the next shard.

    Whatever must count once for a node in several shards counts where it begins
    (its own place, the one copy that is stored) or where it ends (being childless:
    longer paths come later). All counts are therefore sums over the shards.
    """
    node, depth = stack.pop(), len(stack)
    goes_on = depth <= after
    split = node.continued or goes_on
    node.saved += node.size * (node.n_convs - (not node.continued))
    node.n_leaves += not (node.inner or goes_on)
    for row in node.waiting:
        row[4] = None if split else node.conv_id
        yield row
    row = [
        node.key, stack[-1].key if stack else None, depth, node.conv_id, None, node.n_convs,
        node.n_children, node.n_leaves, node.saved, node.ends, split,
    ]  # in the order of the schema
    if not stack:
        yield row
        return
    above = stack[-1]
    above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
    above.n_convs += node.n_convs
    above.n_children += not node.continued
    above.n_leaves += node.n_leaves
    above.saved += node.saved
    if split or above.continued:
        yield row
    else:
        above.waiting.append(row)


def _shard_nodes(rows: Iterable[tuple], splits: dict[int, tuple[int, int]]) -> Iterator[list]:
    """Nodes of sorted ``(shard, conv_id, path, sizes)`` rows, each complete or split."""
    stack: list[_Open] = []
    shard, before, after = None, -1, -1
    for now, conv_id, path, sizes in rows:
        if now != shard:
            while stack:
                yield from _close(stack, after)
            shard, (before, after) = now, splits[now]
            stack.append(_Open(b"", b"", 0, continued=before >= 0))
        else:
            before = -1
        turns = [path[i : i + _WIDTH] for i in range(0, len(path), _WIDTH)]
        common = 0
        while common < min(len(turns), len(stack) - 1) and stack[common + 1].turn == turns[common]:
            common += 1
        while len(stack) > common + 1:
            yield from _close(stack, -1)
        for depth in range(common, len(turns)):
            key = blake2b(stack[-1].key + turns[depth], digest_size=_WIDTH).digest()
            stack[-1].inner = True
            stack.append(_Open(key, turns[depth], sizes[depth], continued=depth < before))
        end = stack[-1]
        end.conv_id = conv_id if end.conv_id is None else min(end.conv_id, conv_id)
        end.n_convs += 1
        end.ends.append(conv_id)
    while stack:
        yield from _close(stack, after)


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> PrefixTrie:
    """The trie of all conversations; see :class:`PrefixTrie`.

    Turns are ordered by number, nulls first, and turns with equal numbers by a
    digest of role and text; repeated rows are repeated turns. Null roles and
    texts count as empty. Rows without a conversation id take no part.
    ``conv_ids`` may name conversations, some of which have no turns and end at
    the root. Without any conversation there are no nodes.

    Conversations are spread by path and id, so neither a common beginning nor
    many copies of one conversation lie in one shard. A conversation's path, 24
    bytes a turn, must fit in a row.
    """
    paths = _paths(turns, conv_ids, conv_id, turn, role, text)
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = paths.repartitionByRange(tasks, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    shards = stored(ranges, "conversation-paths")
    splits = _splits(shards)

    def build(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("shard", "conv_id", "path", "sizes")
        rows = (row for part in parts for row in zip(*(part[c].to_pylist() for c in columns), strict=True))
        yield from batches(_shard_nodes(rows, splits), _NODE)

    found = stored(
        shards.repartitionById(tasks, "shard").sortWithinPartitions("path", "conv_id").mapInArrow(build, _NODE_SQL),
        "conversation-nodes",
    )
    counts = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    skeleton = (
        found.where("split")
        .groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in counts))
    )
    nodes = found.where("NOT split").unionByName(skeleton, allowMissingColumns=True)
    above = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    if sum(1 + depth for depth, _ in splits.values()) <= MOST_ROWS_TO_BROADCAST:
        above = F.broadcast(above)
    return PrefixTrie(
        nodes.join(above, "parent", "left").select(
            "node", "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *counts
        ),
        found.where(F.size("ends") > 0).select("node", F.col("ends").alias("conv_ids")),
    )


def _digests(parts: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple[bytes, str]]:
        node, digest = None, sha256()
        for part in parts:
            for key, ids in zip(part["node"].to_pylist(), part["ids"].to_pylist(), strict=True):
                if key != node:
                    if node is not None:
                        yield node, digest.hexdigest()
                    node, digest = key, sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
        if node is not None:
            yield node, digest.hexdigest()

    yield from batches(digests(), schema)


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, of the ascending ids of the conversations it ends, joined by commas.

    A digest needs its ids in order. They arrive as few long runs and are read one after another.
    """
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    return (
        ends.select("node", F.get("conv_ids", F.lit(0)).alias("first"), F.array_join("conv_ids", ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "first")
        .mapInArrow(partial(_digests, schema=schema), "node binary, ends_sha256 string")
    )
