"""How much text conversations share: the trie of their common beginnings.

Conversations are sorted by their turns and cut into shards. A shard writes its
part of the trie as balanced parentheses, one pair per node in preorder, so a
node's subtree lies between its pair. The excess (open minus closed) and its least
value over blocks of 1, 2, 4 ... positions find every closing parenthesis; sums
over the positions in between then give leaves and savings.

Nodes on the first and last path of a shard may go on in the next one. These
spines are few. They are merged by the digest of their path, and what two shards
both counted at their seam is taken off once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.llm.scratch import stored

# Turns that a shard holds in memory.
SHARD_TURNS = 1 << 18
DIGEST = 32  # characters of a turn's digest

_NODES = pa.schema([
    ("shard", pa.int64()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.list_(pa.int64())),
    # Only for nodes that may go on in another shard, and for their children (up).
    ("path", pa.string()), ("up", pa.string()), ("size", pa.int64()), ("first", pa.bool_()),
    ("last", pa.bool_())])
_SCHEMA = ("shard long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, ends array<long>, path string, up string, size long, "
           "first boolean, last boolean")


def find_close(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Positions of the parentheses that close those at ``opened``."""
    blocks = [excess]
    while len(blocks[-1]) > 1:
        odd = blocks[-1]
        if len(odd) % 2:
            odd = np.append(odd, odd[-1])
        blocks.append(np.minimum(odd[::2], odd[1::2]))
    wanted, at = excess[opened] - 1, opened + 1
    level = np.full(len(at), -1)
    for k, least in enumerate(blocks):  # up, until a block holds the wanted excess
        inside = np.minimum(at, len(least) - 1)
        hit = (level < 0) & (least[inside] <= wanted)
        if k + 1 < len(blocks):  # a left half is looked at with its right half
            hit &= at % 2 == 1
        level[hit] = k
        at = np.where(level < 0, (at + at % 2) // 2, at)
    for k in range(len(blocks) - 1, 0, -1):  # down, to its first position
        below = level >= k
        left = np.minimum(2 * at, len(blocks[k - 1]) - 1)
        at = np.where(below, left + (blocks[k - 1][left] > wanted), at)
    return at


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from ``first`` to ``last``, both included."""
    exponent = np.frexp(last - first + 1)[1] - 1
    found, span = np.empty(len(first), values.dtype), values
    for k in range(exponent.max(initial=0) + 1):
        now = exponent == k
        found[now] = np.minimum(span[first[now]], span[last[now] - (1 << k) + 1])
        span = np.minimum(span[:-(1 << k)], span[1 << k:])
    return found


def _shared_turns(a: str, b: str) -> int:
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + DIGEST] == b[at:at + DIGEST]:
        at += DIGEST
    return at // DIGEST


def _spine(path: str) -> list[str]:
    """A digest of each beginning of a path, the empty one included."""
    so_far, found = hashlib.md5(), []
    for at in range(0, len(path) + 1, DIGEST):
        found.append(so_far.hexdigest())
        so_far.update(path[at:at + DIGEST].encode())
    return found


def shard_nodes(shard: int, ids: list[int], paths: list[str], sizes: list[list[int]]) -> pa.RecordBatch:
    """The nodes of sorted conversations, with sums over these alone."""
    ids, rows = np.array(ids, np.int64), len(ids)
    length = np.array([len(p) // DIGEST for p in paths])
    shared = np.array([0, *map(_shared_turns, paths, paths[1:])])
    opens, closes = length - shared, np.append(0, length[:-1]) - shared
    runs = np.concatenate([[1], np.column_stack([closes, opens]).ravel(), [length[-1] + 1]])
    signs = np.repeat(np.tile([1, -1], rows + 1), runs)
    excess = np.cumsum(signs)

    opened = np.flatnonzero(signs == 1)
    closed = find_close(excess, opened)
    depth = excess[opened] - 1
    first = np.append(0, np.repeat(np.arange(rows), opens))
    # Where each conversation's own turns begin; it lies below all nodes closed later.
    begins = 1 + np.cumsum(closes) + np.cumsum(opens) - opens
    last = np.searchsorted(begins, closed, "right") - 1
    members = last - first + 1

    nodes = len(opened)
    text = np.concatenate([np.array(s, np.int64) for s in sizes])
    start = np.cumsum(length) - length
    size = np.append(0, text[(start[first] + depth - 1)[1:]])
    leaf = np.append(0, np.cumsum((signs[:-1] == 1) & (signs[1:] == -1)))
    saved = np.append(0, np.cumsum((members - 1) * size))
    node = np.arange(nodes)
    by_depth = np.sort(depth * nodes + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * nodes + node) - 1] % nodes
    smallest = _least(ids, first, last)

    on_first, on_last = first == 0, last == rows - 1
    path = np.full(nodes, None, object)
    path[on_last] = _spine(paths[-1])
    path[on_first] = _spine(paths[0])
    up = path[parent]
    up[0] = None
    upper = smallest[parent].astype(object)
    upper[0] = None
    columns = [
        np.full(nodes, shard), depth, smallest, upper, members, np.bincount(parent[1:], minlength=nodes),
        leaf[closed] - leaf[opened], saved[node + (closed - opened + 1) // 2] - saved[node],
        pa.ListArray.from_arrays(np.searchsorted(np.cumsum(opens), np.arange(nodes + 1)).astype(np.int32), ids),
        path, up, size, on_first, on_last]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, f.type)
                            for c, f in zip(columns, _NODES)], schema=_NODES)


def _shards(shard_turns: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, turns = None, [], 0
        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if shard is None:
                    shard = part << 32
                rows.append(row)
                turns += len(row[2]) + 1
                if turns >= shard_turns:
                    yield shard_nodes(shard, *map(list, zip(*rows)))
                    shard, rows, turns = shard + 1, [], 0
        if rows:
            yield shard_nodes(shard, *map(list, zip(*rows)))
    return build


def turn_lists(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: per turn, in order, a digest of role and text and the text's length.

    ``rows`` has ``conv_id, turn, role, text``. A null role or text counts as empty; null
    turns come first, equal ones in the order of their digests. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = rows.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)).alias("digest"),
        F.char_length(text).cast("long").alias("size"))
    listed = narrow.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "digest", "size"))).alias("turns"))
    return listed.select(F.col("conv_id").cast("long"),
                         F.transform("turns", lambda t: F.struct(t["digest"], t["size"])).alias("turns"))


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations, the empty one included.

    ``conversations`` has a unique ``conv_id`` and ``turns`` as :func:`turn_lists` gives
    them; a conversation may have none. Per beginning: its smallest member as ``conv_id``
    and its ``depth`` in turns, which together are unique; ``parent_conv_id``; ``n_convs``,
    the conversations that begin so; ``n_children``, ``n_leaves``; ``saved_tokens``, the
    characters that need not be read again if each beginning at or below this one is
    kept; ``ends``, the conversations that are no longer than this, in order. No
    conversations have no beginnings.
    """
    order = ["path", "conv_id"]
    ranged = conversations.select(
        F.array_join("turns.digest", "").alias("path"), "conv_id", F.col("turns.size").alias("sizes")
    ).repartitionByRange(*order).sortWithinPartitions(*order)
    nodes = stored(ranged.select(F.spark_partition_id().alias("part"), "conv_id", "path", "sizes")
                   .mapInArrow(_shards(shard_turns), _SCHEMA), "nodes")

    spines = nodes.where("path IS NOT NULL")
    # One number per shard.
    follows = spines.select("shard").distinct().withColumn(
        "next", F.lead("shard").over(Window.orderBy("shard")))
    deepest = F.max("depth").over(Window.partitionBy("shard"))
    left = spines.where("last").withColumn("deepest", deepest).join(follows, "shard")
    right = spines.where("first").select(F.col("shard").alias("next"), "path")
    below = Window.partitionBy("shard").orderBy(F.desc("depth"))
    seam = left.join(right, ["next", "path"]).withColumn("common", F.max("depth").over(below))
    twice = seam.select(
        "path", "shard", F.lit(None).cast("long").alias("conv_id"), "depth", F.lit(0).alias("n_convs"),
        F.when(F.col("depth") < F.col("common"), -1).otherwise(0).alias("n_children"),
        F.when(F.col("deepest") == F.col("common"), -1).otherwise(0).alias("n_leaves"),
        F.sum("size").over(below).alias("saved_tokens"), F.lit(None).cast("array<long>").alias("ends"),
        F.lit(None).cast("string").alias("up"))
    merged = stored(spines.select(twice.columns).union(twice).groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("up").alias("up"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.when(F.size("ends") > 0, F.struct("shard", "ends")))),
                              lambda e: e["ends"])).alias("ends")), "spines")

    # A shard's nodes look up parents among its own spines, so that no parent is a hot key.
    parents = merged.select(F.col("path").alias("up"), F.col("conv_id").alias("merged_id"))
    in_shard = spines.select("shard", F.col("path").alias("up")).join(parents, "up")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    inner = (nodes.where("path IS NULL").join(in_shard, ["shard", "up"], "left")
             .withColumn("parent_conv_id", F.coalesce("merged_id", "parent_conv_id")))
    outer = merged.join(parents, "up", "left").withColumnRenamed("merged_id", "parent_conv_id")
    return inner.select(columns).union(outer.select(columns))
