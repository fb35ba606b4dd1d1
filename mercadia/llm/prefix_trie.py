"""The trie of conversation prefixes: what conversations share from their first turn on.

Every distinct sequence of first turns is a node, and the conversations that
begin with it are its members.  Training on a node's turns once instead of
once per member saves the tokens of all other members.

Conversations are sorted by their turns, so a node's members lie side by
side.  ``shared[i]`` is the number of turns that conversations i-1 and i have
in common.  A sparse table holds the least of it over every stretch whose
length is a power of two, and each node finds the ends of its members by a
binary search over that table, on its own and all at once.

Tasks work on ranges of the sorted conversations and know from their
neighbours only how many turns the ranges share.  Prefixes that several
ranges share, at most one chain per border, are put together from one partial
row per range.  So an opening that a third of all conversations share, or
thousands of equal conversations, never meet in one task.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercadia.operators.relational import broadcast_if_small
from mercadia.plans.storage import shared_dir

IDS_PER_ROW = 1 << 16
BROADCAST_ROWS = 100_000
WORD = r"[^\x20\x09-\x0D]+"
_NONE = hashlib.sha256().hexdigest()
_SCHEMA = (
    "key binary, parent_key binary, part long, piece long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)
_ARROW = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary())]
    + [(c, pa.int64()) for c in ("part", "piece", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.string())]
)


class RangeMinimum:
    """Least values over any stretch of an array, and how far values stay at or above a bound."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(self._levels[-1]) > 1 << len(self._levels) - 1:
            last, half = self._levels[-1], 1 << len(self._levels) - 1
            self._levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Least value from ``start`` to before ``stop``, a stretch that isn't empty."""
        level = np.frexp(stop - start)[1] - 1
        found = np.empty(len(start), self._levels[0].dtype)
        for k, values in enumerate(self._levels):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(values[start[at]], values[stop[at] - (1 << k)])
        return found

    def reach_right(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """End of the longest stretch from ``start`` on whose values are all at least ``bound``."""
        at = start.copy()
        for k in reversed(range(len(self._levels))):
            values = self._levels[k]
            fits = at < len(values)
            fits[fits] = values[at[fits]] >= bound[fits]
            at[fits] += 1 << k
        return at

    def reach_left(self, stop: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Start of the longest stretch before ``stop`` whose values are all at least ``bound``."""
        at = stop.copy()
        for k in reversed(range(len(self._levels))):
            values, first = self._levels[k], at - (1 << k)
            fits = first >= 0
            fits[fits] = values[first[fits]] >= bound[fits]
            at[fits] -= 1 << k
        return at


def _shared(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of first turns that each conversation shares with the one before it (0 for the first)."""
    common = np.minimum(sizes[:-1], sizes[1:])
    pair = np.repeat(np.arange(len(common)), common)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    differ = (turns[starts[pair] + place] != turns[starts[pair + 1] + place]).any(axis=1)
    found = common.copy()
    np.minimum.at(found, pair[differ], place[differ])
    return np.concatenate([[0], found])


def _prefix_keys(turns: np.ndarray, depth: int) -> list[bytes]:
    """Keys of the prefixes of 0 to ``depth`` turns."""
    state, keys = hashlib.sha256(), []
    for place in range(depth + 1):
        keys.append(state.copy().digest()[:16] + place.to_bytes(4, "big"))
        if place < depth:
            state.update(turns[place].tobytes())
    return keys


def _nodes(ids: np.ndarray, turns: np.ndarray, words: np.ndarray, sizes: np.ndarray, before: int, after: int, part: int) -> Iterator[tuple]:
    """Rows of all prefixes in one range; ``before`` and ``after`` turns are shared with its neighbours (-1: none)."""
    n, starts = len(ids), np.cumsum(sizes) - sizes
    shared = _shared(turns, starts, sizes)
    shared[0] = before
    following = np.append(shared[1:], after)
    extents, smallest = RangeMinimum(shared), RangeMinimum(ids)

    # A prefix stands at the first conversation that has it, so prefixes come in preorder.
    least = shared + 1
    least[0] = 0
    counts = sizes - least + 1
    first = np.cumsum(counts) - counts
    row = np.repeat(np.arange(n), counts)
    depth = np.arange(len(row)) - first[row] + least[row]
    end = extents.reach_right(row + 1, depth)
    members = end - row
    new = (row > 0) | (depth > before)
    subtree_end = np.append(first, len(row))[end]

    beyond = np.flatnonzero((depth == least[row]) & (row > 0))
    parent = np.arange(len(row)) - 1
    left = extents.reach_left(row[beyond] + 1, depth[beyond] - 1)
    left = np.maximum(left - 1, 0)
    parent[beyond] = first[left] + depth[beyond] - 1 - least[left]

    def total(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[stop] - sums[start]

    running = np.concatenate([[0], np.cumsum(words)])
    last = starts[row] + depth - 1
    own = np.where(depth > 0, words[np.maximum(last, 0)] if len(words) else 0, 0)
    above = running[np.maximum(last, starts[row])] - running[starts[row]]
    spoken = total(running[starts + sizes] - running[starts], row, end) - members * above
    saved = spoken - total(own * new, np.arange(len(row)), subtree_end)
    leaves = total(following < sizes, row, end)
    children = np.bincount(parent[new & (parent >= 0)], minlength=len(row))
    conv = smallest.least(row, end)

    # Conversations that end with a prefix are the first of its members.
    equal = np.append((shared[1:] == sizes[1:]) & (sizes[1:] == sizes[:-1]), False)
    run_end = np.flatnonzero(~equal)
    run_end = run_end[np.searchsorted(run_end, np.arange(n))] + 1
    open_end = (end == n) & (depth <= after)
    keys = [_prefix_keys(turns[starts[r] : starts[r] + sizes[r]], size) for r, size in ((0, max(before, 0)), (n - 1, max(after, 0)))]

    def key(node: int) -> bytes | None:
        if not new[node]:
            return keys[0][depth[node]]
        return keys[1][depth[node]] if open_end[node] else None

    for node in range(len(row)):
        r, d = row[node], depth[node]
        ends = ids[r : run_end[r]] if d == sizes[r] else ids[:0]
        mine, up = key(node), parent[node]
        upper = key(up) if up >= 0 else None
        figures = [conv[node], d, conv[up] if up >= 0 else None, members[node], children[node], leaves[node], saved[node]]
        if mine is None:
            text = hashlib.sha256(",".join(map(str, ends.tolist())).encode()).hexdigest() if len(ends) else _NONE
            yield (None, upper, part, 0, *figures, text)
            continue
        for piece, start in enumerate(range(0, max(len(ends), 1), IDS_PER_ROW)):
            text = ",".join(map(str, ends[start : start + IDS_PER_ROW].tolist()))
            yield (mine, upper, part, piece, *figures[:3], *(figures[3:] if piece == 0 else [0] * 4), text)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*found, strict=True), _ARROW, strict=True)], schema=_ARROW
        )

    for row in rows:
        found.append(row)
        if len(found) >= 4096:
            yield batch()
            found.clear()
    if found:
        yield batch()


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes put together from their rows, which come in order; only one is held at a time."""

    def whole() -> Iterator[tuple]:
        current, state, empty = None, None, True
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or row[0] != current[0]:
                    if current is not None:
                        yield (*current[:11], state.hexdigest())
                    current, state, empty = list(row), hashlib.sha256(), True
                else:
                    current[4] = min(current[4], row[4])
                    current[7:11] = [a + b for a, b in zip(current[7:11], row[7:11], strict=True)]
                if row[11]:
                    state.update(("" if empty else ",").encode() + row[11].encode())
                    empty = False
        if current is not None:
            yield (*current[:11], state.hexdigest())

    return _batches(whole())


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest member and ``depth`` the number of turns;
    ``parent_conv_id`` is the parent's ``conv_id``, null for the root.
    ``n_convs``, ``n_children`` and ``n_leaves`` count members, children and the
    childless prefixes at or below this one.  ``saved_tokens`` adds up, over
    the same prefixes, the words of the last turn times the members but one.
    ``ends_sha256`` is the digest of the ids, joined by commas, of the
    conversations that end here.

    Null roles and texts count as empty.  Turns are ordered by ``turn``, nulls
    first, and equal ones by their content.  Repeated rows are turns of their
    own.  Rows with a null ``conv_id`` belong to no conversation and are left
    out.  ``conversations`` may name (by ``conv_id``) some without any turn;
    they are members of the root.  Without conversations there are no rows.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["said"].dataType).alias("said"))
        rows = rows.unionByName(silent)
    said = F.array_sort(F.collect_list("said"))
    ranges = (
        rows.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(said.alias("said"))
        .select(
            "conv_id",
            F.transform("said", lambda t: F.struct(t["a"], t["b"])).alias("path"),
            F.transform("said", lambda t: t["words"]).alias("words"),
        )
        .orderBy("path", "conv_id")
        .checkpoint()
    )

    def common(one: str, other: str) -> F.Column:
        differ = F.array_position(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), False)
        return F.coalesce(F.when(differ == 0, F.size(one)).otherwise(differ - 1), F.lit(-1))

    # Three numbers per partition: how many turns it shares with its neighbours.
    by_part = Window.orderBy("part")
    borders = {
        r["part"]: (r["before"], r["after"])
        for r in ranges.groupBy(F.spark_partition_id().alias("part"))
        .agg(F.min("path").alias("low"), F.max("path").alias("high"))
        .select("*", F.lag("high").over(by_part).alias("previous"), F.lead("low").over(by_part).alias("next"))
        .select("part", common("previous", "low").alias("before"), common("high", "next").alias("after"))
        .collect()
    }

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        path, words = (table.column(c).combine_chunks() for c in ("path", "words"))
        flat = path.flatten()
        hashes = np.column_stack([flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
        part = TaskContext.get().partitionId()
        yield from _batches(
            _nodes(
                table.column("conv_id").to_numpy(),
                hashes,
                words.flatten().to_numpy(zero_copy_only=False),
                np.diff(path.offsets.to_numpy()).astype(np.int64),
                *borders[part],
                part,
            )
        )

    found = ranges.mapInArrow(find, _SCHEMA).checkpoint()
    split = found.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "part", "piece")
    split = split.mapInArrow(_joined, _SCHEMA).checkpoint()
    nodes = found.where("key IS NULL").unionByName(split)
    # Prefixes with a known parent get a key of their own, so they don't pile up on the null one.
    up = F.coalesce("parent_key", F.concat(F.col("conv_id").cast("string"), F.lit("/"), F.col("depth").cast("string")).cast("binary"))
    parents = broadcast_if_small(split.select(F.col("key").alias("up"), F.col("conv_id").alias("of_parent")), BROADCAST_ROWS)
    return (
        nodes.withColumn("up", up)
        .join(parents, "up", "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("of_parent", "parent_conv_id").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.col("ends").alias("ends_sha256"),
        )
    )
