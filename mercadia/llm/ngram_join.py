"""Link documents whose word shingles overlap, by a join of parity sketches.

Two documents link when the Jaccard similarity of their five-word shingle
sets is at least ``THRESHOLD``.  Such sets of sizes x and y differ in at most
``(x + y) / 9`` shingles.

*Sketch.*  Shingles are dealt by hash to pieces, and each piece keeps the XOR
of its shingles' hashes.  One differing shingle changes one piece, so the
number of unequal pieces never exceeds the number of differing shingles.

*Size bands.*  Sizes are cut into bands; a band has more pieces than the
largest difference that similar sets in it can have, so by the pigeonhole
principle similar sets agree in some piece.  A document writes pieces for
its own band and, to meet larger partners, the next one.  Of more than
``PIECES`` pieces it writes the first ``PIECES``: similar sets agree in each
with probability over 0.44, so all 48 that must not be weak differ in less
than one pair in 10**12, as rare as an accident of the hashes.

*Weak pieces.*  Empty pieces are not written, and pieces shared by more than
``COMMON`` documents stem from common passages or from large groups of near
copies.  A document has a few pieces to spare and ignores its weak ones as
long as they are no more than that; its similar partners still meet it in
another piece.  Documents with more weak pieces belong to a large group, and
are compared there in blocks.

*Verification.*  Candidates are checked on the shingle sets of their whole
texts.  First each document meets its likeliest partner, then only pairs
that are not yet in one component.

Documents with equal shingle sets are one node throughout, so copies cost
nothing beyond the first pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercadia.llm.blocks import link_large_groups
from mercadia.llm.linking import connected_components
from mercadia.llm.text_arrays import mix, shingle_sets
from mercadia.plans.storage import shared_dir

THRESHOLD = 0.8
PIECES = 64
SPARE = 16
COMMON = 32


def _band_edges(limit: float = 1e12) -> np.ndarray:
    edges = [1]
    while edges[-1] < limit:
        edges.append(max(edges[-1] + 1, int(np.ceil(edges[-1] / THRESHOLD))))
    return np.array(edges)


_BANDS = _band_edges()


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit hash for a whole shingle set."""
    return int((mix(shingles).sum() + np.uint64(len(shingles))).astype(np.int64)) if len(shingles) else 0


def sketch_pieces(shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """``band, spare, keys`` for the document's own size band and the next one.

    ``spare`` is how many written pieces may be ignored; -1 marks a document
    with too many empty ones, which gets one key common to all such in the band.
    """
    size = len(shingles)
    own = int(np.searchsorted(_BANDS, size, side="right")) - 1
    for band in (own, own + 1):
        largest = int(_BANDS[band + 1]) - 1
        worst = 2 * largest // 9
        differ = int((size + min(1.25 * size, largest)) // 9)
        if not differ:
            continue  # only equal sets are similar
        pieces = -(-5 * worst // 4) + 2
        piece = shingles % np.uint64(pieces)
        if pieces > PIECES:
            used = piece < PIECES
            piece, values, spare = piece[used], shingles[used], SPARE
            pieces = PIECES
        else:
            values, spare = shingles, pieces - 1 - differ
        order = np.argsort(piece, kind="stable")
        piece = piece[order]
        starts = np.flatnonzero(np.diff(piece, prepend=np.uint64(1 << 32)))
        sums = np.bitwise_xor.reduceat(mix(values[order]), starts) if len(starts) else values[:0]
        salt = np.uint64((band + 1) << 32)
        keys = mix(sums ^ mix(piece[starts] + salt))
        spare -= pieces - len(starts)
        if spare < 0:
            keys = np.append(keys, mix(np.array([salt])))
        yield band, max(spare, -1), keys


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= round(100 * THRESHOLD) * (len(a) + len(b) - common)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys = [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            keys.append(set_key(shingles))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], names=["id", "n", "k"]
        )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, tag, bucket`` rows; the tag holds the band and the spare pieces."""

    def packed(parts: list) -> pa.RecordBatch:
        counts = [len(p[2]) for p in parts]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array([p[0] for p in parts], np.int64), counts)),
                pa.array(np.repeat(np.array([p[1] for p in parts], np.int32), counts)),
                pa.array(np.concatenate([p[2] for p in parts]).view(np.int64)),
            ],
            names=["node", "tag", "bucket"],
        )

    for batch in batches:
        parts = []
        for row, shingles in enumerate(shingle_sets(batch.column(2))):
            if set_key(shingles) != batch.column(1)[row].as_py():
                continue  # another row with the same id
            node = batch.column(0)[row].as_py()
            parts += [(node, band * 128 + spare + 1, keys) for band, spare, keys in sketch_pieces(shingles)]
            if len(parts) >= 1000:
                yield packed(parts)
                parts = []
        if parts:
            yield packed(parts)


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                keep = [_similar(x, y) for x, y in zip(*(shingle_sets(batch.column(c)) for c in (2, 3)), strict=True)]
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(check, "a long, b long")


def _similar_texts(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Which texts of two blocks are similar, as a matrix.

    Common shingles are counted by products of 0/1 matrices, a stretch of
    distinct shingles at a time.
    """
    sets = [list(shingle_sets(side)) for side in (left, right)]
    codes = np.unique(np.concatenate(sets[0] + sets[1]))
    common = np.zeros((len(left), len(right)), np.float32)
    places = [[np.searchsorted(codes, s) for s in side] for side in sets]
    for start in range(0, len(codes), 4096):
        held = []
        for side in places:
            matrix = np.zeros((len(side), 4096), np.float32)
            for row, at in enumerate(side):
                matrix[row, at[np.searchsorted(at, start) : np.searchsorted(at, start + 4096)] - start] = 1
            held.append(matrix)
        common += held[0] @ held[1].T
    union = np.add.outer(*([len(s) for s in side] for side in sets)) - common
    return 100 * common >= round(100 * THRESHOLD) * union


def _crowded(common: DataFrame) -> DataFrame:
    """``node, first`` of documents that have more weak pieces than they can spare."""
    weak = F.count(F.lit(1)).over(Window.partitionBy("node", "tag"))
    return common.select("node", "first", (weak > F.col("tag") % 128 - 1).alias("bound")).where("bound")


def link_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Null, empty and wordless texts have no
    shingles and link with nothing.  Repeated rows are copies of each other;
    rows with a null ``doc_id`` keep a null component and link nothing.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    members = rows.mapInArrow(_sets, "id long, n long, k long").checkpoint()
    nodes = members.where("n > 0 AND id IS NOT NULL").groupBy("k").agg(F.min("id").alias("node"))
    texts = rows.join(nodes.select(F.col("node").alias("id"), "k"), "id").select(F.col("id").alias("node"), "k", "text")

    bucket = Window.partitionBy("bucket")
    shared = (
        texts.mapInArrow(_pieces, "node long, tag int, bucket long")
        .select("*", F.count(F.lit(1)).over(bucket).alias("met"), F.min("node").over(bucket).alias("first"))
        .where("met > 1")
        .checkpoint()
    )
    few = shared.where(F.col("met") <= COMMON).select("bucket", "node")
    pairs = (
        few.withColumnRenamed("node", "a")
        .join(few.withColumnRenamed("node", "b"), "bucket")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("met"))
        .checkpoint()
    )
    involved = shared.select("node").distinct()
    texts = rows.join(involved.withColumnRenamed("node", "id"), "id", "left_semi").select(F.col("id").alias("node"), "text")
    likeliest = pairs.groupBy("b").agg(F.max_by("a", F.struct("met", -F.col("a"))).alias("a"))
    links = _verify(likeliest, texts).unionByName(link_large_groups(_crowded(shared.where(F.col("met") > COMMON)), texts, _similar_texts)).checkpoint()
    found = connected_components(links)
    rest = pairs.join(likeliest, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        rest = rest.join(found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    rest = rest.where("coalesce(of_a, a) != coalesce(of_b, b)")
    components = connected_components(links.unionByName(_verify(rest, texts)))

    classes = nodes.join(components, "node", "left").select("k", F.coalesce("component", "node").alias("component"))
    return members.join(classes, "k", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.when(F.col("id").isNotNull(), F.col("component"))).otherwise(F.col("id")).alias("component_id"),
    )
