"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint keeps the ``SKETCH_SIZE`` smallest hashes of a text's distinct
five-word shingles, written as 16 hex digits each in ascending order.  Two
fingerprints tell how alike their texts are, how much of one lies in the
other and how many distinct shingles a text has; fingerprints of parts merge
into that of the whole.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercadia.llm.text_arrays import shingle_sets

SKETCH_SIZE = 128
_HASH_RANGE = 2.0**64


def sketches(column: pa.Array, k: int = SKETCH_SIZE) -> Iterator[np.ndarray]:
    """The bottom-k sketch of every text of an Arrow column; empty for null or wordless texts."""
    for shingles in shingle_sets(column):
        yield shingles[:k]


def to_text(sketch: np.ndarray) -> str:
    """A sketch as fixed-width hex digits."""
    return sketch.astype(">u8").tobytes().hex()


def from_text(fingerprint: str | None) -> np.ndarray:
    """The sketch written in a fingerprint."""
    return np.frombuffer(bytes.fromhex(fingerprint or ""), ">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:k]


def _common(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among all of both texts; two empty texts are alike."""
    if not len(a) and not len(b):
        return 1.0
    union = merge(a, b, k)
    shared = np.intersect1d(a, b, assume_unique=True)
    return _common(union, shared) / len(union)


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * _HASH_RANGE / (float(a[k - 1]) + 1.0)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that also lie in the second."""
    if not len(a):
        return 1.0
    both = distinct_shingles(merge(a, b, k), k) * resemblance(a, b, k)
    return min(1.0, both / distinct_shingles(a, k))


def fingerprint_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", k: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id, fingerprint, n_shingles`` (estimated) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(sketches(batch.column(1), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(to_text, found), pa.string()), pa.array([distinct_shingles(s, k) for s in found], pa.float64())],
                names=["doc_id", "fingerprint", "n_shingles"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint string, n_shingles double"
    )


def compare_texts(
    rows: DataFrame, keep: list[str], fingerprints: dict[str, str], likenesses: dict[str, tuple[str, str]], k: int = SKETCH_SIZE
) -> DataFrame:
    """Fingerprints of several text columns of each row, and how alike pairs of them are.

    ``fingerprints`` maps result columns to text columns; ``likenesses`` maps
    result columns to two text columns each.  ``keep`` passes through.
    """
    texts = list(dict.fromkeys([*fingerprints.values(), *(c for pair in likenesses.values() for c in pair)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                found = {c: list(sketches(batch.column(len(keep) + i), k)) for i, c in enumerate(texts)}
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in range(len(keep))]
                    + [pa.array(map(to_text, found[c]), pa.string()) for c in fingerprints.values()]
                    + [
                        pa.array([resemblance(a, b, k) for a, b in zip(found[x], found[y], strict=True)], pa.float64())
                        for x, y in likenesses.values()
                    ],
                    names=[*keep, *fingerprints, *likenesses],
                )

    kept = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    made = [*kept, *(f"{c} string" for c in fingerprints), *(f"{c} double" for c in likenesses)]
    return rows.select(*keep, *[F.col(c).alias(f"text_{i}") for i, c in enumerate(texts)]).mapInArrow(run, ", ".join(made))


def merge_fingerprints(parts: DataFrame, by: str, fingerprint: str = "fingerprint", k: int = SKETCH_SIZE) -> DataFrame:
    """One merged fingerprint per ``by``.

    Hashes are ranked within each group after distinct ones are kept, and the
    ranking is cut to ``k`` in every task before the shuffle, so a group of
    any size stays small.
    """
    digits = F.expr(f"transform(sequence(0, length(`{fingerprint}`) div 16 - 1), i -> substr(`{fingerprint}`, i * 16 + 1, 16))")
    hashes = parts.select(F.col(by), F.explode(F.when(F.length(fingerprint) > 0, digits)).alias("h")).distinct()
    smallest = hashes.withColumn("n", F.row_number().over(Window.partitionBy(by).orderBy("h"))).where(F.col("n") <= k)
    merged = smallest.groupBy(by).agg(F.array_join(F.sort_array(F.collect_list("h")), "").alias(fingerprint))
    return parts.select(by).distinct().join(merged.withColumnRenamed(by, "__by"), F.col(by).eqNullSafe(F.col("__by")), "left").select(
        by, F.coalesce(fingerprint, F.lit("")).alias(fingerprint)
    )

