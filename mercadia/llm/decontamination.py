"""Find passages of test questions in documents with one Aho-Corasick automaton.

Benchmark items are cut into windows of ``WINDOW_WORDS`` consecutive words.
All windows go into one automaton, which reads the normalised text of each
document once and reports every window that occurs in it.  Reported places
are mapped back to words, and on request to code points of the original text.

Words are runs of a-z, 0-9 and characters beyond ASCII, after lower-casing
A-Z; everything else separates words.  An item of fewer words than a window,
but at least one, is a single window.

The automaton holds the benchmark, not the corpus: its size is measured
before it is sent to the tasks, and a benchmark beyond ``BLOCK_BYTES`` is
searched in several blocks of items.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
BLOCK_BYTES = 64 << 20

_NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def windows_of(words: list[bytes], width: int = WINDOW_WORDS) -> set[bytes]:
    """The windows of one item, each as its words between single spaces."""
    if not words:
        return set()
    return {b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def _searcher(windows: dict[bytes, tuple[int, list[int]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, found in windows.items():
        # Latin-1 gives one character per byte; the spaces keep matches on whole words.
        automaton.add_word(f" {window.decode('latin-1')} ", found)
    automaton.make_automaton()
    return automaton


_built: dict[str, ahocorasick.Automaton] = {}


def _automaton(block: dict[bytes, tuple[int, list[int]]], key: str) -> ahocorasick.Automaton:
    """The automaton of a block, built once in each Python worker."""
    if key not in _built:
        while len(_built) > 3:
            _built.pop(next(iter(_built)))
        _built[key] = _searcher(block)
    return _built[key]


def _blocks(benchmark: DataFrame, item: str, text: str, width: int) -> Iterator[dict[bytes, tuple[int, list[int]]]]:
    """Windows of the benchmark with the items that hold them, in blocks of bounded size."""
    block: dict[bytes, tuple[int, list[int]]] = {}
    size = 0
    rows = benchmark.select(F.col(item), F.col(text)).where(F.col(item).isNotNull() & F.col(text).isNotNull())
    for name, content in rows.toLocalIterator():
        words = normal_words(content)
        for window in windows_of(words, width):
            if window not in block:
                block[window] = (min(width, len(words)), [])
                size += len(window)
            if name not in block[window][1]:
                block[window][1].append(name)
        if size > BLOCK_BYTES:
            yield block
            block, size = {}, 0
    yield block


def scan(words: list[bytes], automata: list[ahocorasick.Automaton]) -> tuple[np.ndarray, set]:
    """Which words lie in an occurrence of a window, and the items those windows belong to."""
    change = np.zeros(len(words) + 1, np.int64)
    items: set = set()
    starts = None
    text = f" {b' '.join(words).decode('latin-1')} "
    for automaton in automata:
        if not len(automaton):
            continue
        for end, (width, names) in automaton.iter(text):
            if starts is None:
                starts = np.cumsum([0] + [len(w) + 1 for w in words])
            last = int(np.searchsorted(starts, end))  # the match ends with the space after its last word
            change[last - width] += 1
            change[last] -= 1
            items.update(names)
    return np.cumsum(change[:-1]) > 0, items


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Hit stretches as code points of the original text, end exclusive."""
    found: list[dict[str, int]] = []
    previous = False
    for match, is_hit in zip(_ORIGINAL_WORD.finditer(text), hit.tolist(), strict=True):
        if is_hit and previous:
            found[-1]["end"] = match.end()
        elif is_hit:
            found.append({"start": match.start(), "end": match.end()})
        previous = is_hit
    return found


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    doc: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    width: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: its word counts, the items found in it and where.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``n_items``, ``items_sha256`` (of the item ids as text,
    sorted and comma-joined), ``contaminated``, ``items`` and ``spans`` (code
    points of the original text).  A null or wordless text has zero words and
    no hits; repeated rows give repeated results; a benchmark without words
    finds nothing.  Items with a null id or text are skipped.
    """
    spark = documents.sparkSession
    blocks = list(_blocks(benchmark, item, item_text, width))
    sent = [spark.sparkContext.broadcast(b) for b in blocks]
    keys = [hashlib.sha256(repr(sorted(b.items())).encode()).hexdigest() for b in blocks]
    id_type = documents.schema[doc].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [_automaton(b.value, k) for b, k in zip(sent, keys, strict=True)]
        for batch in batches:
            rows = defaultdict(list)
            for content in batch.column(1):
                content = content.as_py() or ""
                words = normal_words(content)
                hit, items = scan(words, automata)
                names = sorted(map(str, items))
                rows["n_words"].append(len(words))
                rows["n_hit"].append(int(hit.sum()))
                rows["n_items"].append(len(names))
                rows["items_sha256"].append(hashlib.sha256(",".join(names).encode()).hexdigest())
                rows["contaminated"].append(bool(names))
                rows["items"].append(names)
                rows["spans"].append(_spans(content, hit) if names else [])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)]
                + [pa.array(rows[c], t) for c, t in (
                    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                    ("items_sha256", pa.string()), ("contaminated", pa.bool_()),
                    ("items", pa.list_(pa.string())), ("spans", span))],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items", "spans"],
            )

    return documents.select(F.col(doc).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        search,
        f"doc_id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
        "items array<string>, spans array<struct<start: long, end: long>>",
    )
