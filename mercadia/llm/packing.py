"""Pack tokenised documents into training windows with next to no padding.

Every document becomes its token ids and a closing id.  What exceeds a window
fills windows of its own; the remainders of all documents of a task are
packed together by *minimum bin slack*.  The longest remainder opens a window,
and a subset-sum search over the lengths still in stock picks those that come
closest to the rest.  The totals that can be reached are the set bits of one
integer, extended length by length; walking back through its earlier states
tells how often each length is used.  Documents of one length are
interchangeable, so the same choice then fills as many windows as the stock
allows, however many documents share a length.

If even the best choice leaves more than ``SLACK`` tokens free, one more
document is cut to fill the window.  The last tokens of a task, too few for a
window, form shorter sequences whose lengths are powers of two, which training
can batch by length without padding.

Tasks pack what they read, so nothing is shuffled.  A task holds at most
``STOCK`` tokens of remainders besides the texts of one batch.
"""

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 2048
SLACK = 16
END_ID = 1
STOCK = 1 << 23
SEQUENCE_BITS = 33
ID_BYTES = 4

# Text pieces within which byte-level vocabularies join tokens.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Such vocabularies write white space and control bytes as letters from 256 on, in order.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(256 + place): byte for place, byte in enumerate(b for b in range(256) if b not in _PLAIN)}
_BYTES |= {chr(byte): byte for byte in _PLAIN}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


def token_encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian 32-bit numbers, by a vocabulary file's contents.

    Plain byte-level vocabularies whose ids follow the order of their merges
    take a path that gives the same ids several times as fast.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    given = json.loads(vocabulary)
    words, merges = given["model"]["vocab"], given["model"].get("merges", [])
    joined = [words["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in merges]
    if given["pre_tokenizer"] != _BYTE_LEVEL or given["normalizer"] or joined != sorted(joined):
        return encode
    special = {token["content"] for token in given["added_tokens"]}
    ranks = {bytes(_BYTES[c] for c in word): rank for word, rank in words.items() if word not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode_fast(text: str) -> bytes:
        try:
            return fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        except ValueError:  # very long runs of white space
            return encode(text)

    return encode_fast


def closest_lengths(stock: dict[int, int], room: int) -> dict[int, int]:
    """How often to take each length of ``stock`` so that the total comes closest to ``room`` from below."""
    full, states, lengths = 1 << room, [1], []
    for length in sorted((n for n in stock if n <= room and stock[n]), reverse=True):
        reached, left, step = states[-1], min(stock[length], room // length), 1
        while left:
            taken = min(step, left)
            reached |= (reached << taken * length) & (2 * full - 1)
            left, step = left - taken, 2 * step
        states.append(reached)
        lengths.append(length)
        if reached & full:
            break
    total, chosen = states[-1].bit_length() - 1, {}
    for length, before in zip(reversed(lengths), reversed(states[:-1]), strict=True):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


# A piece of a document: its id, the ids before it, the ids of the whole document, its own ids.
Piece = tuple[object, int, int, bytes]


def _cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    name, start, total, ids = piece
    at = ID_BYTES * length
    return (name, start, total, ids[:at]), (name, start + length, total, ids[at:])


def fill_windows(stock: dict[int, list[Piece]], window: int) -> Iterator[list[Piece]]:
    """Full windows of pieces, taken from ``stock``; what can't fill one stays there."""
    while stock:
        longest = max(stock)
        counts = {length: len(pieces) for length, pieces in stock.items()}
        counts[longest] -= 1
        chosen = closest_lengths(counts, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        counts[longest] += 1
        free = window - sum(length * n for length, n in chosen.items())
        needed, split = dict(chosen), 0
        if free > SLACK:
            rest = [length for length, n in counts.items() if n > chosen.get(length, 0)]
            if not rest:
                return
            split = max(rest)
            needed[split] = needed.get(split, 0) + 1
        for _ in range(min(counts[length] // n for length, n in needed.items())):
            pieces = [stock[length].pop() for length, n in chosen.items() for _ in range(n)]
            if split:
                head, tail = _cut(stock[split].pop(), free)
                pieces.append(head)
                stock[split - free].append(tail)
            yield pieces
        for length in [length for length, pieces in stock.items() if not pieces]:
            del stock[length]


def _short_windows(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """All pieces in sequences whose lengths are falling powers of two."""
    left = sum(len(p[3]) for p in pieces) // ID_BYTES
    pieces = pieces[::-1]
    while left:
        size = room = 1 << left.bit_length() - 1
        taken = []
        while room:
            piece = pieces.pop()
            if len(piece[3]) > ID_BYTES * room:
                piece, rest = _cut(piece, room)
                pieces.append(rest)
            taken.append(piece)
            room -= len(piece[3]) // ID_BYTES
        yield taken
        left -= size


def _windows(texts: Iterator[tuple[object, str | None]], encode: Callable[[str], bytes], window: int) -> Iterator[list[Piece]]:
    stock: dict[int, list[Piece]] = defaultdict(list)
    held = 0
    for name, text in texts:
        found = encode(text or "") + END_ID.to_bytes(ID_BYTES, "little")
        total = len(found) // ID_BYTES
        whole = total // window * window
        for start in range(0, whole, window):
            yield [(name, start, total, found[ID_BYTES * start : ID_BYTES * (start + window)])]
        if total > whole:
            stock[total - whole].append((name, whole, total, found[ID_BYTES * whole :]))
            held += total - whole
        if held > STOCK:
            yield from fill_windows(stock, window)
            held = sum(length * len(pieces) for length, pieces in stock.items())
    yield from fill_windows(stock, window)
    yield from _short_windows([piece for pieces in stock.values() for piece in pieces])


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers;
    they begin after ``start`` of the document's ``doc_tokens`` ids, the closing
    one included, and at ``offset`` of their sequence.  ``tokenizer`` is the path
    of a vocabulary file, by default the byte-level one in the folder that
    TOKENIZER_DIR names; it is read once and sent to the tasks.

    Null and empty texts consist of the closing id.  Repeated rows and null
    keys are documents of their own.  Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(zlib.compress(file.read().encode()))
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(zlib.decompress(vocabulary.value).decode())
        texts = (
            (name.as_py(), value.as_py())
            for batch in batches
            for name, value in zip(batch.column(0), batch.column(1), strict=True)
        )
        sequence, found = TaskContext.get().partitionId() << SEQUENCE_BITS, []

        def batch() -> pa.RecordBatch:
            columns = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [key_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3], strict=True)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for pieces in _windows(texts, encode, window):
            offset = 0
            for name, start, total, own in pieces:
                length = len(own) // ID_BYTES
                found.append((name, start, length, own, total, sequence, offset))
                offset += length
            sequence += 1
            if len(found) >= 4096:
                yield batch()
                found.clear()
        if found:
            yield batch()

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(rows.schema["doc_id"].dataType)
    named = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        pack, f"doc_id {named}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
