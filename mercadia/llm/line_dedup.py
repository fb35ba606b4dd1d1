"""Remove lines that repeat across documents, also with a few edits.

Two lines link when they are within one edit for every ``CHARS_PER_EDIT``
characters of the longer one, and at least ``EDITS``.  No such pair is missed.

Lines within k edits differ little in length, and of any k + 1 separate pieces
of the longer line, the shorter one holds at least one unchanged, at most k
characters displaced.  So lines are dealt to tasks by their length, those
just below a task's lengths included.  A task indexes the k + 1 rarest pieces
of each of its lines and looks up every stretch of all lines in that index.
Lines that meet are verified by their exact edit distance, unless other links
connect them already.

Linked lines form classes, and the first line of a class, by document and
place, stays.  Lines shorter than ``EDIT_CHARS`` must be equal.  Blank lines,
of spaces and control characters alone, part paragraphs and always stay.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadia.llm.linking import connected_components
from mercadia.llm.text_arrays import SLICE_BYTES, SpanHashes, mix, slices, text_column
from mercadia.plans.storage import shared_dir

EDITS = 2
EDIT_CHARS = 40
CHARS_PER_EDIT = 20
# Characters of a piece: 3 fit in a line of 40 characters, and from 80 on k + 1 longer ones do.
PIECE, LONGER_PIECE, LONGER_FROM = 13, 16, 80
# Characters of the lines that a task indexes, at most and at least, and of those that it indexes at a time.
TASK_CHARS, LEAST_CHARS, INDEX_CHARS = 48_000_000, 1_000_000, 12_000_000
# Lines that meet are filtered so many pairs at a time, and those that may be alike verified.
PAIRS, VERIFIED = 1 << 19, 1 << 15
# Letters are told apart by so many values where bits say which places they have in a line.
LETTERS = 128
# Bits pay off for lines with so many characters in all, within at most so many edits.
MANY_CHARS, MOST_EDITS = 200_000, 255
# A piece is common if more than one line in so many has it.
COMMON = 256

_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def edits_within(length: np.ndarray) -> np.ndarray:
    """How many edits may part two lines of which the longer has ``length`` characters."""
    return np.maximum(EDITS, length // CHARS_PER_EDIT)


def lines_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: the first row, the slice's bytes, and each line's row, start and end."""
    data, offsets = text_column(column)
    for i, j in slices(offsets):
        part, begins = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        breaks = np.flatnonzero(part == 10)
        owner = np.concatenate([np.arange(j - i), np.searchsorted(begins, breaks, side="right") - 1])
        starts = np.concatenate([begins[:-1], breaks + 1])
        ends = np.concatenate([begins[1:], breaks])
        starts, ends = starts[np.lexsort([starts, owner])], ends[np.lexsort([ends, owner])]
        owner.sort()
        yield i, part, owner, starts, ends


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


def _characters(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    before = _sums((part & 0xC0) != 0x80)
    return before[ends] - before[starts]


def _cell(sizes: np.ndarray) -> np.ndarray:
    """Number of a range of lengths; lines within the edits are in the same or in neighbouring ones."""
    return (np.log(np.maximum(sizes, EDIT_CHARS) / EDIT_CHARS) / -np.log(1 - 1 / CHARS_PER_EDIT - 1e-3)).astype(np.int64)


def _deal(held: dict[int, int], cores: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every cell its first task and number of tasks, from the characters that cells hold.

    Neighbouring cells share a task while they fit; a larger cell gets several.
    Few lines are dealt to smaller tasks, so that all cores have some.
    """
    chars_a_task = min(TASK_CHARS, max(LEAST_CHARS, sum(held.values()) // (2 * cores)))
    first, tasks = np.zeros(max(held, default=0) + 2, np.int64), np.ones(max(held, default=0) + 2, np.int64)
    task, room = 0, chars_a_task
    for cell in range(len(first)):
        chars = held.get(cell, 0)
        if chars > room:
            task, room = task + tasks[cell - 1] if cell else task, chars_a_task
            tasks[cell] = max(1, -(-chars // chars_a_task))
        elif cell:
            tasks[cell] = tasks[cell - 1]
        first[cell], room = task, room - chars
    return first, tasks


def _dealt_lines(first: np.ndarray, tasks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task, indexed, line, text`` of lines that may have edits, for every task that looks at them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part, _, starts, ends in lines_of(batch.column(0)):
                sizes = _characters(part, starts, ends)
                long = sizes >= EDIT_CHARS
                starts, ends, sizes = starts[long], ends[long], sizes[long]
                if not len(starts):
                    continue
                # Every second string is a line, the others lie between lines.
                bounds = np.stack([starts, ends], axis=1).ravel().astype(np.int64)
                spans = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(part)))
                lines, at = np.unique(SpanHashes(_VALUES[part]).of(starts, ends), return_index=True)
                cell = _cell(sizes[at])
                rows, task, indexed = [], [], []
                for own, c in ((True, cell), (False, cell + 1)):
                    asked = np.flatnonzero(own | (first[c] != first[cell]))
                    for k in range(tasks[c[asked]].max(initial=0)):
                        to = asked[tasks[c[asked]] > k]
                        rows.append(to)
                        task.append(first[c[to]] + k)
                        indexed.append(own & (lines[to] % tasks[c[to]].astype(np.uint64) == k))
                rows = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(task)),
                        pa.array(np.concatenate(indexed)),
                        pa.array(lines[rows].view(np.int64)),
                        spans.take(pa.array(2 * at[rows])).cast(pa.string()),
                    ],
                    names=["task", "indexed", "line", "text"],
                )

    return run


def _stretches(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of texts: the first row, ``len + 1`` bounds in characters, and a hash of the stretch from each character on."""
    data, offsets = text_column(texts)
    for i, j in slices(offsets):
        part = data[offsets[i] : offsets[j]]
        bounds = _sums((part & 0xC0) != 0x80)[offsets[i : j + 1] - offsets[i]]
        hashes = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
        hashes = np.concatenate([hashes, np.zeros(width, np.uint64)])
        for step, factor in ((1, _VALUES[0]), (2, _VALUES[1]), (4, _VALUES[2]), (width - 8, _VALUES[3])):
            hashes = hashes[:-step] * (factor | np.uint64(1)) + hashes[step:]
        yield i, bounds, hashes * _VALUES[4]


def _pieces(texts: pa.Array, sizes: np.ndarray, indexed: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place of the rarest pieces of the indexed lines, one more than their edits; in order of hash."""
    keys, rows, places = [], [], []
    for i, bounds, hashes in _stretches(texts, width):
        here = np.flatnonzero(indexed[i : i + len(bounds) - 1])
        n = sizes[i + here] // width
        row = np.repeat(here, n)
        place = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * width
        keys.append(hashes[bounds[row] + place])
        rows.append((i + row).astype(np.int32))
        places.append(place.astype(np.int32))
    keys, rows, places = (np.concatenate(x) for x in (keys, rows, places))
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    n = np.diff(np.append(begins, len(order)))
    count = np.empty(len(order), np.int64)
    count[order] = np.repeat(n, n)
    # Where no piece is repeated, the first ones will do.
    rank = places // width
    crowded = np.zeros(len(sizes), bool)
    crowded[rows[count > 1]] = True
    some = np.flatnonzero(crowded[rows])
    some = some[np.lexsort([count[some], rows[some]])]
    rank[some] = np.arange(len(some)) - np.searchsorted(rows[some], rows[some])
    kept = order[(rank <= edits_within(sizes[rows]))[order]]
    return keys[kept], rows[kept], places[kept]


def _lookup(keys: np.ndarray) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Finds which of some hashes, but for those to skip, are among sorted distinct ``keys``, and where there."""
    bits = len(keys).bit_length()
    coarse, fine = np.uint64(64 - bits), np.uint64(61 - bits)
    head = _sums(np.bincount((keys >> coarse).astype(np.int64), minlength=1 << bits)).astype(np.int32)
    known = np.zeros(8 << bits, bool)
    known[keys >> fine] = True
    padded = np.append(keys, np.uint64((1 << 64) - 1))

    def find(hashes: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        maybe = known[hashes >> fine]
        maybe[skipped] = False
        hits = np.flatnonzero(maybe)
        wanted = hashes[hits]
        at, behind = head[wanted >> coarse], np.arange(len(hits))
        while len(behind):
            behind = behind[padded[at[behind]] < wanted[behind]]
            at[behind] += 1
        same = (padded[at] == wanted) & (at < len(keys))
        return hits[same], at[same]

    return find


def _connect(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups, named by their smallest row, after rows ``a`` and ``b`` were linked."""
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return group
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group != group[group]).any():
            group = group[group]


def _places(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, words: int) -> np.ndarray:
    """Where each letter stands in each line, one bit a character, with empty words around; words by lines and letters."""
    marks = np.zeros((int(sizes.max()) // 64 + 2 * words + 2, len(sizes) * LETTERS), np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    word = (place // 64 + words) * marks.shape[1] + owner * LETTERS + flat[starts[owner] + place]
    np.add.at(marks.reshape(-1), word, np.uint64(1) << (place % 64).astype(np.uint64))
    return marks


def _may_be_within(points: list[np.ndarray], a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, bool]:
    """Which pairs of lines are at most ``limit`` edits apart, and whether that is certain.

    Neighbouring cells of the distance table differ by at most one.  So two
    bits hold a cell, and a column's cells near the diagonal are worked out
    together, for all pairs at once.  If there are more than ``LETTERS`` letters,
    some count as equal, and a few pairs that are further apart may stay.
    """
    words = int(limit.max()) // 32 + 1
    half, one, top = 32 * words - 1, np.uint64(1), np.uint64(63)
    sizes = np.array([len(x) for x in points], np.int64)
    starts, flat = np.cumsum(sizes) - sizes, np.concatenate(points)
    number = np.zeros(0x110000, np.uint8)
    number[flat] = 1
    letters = np.flatnonzero(number)
    number[letters] = np.arange(len(letters)) % LETTERS
    flat = number[flat]
    lines, line = np.unique(a, return_inverse=True)
    marks = _places(flat, starts[lines], sizes[lines], words)
    found, longer = np.zeros(len(a), bool), sizes[a] - sizes[b]
    live = np.flatnonzero(np.abs(longer) <= limit)
    live = live[np.argsort(-sizes[b[live]], kind="stable")]
    row, at, ends = line[live] * LETTERS, starts[b[live]], sizes[b[live]]
    # Which cells are one more and one less than the cell above, and how often the lowest diagonal did not grow.
    begin = np.frombuffer(((1 << 64 * words) - (1 << 32 * words)).to_bytes(8 * words, "little"), np.uint64)
    more, less = np.repeat(begin[:, None], len(live), axis=1), np.zeros((words, len(live)), np.uint64)
    level, column = np.zeros(len(live), np.int64), 0
    while len(live):
        word, shift = divmod(column + 32 * words, 64)
        letter = row + flat[at + column]
        equal = marks[word : word + words + 1].take(letter, axis=1)
        equal = equal[:-1] >> np.uint64(shift) | (equal[1:] << np.uint64(64 - shift) if shift else np.uint64(0))
        total = (equal & more) + more
        carry = total < more
        while words > 1 and carry[:-1].any():
            total[1:] += carry[:-1]
            carry[1:] = carry[:-1] & (total[1:] == 0)
            carry[0] = False
        same = (total ^ more) | equal | less
        right, left = less | ~(same | more), same & more
        level += (same[-1] >> top).view(np.int64)
        below = same >> one
        below[:-1] |= same[1:] << top
        more, less = left | ~(below | right), below & right
        column += 1
        ended = int(np.searchsorted(-ends, -column))
        if ended < len(live) or column % 64 == 0:
            # From the lowest diagonal up to the one that ends in the last cell.
            up = half - longer[live]
            edits = half + column - level
            if ended < len(live):
                first = 64 * words - 1 - up[ended:] - 64 * np.arange(words)[:, None]
                cells = np.where(first < 64, ~np.uint64(0) << np.clip(first, 0, 63).astype(np.uint64), np.uint64(0))
                cells[-1] &= ~(one << top)
                fallen, risen = (np.bitwise_count(x[:, ended:] & cells).sum(axis=0, dtype=np.int64) for x in (less, more))
                found[live[ended:]] = edits[ended:] + fallen - risen <= limit[live[ended:]]
            on = np.flatnonzero((edits - up <= limit[live])[:ended])
            live, row, at, ends, level = (x[on] for x in (live, row, at, ends, level))
            more, less = more[:, on], less[:, on]
    return found, len(letters) <= LETTERS


def _alike(texts: pa.Array, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs of rows are within the edits.

    An edit changes the counts of at most four pairs of neighbouring characters
    by one each, so counts tell most others apart before the distance is
    computed.
    """
    used, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = which[: len(a)], which[len(a) :]
    points = _points(texts.take(pa.array(used)))
    flat = np.concatenate([*points, np.zeros(0, np.uint32)])
    owner = np.repeat(np.arange(len(used), dtype=np.int32), sizes[used])
    bins = owner[1:] * 256 + ((flat[:-1] * np.uint32(31) + flat[1:]) % 256).astype(np.int32)
    counts = np.bincount(bins[owner[1:] == owner[:-1]], minlength=256 * len(used)).reshape(-1, 256).astype(np.int32)
    limit = edits_within(np.maximum(sizes[a], sizes[b]))
    near = np.concatenate(
        [np.abs(counts[left[i : i + 2048]] - counts[right[i : i + 2048]]).sum(axis=1) for i in range(0, max(1, len(a)), 2048)]
    )
    near = near <= 4 * limit
    some, unsure = np.flatnonzero(near & (limit <= MOST_EDITS)), near.copy()
    if sizes[a[some]].sum() > MANY_CHARS:
        near[some], certain = _may_be_within(points, left[some], right[some], limit[some])
        unsure[some] = near[some] & (not certain)
    near[unsure] = within_edits([points[i] for i in left[unsure]], [points[i] for i in right[unsure]])
    return near


def _with_common_pieces(row: np.ndarray, key: np.ndarray, rows: np.ndarray, owner: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one of ``row`` and one of the ``n`` rows that share a key; ``rows[i]`` has key ``owner[i]``.

    The rows that have a key are kept as bits, so a row with many keys meets
    each of the others once and not once for every key that they share.
    """
    keys, number = np.unique(owner, return_inverse=True)
    wide = -(-n // 8)
    bits = np.zeros(len(keys) * wide, np.uint8)
    np.bitwise_or.at(bits, number * wide + rows // 8, np.uint8(1) << (rows % 8).astype(np.uint8))
    bits = bits.reshape(-1, wide)
    asked, what = np.divmod(np.unique(row * len(keys) + np.searchsorted(keys, key)), len(keys))
    step = max(1, (1 << 24) // n)
    for i in range(0, len(asked), step):
        some = asked[i : i + step]
        firsts = np.flatnonzero(np.concatenate([[True], np.diff(some) != 0]))
        met = np.unpackbits(np.bitwise_or.reduceat(bits[what[i : i + step]], firsts, axis=0), axis=1, count=n, bitorder="little")
        at, other = np.divmod(np.flatnonzero(met.view(bool)), n)
        yield some[firsts][at], other


def _connected(texts: pa.Array, sizes: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """For every text the first one that it is connected to, over pairs within the edits whose longer text is indexed."""
    group = np.arange(len(sizes))
    if indexed.any():
        width = LONGER_PIECE if sizes[indexed].min() >= LONGER_FROM else PIECE
        keys, rows, places = _pieces(texts, sizes, indexed, width)
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(begins[1:], len(keys))
        find = _lookup(keys[begins])
        before = _sums(sizes)
        # A piece that no other line has as a piece need not be looked up where it was taken from.
        single = begins[ends - begins == 1]
        single = np.sort(before[rows[single]] + places[single])
        met = []
        for i, bounds, hashes in _stretches(texts, width):
            own = single[slice(*np.searchsorted(single, before[[i, i + len(bounds) - 1]]))] - before[i]
            hits, key = find(hashes, own)
            row = np.searchsorted(bounds, hits, side="right") - 1
            use = (row < len(bounds) - 1) & ((ends[key] - begins[key] > 1) | (rows[begins[key]] != i + row))
            hits, key, row = hits[use], key[use], row[use]
            use = hits + width <= bounds[row + 1]
            met.append(np.stack([i + row, hits - bounds[row], key], axis=1)[use])
        row, place, key = np.concatenate(met).T
        first, stops = begins[key], ends[key]

        def link(group: np.ndarray, pairs: np.ndarray) -> np.ndarray:
            a, b = np.divmod(np.unique(pairs), len(sizes))
            tried = 1
            while len(a):
                # One link joins two groups, so only a few pairs of lines between them are compared at first.
                x, y = group[a], group[b]
                between = np.minimum(x, y) * len(sizes) + np.maximum(x, y)
                order = np.argsort(between, kind="stable")
                order = order[(x != y)[order]]
                a, b, between = a[order], b[order], between[order]
                now = np.arange(len(a)) - np.searchsorted(between, between) < tried
                # Counts and bits take memory for every line, however short.
                batch = np.cumsum((sizes[a] + sizes[b])[now] + 1024) // (3 * SLICE_BYTES)
                for some in np.split(np.flatnonzero(now), np.flatnonzero(np.diff(batch)) + 1):
                    some = some[group[a[some]] != group[b[some]]]
                    if len(some):
                        alike = some[_alike(texts, sizes, a[some], b[some])]
                        group = _connect(group, a[alike], b[alike])
                a, b, tried = a[~now], b[~now], 8 * tried
            return group

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return np.abs(sizes[a] - sizes[b]) <= edits_within(np.maximum(sizes[a], sizes[b]))

        # The first line with a piece is compared with all others that have it: this joins most copies.
        star = near(row, rows[first])
        lowest = np.full(len(sizes), len(sizes))
        np.minimum.at(lowest, row[star], rows[first[star]])
        some = np.flatnonzero(lowest < np.arange(len(sizes)))
        group = link(group, lowest[some] * len(sizes) + some)

        def unconnected(*met: np.ndarray) -> list[np.ndarray]:
            """Without the places whose line is connected to all lines that have the piece."""
            row, _, key = met
            least, most = (f.reduceat(group[rows], begins)[key] for f in (np.minimum, np.maximum))
            return [x[(least != group[row]) | (most != group[row])] for x in met]

        # Then every pair that is not connected yet.
        row, place, key = unconnected(row, place, key)
        waiting = np.zeros(0, np.int64)
        common = ends - begins > max(COMMON, len(sizes)) / COMMON
        often = common[key]
        if often.any():
            held = np.repeat(common, ends - begins)
            owner = np.repeat(np.arange(len(begins)), ends - begins)[held]
            for a, b in _with_common_pieces(row[often], key[often], rows[held], owner, len(sizes)):
                use = (group[a] != group[b]) & (sizes[a] <= sizes[b])
                a, b = a[use], b[use]
                use = near(a, b)
                waiting = np.concatenate([waiting, np.minimum(a, b)[use] * len(sizes) + np.maximum(a, b)[use]])
                if len(waiting) > VERIFIED:
                    group, waiting = link(group, waiting), waiting[:0]
            group, waiting = link(group, waiting), waiting[:0]
            row, place, key = unconnected(row[~often], place[~often], key[~often])
        first, stops, start = begins[key], ends[key], 0
        while start < len(row):
            n = stops[start : start + PAIRS] - first[start : start + PAIRS]
            stop = start + max(1, int(np.searchsorted(np.cumsum(n), PAIRS, side="right")))
            n = n[: stop - start]
            entry = np.arange(n.sum()) + np.repeat(first[start:stop] - (np.cumsum(n) - n), n)
            a, b = np.repeat(row[start:stop], n), rows[entry].astype(np.int64)
            apart = group[a] != group[b]
            a, b, shift = a[apart], b[apart], np.abs(np.repeat(place[start:stop], n)[apart] - places[entry[apart]])
            use = near(a, b) & (shift <= edits_within(sizes[b])) & (sizes[a] <= sizes[b])
            a, b = a[use], b[use]
            waiting = np.unique(np.concatenate([waiting, np.minimum(a, b) * len(sizes) + np.maximum(a, b)]))
            start = stop
            if len(waiting) > VERIFIED or start >= len(row):
                group, waiting = link(group, waiting), waiting[:0]
                row, place, key = unconnected(row[start:], place[start:], key[start:])
                first, stops, start = begins[key], ends[key], 0
    return group


def _link_lines(table: pa.Table) -> pa.Table:
    """Links ``a, b`` enough to connect what is within the edits among a task's lines."""
    lines, at = np.unique(table.column("line").to_numpy(), return_index=True)
    sizes = pc.utf8_length(table.column("text")).to_numpy().astype(np.int64)[at]
    order = np.argsort(sizes, kind="stable")
    lines, at, sizes = lines[order], at[order], sizes[order]
    texts, indexed = table.column("text").combine_chunks().take(pa.array(at)), table.column("indexed").to_numpy()[at]
    found = []
    part = np.cumsum(sizes * indexed) // INDEX_CHARS
    for rows in np.split(np.arange(len(lines)), np.flatnonzero(np.diff(part)) + 1):
        shortest = np.searchsorted(sizes, sizes[rows[0]] - edits_within(sizes[rows[0]]))
        here = slice(shortest, rows[-1] + 1)
        group = _connected(texts[here], sizes[here], indexed[here] & (np.arange(len(lines))[here] >= rows[0]))
        linked = np.flatnonzero(group != np.arange(len(group)))
        found.append(np.stack([lines[here][linked], lines[here][group[linked]]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc, place, line, size`` of every line that is not blank."""
    for batch in batches:
        for first, part, owner, starts, ends in lines_of(batch.column(1)):
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            marks = _sums(part > 32)
            used = marks[starts] < marks[ends]
            starts, ends = starts[used], ends[used]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(first + owner[used])),
                    pa.array(place[used].astype(np.int32)),
                    pa.array(SpanHashes(_VALUES[part]).of(starts, ends).view(np.int64)),
                    pa.array(_characters(part, starts, ends).astype(np.int32)),
                ],
                names=["doc", "place", "line", "size"],
            )


def _matching(hashes: SpanHashes, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many characters from ``a`` and from ``b`` on are equal, at most ``room``."""
    length, step = np.zeros(len(a), np.int64), np.ones(len(a), np.int64)
    growing, live = np.ones(len(a), bool), np.flatnonzero(room > 0)
    while len(live):
        at, by = length[live], step[live]
        same = at + by <= room[live]
        x, y, n = (a[live] + at)[same], (b[live] + at)[same], by[same]
        same[same] = hashes.of(x, x + n) == hashes.of(y, y + n)
        length[live] += np.where(same, by, 0)
        growing[live] &= same
        step[live] = np.where(growing[live], 2 * by, by // 2)
        live = live[step[live] > 0]
    return length


def within_edits(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which pairs of lines, as code points, are within the edits for their length.

    Works on all pairs at once.  For 0, 1, 2 ... edits it keeps how far each
    diagonal of the distance table can be followed, so the work grows with
    the edits found and hardly with the length.
    """
    found = np.zeros(len(left), bool)
    n, m = (np.array([len(x) for x in side], np.int64) for side in (left, right))
    limit, gap = edits_within(np.maximum(n, m)), m - n
    live = np.flatnonzero(np.abs(gap) <= limit)
    if not len(live):
        return found
    points = np.concatenate([*left, *right])
    hashes = SpanHashes(mix(points.astype(np.uint64) + np.uint64(1)))
    starts = np.cumsum(np.concatenate([n, m])) - np.concatenate([n, m])
    a, b = starts[: len(n)], starts[len(n) :]
    reach, edits = np.zeros((len(live), 1), np.int64), 0
    while len(live):
        diagonal = np.arange(-edits, edits + 1)
        if edits:
            before = np.pad(reach, ((0, 0), (2, 2)), constant_values=-1)
            reach = np.maximum(np.maximum(before[:, 1:-1], before[:, 2:]) + 1, before[:, :-2])
        end = np.minimum(n[live, None], m[live, None] - diagonal)
        reach = np.minimum(reach, end)
        # Diagonals too far from the last cell to come back are not followed.
        row, column = np.nonzero((reach < end) & (np.abs(diagonal - gap[live, None]) + edits <= limit[live, None]))
        x = a[live[row]] + reach[row, column]
        y = b[live[row]] + reach[row, column] + diagonal[column]
        same = points[x] == points[y]
        row, column, x, y = row[same], column[same], x[same], y[same]
        reach[row, column] += _matching(hashes, x, y, (end - reach)[row, column])
        last = reach[np.arange(len(live)), np.clip(gap[live] + edits, 0, 2 * edits)]
        done = (np.abs(gap[live]) <= edits) & (last == n[live])
        found[live[done]] = True
        on = ~done & (limit[live] > edits)
        live, reach, edits = live[on], reach[on], edits + 1
    return found


def _points(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(t.encode("utf-32-le", "replace"), np.uint32) for t in column.to_pylist()]


def line_classes(rows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``line, class`` of the lines that have others within the edits; rows are ``doc, text``."""
    sizes = occurrences.where(F.col("size") >= EDIT_CHARS).select("line", "size").distinct().groupBy("size").agg(F.count(F.lit(1)).alias("n"))
    held: dict[int, int] = {}
    for size, n in sizes.collect():
        cell = int(_cell(np.array([size]))[0])
        held[cell] = held.get(cell, 0) + size * n
    first, tasks = _deal(held, rows.sparkSession.sparkContext.defaultParallelism)
    dealt = rows.select("text").mapInArrow(_dealt_lines(first, tasks), "task long, indexed boolean, line long, text string")
    # Tasks differ in work more than in size, so none are put together for being small.
    links = dealt.repartition(2 * int(first[-1] + tasks[-1]), "task").groupBy("task").applyInArrow(_link_lines, "a long, b long")
    return connected_components(links).select(F.col("node").alias("line"), F.col("component").alias("class"))


# Rows may share an id, so a document is known by its id and a hash of its text.
_DOC = "struct<id:bigint,row:bigint>"


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, row, places``: the numbers (from 0) of each document's lines that repeat an earlier one.

    Earlier means a smaller ``doc_id``, nulls first, then a smaller place.  Only
    documents with such lines have a row; ``row`` is the xxhash64 of their text,
    which tells rows with one id apart.  Rows equal in both count as one
    document.  Rows with a null text have no lines.
    """
    shared_dir(documents.sparkSession)
    rows = documents.where(F.col(text).isNotNull()).select(
        F.struct(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("row")).alias("doc"), F.col(text).alias("text")
    )
    occurrences = rows.mapInArrow(_occurrences, f"doc {_DOC}, place int, line long, size int").checkpoint()
    classes = line_classes(rows, occurrences)
    placed = occurrences.join(classes, "line", "left").select("doc", "place", F.coalesce("class", "line").alias("class"))
    first = placed.groupBy("class").agg(F.min(F.struct("doc", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    later = placed.join(first.where("n > 1"), "class").where(F.struct("doc", "place") != F.col("first"))
    places = later.groupBy("doc").agg(F.sort_array(F.collect_set("place")).alias("places"))
    return places.select(F.col("doc.id").alias("doc"), "doc.row", "places")


def remove_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated lines taken out of their text, and a struct ``line_dedup``.

    ``line_dedup`` holds ``n_lines`` (0 for a null text) and ``removed``, the
    numbers of the lines taken out.  Documents stay even if no line is left.
    """
    found = repeated_lines(documents, key, text).select(
        F.col("doc").alias("__doc"), F.col("row").alias("__row"), F.col("places").alias("__places")
    )
    lines = F.split(F.col(text), "\n")
    kept = F.array_join(F.filter(lines, lambda line, place: ~F.array_contains("__places", place)), "\n")
    same = F.col(key).eqNullSafe(F.col("__doc")) & (F.xxhash64(text) == F.col("__row"))
    joined = documents.join(found, same, "left")
    return joined.select(
        *[F.when(F.col("__places").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c) for c in documents.columns],
        F.struct(
            F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce("__places", F.array().cast("array<int>")).alias("removed"),
        ).alias("line_dedup"),
    )
