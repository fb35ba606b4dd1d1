"""Find personal data and credentials in whole texts.

Four kinds follow fixed rules: email addresses, IP addresses, payment cards
and international phone numbers.  A character-level bidirectional LSTM with
CRF transitions adds what has no fixed form: keys, tokens and passwords (kind
``secret``), national phone numbers, and addresses or cards written unusually.

The network reads every text from end to end in overlapping windows of
``WINDOW`` characters.  Where two windows overlap, their scores fade into each
other, and the best labels are then decoded along the text, across windows.

The network is trained with numpy from labelled spans in made-up sentences.
Web addresses, dates, prices and ordinary uses of words like "key" are among
the sentences, so that it tells them from personal data.
"""

import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIXED = ("email", "ip", "card", "phone")
KINDS = (*FIXED, "secret")
LABELS = ("", *KINDS)
WINDOW, STEP = 256, 224
TRAINED_WINDOW = 96
HIDDEN, EMBEDDING, SYMBOLS = 8, 8, 100
# Texts are read in batches of about this many windows; longer ones in sections of as many.
BATCH_WINDOWS = 512
# Labels are decoded where some kind scores above "none", and so many characters to either side.
AROUND = 8
SHORTEST_SECRET, PHONE_DIGITS = 6, (7, 15)

_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Starting only where digits start keeps a long run of digits from being read once per digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_NO_DIGIT = re.compile(r"[^0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Email addresses: every host after an @, widened to the name before it, in one pass over the text."""
    found: list[Span] = []
    free = 0
    for host in _MAIL_HOST.finditer(text):
        start = host.start()
        while start > free and text[start - 1] in _MAIL_NAME:
            start -= 1
        if start < host.start():
            found.append(("email", start, host.end()))
            free = host.end()
    return found


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    return int(digits.lstrip("0")[:4] or 0) <= 255


def fixed_spans(text: str) -> list[Span]:
    """Spans of the four fixed kinds, by kind and then start; ends are exclusive."""
    found: list[Span] = _emails(text)
    if not _DIGITS.search(text):
        return found
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [
            ("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15
        ]
    return found


def symbols(text: str) -> np.ndarray:
    """Characters as small numbers: printable ASCII, white space, and one each for letters and signs beyond."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.where((points > 32) & (points < 127), points - 30, np.where(points <= 32, 1, 98))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One direction of the LSTM; inputs are time x batch x embedding."""

    def __init__(self, random_: np.random.Generator):
        self.w = random_.normal(0, 0.25, (EMBEDDING + HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.b = np.zeros(4 * HIDDEN, np.float32)
        self.b[HIDDEN : 2 * HIDDEN] = 1  # remember at first

    def forward(self, x: np.ndarray) -> np.ndarray:
        time, batch, _ = x.shape
        h = np.zeros((time + 1, batch, HIDDEN), np.float32)
        c = np.zeros((time + 1, batch, HIDDEN), np.float32)
        gates = np.empty((time, batch, 4 * HIDDEN), np.float32)
        given = x @ self.w[:EMBEDDING] + self.b
        for t in range(time):
            a = given[t] + h[t] @ self.w[EMBEDDING:]
            a[:, : 3 * HIDDEN] = _sigmoid(a[:, : 3 * HIDDEN])
            a[:, 3 * HIDDEN :] = np.tanh(a[:, 3 * HIDDEN :])
            gates[t] = a
            c[t + 1] = a[:, HIDDEN : 2 * HIDDEN] * c[t] + a[:, :HIDDEN] * a[:, 3 * HIDDEN :]
            h[t + 1] = a[:, 2 * HIDDEN : 3 * HIDDEN] * np.tanh(c[t + 1])
        self.kept = x, h, c, gates
        return h[1:]

    def backward(self, error: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gradients of the weights, the bias and the inputs."""
        x, h, c, gates = self.kept
        back = np.empty_like(gates)
        dh, dc = np.zeros_like(h[0]), np.zeros_like(h[0])
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g = np.split(gates[t], 4, axis=1)
            dh = dh + error[t]
            squashed = np.tanh(c[t + 1])
            dc = dc + dh * o * (1 - squashed**2)
            back[t] = np.concatenate(
                [dc * g * i * (1 - i), dc * c[t] * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1
            )
            dc = dc * f
            dh = back[t] @ self.w[EMBEDDING:].T
        inputs = np.concatenate([x, h[:-1]], axis=2).reshape(-1, EMBEDDING + HIDDEN)
        flat = back.reshape(-1, 4 * HIDDEN)
        return inputs.T @ flat, flat.sum(axis=0), back @ self.w[:EMBEDDING].T


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Bidirectional LSTM whose label scores are tied together by CRF transitions."""

    def __init__(self, seed: int = 3):
        random_ = np.random.default_rng(seed)
        self.embedding = random_.normal(0, 0.5, (SYMBOLS, EMBEDDING)).astype(np.float32)
        self.onward, self.reverse = Direction(random_), Direction(random_)
        self.output = random_.normal(0, 0.2, (2 * HIDDEN, len(LABELS))).astype(np.float32)
        self.prior = np.zeros(len(LABELS), np.float32)
        self.moves = np.zeros((len(LABELS), len(LABELS)), np.float32)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Label scores, time x window x label, of windows of symbols."""
        x = self.embedding[windows.T]
        self.hidden = np.concatenate([self.onward.forward(x), self.reverse.forward(x[::-1])[::-1]], axis=2)
        return self.hidden @ self.output + self.prior

    def _crf_gradient(self, scores: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus true label counts, for single labels and for moves between them."""
        time, batch, size = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, time):
            ahead[t] = scores[t] + _logsum(ahead[t - 1][:, :, None] + self.moves, axis=1)
        for t in range(time - 2, -1, -1):
            behind[t] = _logsum(self.moves + (scores[t + 1] + behind[t + 1])[:, None, :], axis=2)
        total = _logsum(ahead[-1], axis=1)
        single = np.exp(ahead + behind - total[:, None])
        double = np.exp(
            ahead[:-1, :, :, None] + self.moves + (scores + behind)[1:, :, None, :] - total[:, None, None]
        ).sum(axis=(0, 1))
        np.subtract.at(double, (truth[:-1].ravel(), truth[1:].ravel()), 1)
        single[np.arange(time)[:, None], np.arange(batch), truth] -= 1
        return single / batch, double / batch

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 5, rate: float = 0.01) -> None:
        """Climb the likelihood of the labels with Adam."""
        weights = [self.embedding, self.onward.w, self.onward.b, self.reverse.w, self.reverse.b, self.output, self.prior, self.moves]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        order, step = np.random.default_rng(4), 0
        for _ in range(epochs):
            for rows in np.array_split(order.permutation(len(windows)), max(1, len(windows) // 64)):
                step += 1
                single, double = self._crf_gradient(self.scores(windows[rows]), labels[rows].T)
                error = single @ self.output.T
                w1, b1, x1 = self.onward.backward(error[:, :, :HIDDEN])
                w2, b2, x2 = self.reverse.backward(error[::-1, :, HIDDEN:])
                looked = np.zeros_like(self.embedding)
                np.add.at(looked, windows[rows].T.ravel(), (x1 + x2[::-1]).reshape(-1, EMBEDDING))
                out = self.hidden.reshape(-1, 2 * HIDDEN).T @ single.reshape(-1, len(LABELS))
                gradients = [looked, w1, b1, w2, b2, out, single.sum(axis=(0, 1)), double]
                norm = np.sqrt(sum(float((g**2).sum()) for g in gradients))
                for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                    g = g * min(1.0, 5.0 / (norm + 1e-9))
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    def read(self, windows: np.ndarray) -> np.ndarray:
        """The same scores as ``scores``, time x label x window, computed faster and without what training needs.

        Both directions advance together.  A sigmoid is a tanh of half its
        input, so one tanh serves all gates.
        """
        time, batch = windows.shape[1], len(windows)
        half = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), HIDDEN)
        weights = np.stack(
            [(np.vstack([d.w[EMBEDDING:], d.w[:EMBEDDING], d.b]) * half).T for d in (self.onward, self.reverse)]
        )
        looked = np.ascontiguousarray(self.embedding.T[:, windows.T].transpose(1, 0, 2))
        given = np.ones((2, HIDDEN + EMBEDDING + 1, batch), np.float32)
        given[:, :HIDDEN] = 0
        cell, squashed = np.zeros((2, 2, HIDDEN, batch), np.float32)
        gates = np.empty((2, 4 * HIDDEN, batch), np.float32)
        in_gate, forget, out_gate, new = np.split(gates, 4, axis=1)
        hidden = np.empty((2, time, HIDDEN, batch), np.float32)
        for t in range(time):
            given[0, HIDDEN:-1], given[1, HIDDEN:-1] = looked[t], looked[-1 - t]
            np.tanh(np.matmul(weights, given, out=gates), out=gates)
            forget *= cell
            in_gate *= new
            cell += forget
            cell += new
            cell += in_gate
            cell *= np.float32(0.5)
            np.tanh(cell, out=squashed)
            out_gate *= squashed
            squashed += out_gate
            squashed *= np.float32(0.5)
            given[:, :HIDDEN] = squashed
            hidden[0, t], hidden[1, -1 - t] = squashed
        return self.output[:HIDDEN].T @ hidden[0] + self.output[HIDDEN:].T @ hidden[1] + self.prior[:, None]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of stretches under the transitions, from time x stretch x label scores."""
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.moves
            came[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        labels = np.empty(scores.shape[:2], np.int8)
        labels[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            labels[t - 1] = came[t][np.arange(len(best)), labels[t]]
        return labels


HEXES, MIXED = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Letters of words, the common ones more often.
LETTERS = "eeeeeetttaaaaooiiinnnssshhrrrdlluuccmmfwypvbgkjxqzéèêàáâçíóúñäöüß"
# Names that a credential follows.
CREDENTIAL_NAMES = ("token", "key", "secret", "password", "passwd", "pwd", "api_key", "apikey", "auth", "access_token", "client_secret")
# Names that ordinary values follow.
PLAIN_NAMES = ("name", "title", "color", "size", "page", "date", "author", "version", "id", "width")


class Sentences:
    """Made-up text with labelled personal data, credentials and things that look like them."""

    def __init__(self, seed: int):
        self.choose = random.Random(seed)
        self.syllables = ["".join(self.choose.choices(LETTERS, k=self.choose.randint(1, 5))) for _ in range(3000)]

    def letters(self, least: int = 1, most: int = 11) -> str:
        """A made-up word: plain letters at random, or a few syllables that may repeat, as in real words."""
        size = self.choose.randint(least, most)
        if self.choose.random() < 0.3:
            return "".join(self.choose.choices(LETTERS, k=size))
        return "".join(self.choose.choices(self.syllables, k=size))[:size]

    def digits(self, n: int) -> str:
        return "".join(self.choose.choices("0123456789", k=n))

    def word(self) -> str:
        """A word with or without signs after it; names of credentials occur too, but then without a value."""
        if self.choose.random() < 0.1:
            return self.choose.choice(CREDENTIAL_NAMES) + self.choose.choice(("", "", ".", ","))
        letters = self.letters(1, self.choose.choice((5, 11, 11, 24)))
        form = self.choose.choice([letters] * 6 + [letters.capitalize()] * 2 + [letters.upper()])
        return form + self.choose.choice([""] * 7 + [".", ",", ":", " |", " =", self.choose.choice("!#$%&*~^=+@/-") * self.choose.randint(1, 4)])

    def phone(self) -> str:
        d = self.digits
        return self.choose.choice(
            (
                f"+{self.choose.randint(1, 99)} ({d(3)}) {d(3)}-{d(4)}",
                f"+{self.choose.randint(1, 99)} {d(3)} {d(7)}",
                f"(0{d(2)}) {d(4)} {d(4)}",
                f"({d(3)}) {d(3)}-{d(4)}",
                f"{d(3)}-{d(3)}-{d(4)}",
                f"0{d(3)} {d(7)}",
                f"0{d(2)}/{d(7)}",
            )
        )

    def secret(self) -> tuple[str, str]:
        """What comes before a credential, and the credential; without a name only long ones with digits are told."""
        choose = self.choose
        if choose.random() < 0.25:
            return "", "".join(choose.choices(choose.choice((HEXES, MIXED)), k=choose.choice((24, 32, 40, 64))))
        name = choose.choice(CREDENTIAL_NAMES)
        name = choose.choice((name, name, name.upper(), name.capitalize()))
        before = f"{name}{choose.choice((' = ', '=', ': ', ':'))}{choose.choice(('', '', chr(34), chr(39)))}"
        plain = "".join(c for c in self.letters(4, 9) if c.isascii()) + choose.choice(MIXED)
        simple = plain + self.digits(choose.randint(1, 4)) + plain[: choose.randint(0, 3)]
        value = choose.choice(
            (
                simple,
                simple,
                "".join(choose.choices(HEXES, k=choose.choice((20, 32, 40, 64)))),
                "".join(choose.choices(MIXED, k=choose.randint(8, 40))),
                "".join(choose.choices(MIXED[:52], k=choose.randint(12, 40))),
            )
        )
        return before, value

    def ordinary(self) -> str:
        """Numbers, dates, addresses of pages and settings that are no personal data."""
        d, w = self.digits, self.letters
        return self.choose.choice(
            (
                d(self.choose.randint(1, 6)),
                f"{d(2)}.{d(2)}.{d(4)}",
                f"{d(3)},{d(3)}.{d(2)}",
                f"20{d(2)}-{d(2)}-{d(2)} {d(2)}:{d(2)}:{d(2)}",
                f"version {d(1)}.{d(1)}",
                f"https://www.{w(3)}.com/{w(4)}/20{d(2)}-{d(2)}-{d(2)}-{w(2)}-{w(2)}-{w(2)}-{w(3)}",
                f"{w(3)}.org/{w(3)}/{w(3)}_{w(3)}.html",
                f"{self.choose.choice(PLAIN_NAMES)}{self.choose.choice((' = ', '=', ': '))}{self.choose.choice((w(3), w(3) + d(2), d(3)))}",
                f"{self.choose.choice(CREDENTIAL_NAMES)} {w()} {w()}",
                f"{w(2)}-{w(2)}-{w(2)}-{w(2)}",
            )
        )

    def item(self) -> tuple[str, str, str]:
        """Text before a value, the value, and its kind."""
        kind = self.choose.choice(("email", "ip", "card", "phone", "phone", "secret", "secret", "secret", "", "", "", ""))
        if kind == "email":
            return "", f"{self.letters(2)}{self.choose.choice(('.', '_', ''))}{self.digits(self.choose.randint(0, 2))}@{self.letters(3)}.example.com", kind
        if kind == "ip":
            return "", ".".join(str(self.choose.randint(0, 255)) for _ in range(4)), kind
        if kind == "card":
            return "", self.choose.choice(("", " ", "-", ".")).join(self.digits(4) for _ in range(4)), kind
        if kind == "phone":
            return "", self.phone(), kind
        if kind == "secret":
            return *self.secret(), kind
        return "", self.ordinary(), kind

    def passage(self, least: int) -> tuple[str, list[int]]:
        """Text of at least so many characters, and the label of each."""
        text, kinds = "", []
        while len(text) < least:
            for _ in range(self.choose.choice((1, 3, 6, 12, 25))):
                text += self.word() + " "
            before, value, kind = self.item()
            kinds += [0] * (len(text) + len(before) - len(kinds)) + [LABELS.index(kind)] * len(value)
            text += before + value + self.choose.choice((" ", " ", '" ', "### ", ". ", ", "))
        return text, kinds + [0] * (len(text) - len(kinds))


def labelled_windows(count: int = 6000, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of made-up text, and the label of every character."""
    sentences = Sentences(seed)
    windows = np.ones((count, TRAINED_WINDOW), np.int64)
    labels = np.zeros((count, TRAINED_WINDOW), np.int64)
    for row in range(count):
        if row % 6:
            text, kinds = sentences.passage(3 * TRAINED_WINDOW)
            start = sentences.choose.randint(0, len(text) - TRAINED_WINDOW)
            text, kinds = text[start : start + TRAINED_WINDOW], kinds[start : start + TRAINED_WINDOW]
        else:  # a short text of one value, alone or after a few words
            before, value, kind = sentences.item()
            before = " ".join(sentences.word() for _ in range(sentences.choose.randint(0, 3))) + " " + before
            text = (before.lstrip() + value)[:TRAINED_WINDOW]
            kinds = ([0] * len(before.lstrip()) + [LABELS.index(kind)] * len(value))[:TRAINED_WINDOW]
        windows[row, : len(text)] = symbols(text)
        labels[row, : len(text)] = kinds
    return windows, labels


@cache
def trained_tagger() -> Tagger:
    """A tagger trained from the labelled windows, once a process."""
    tagger = Tagger()
    tagger.train(*labelled_windows())
    return tagger


def _labels_of(pieces: list[str], tagger: Tagger) -> list[np.ndarray]:
    """The label of every character of each piece of text."""
    lengths = np.array([len(p) for p in pieces])
    counts = -(-lengths // STEP)
    last = np.cumsum(counts) - 1
    starts = (last + 1 - counts) * STEP
    padded = np.ones((last[-1] + 1) * STEP + WINDOW - STEP, np.int64)
    for piece, start in zip(pieces, starts.tolist(), strict=True):
        padded[start : start + len(piece)] = symbols(piece)
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP].copy()
    windows[last, STEP:] = 1  # the next piece is no part of this one
    scores = tagger.read(windows)
    # The end of a window fades into the start of the next one.
    follows = np.setdiff1d(np.arange(1, len(windows)), last + 1)
    fade = (np.arange(1, WINDOW - STEP + 1, dtype=np.float32) / (WINDOW - STEP + 1))[:, None, None]
    scores[: WINDOW - STEP, :, follows] = (
        fade * scores[: WINDOW - STEP, :, follows] + (1 - fade) * scores[STEP:, :, follows - 1]
    )
    scores = scores[:STEP]
    excess = (scores[:, 1:].max(axis=1) - scores[:, 0]).T.ravel()
    labels = np.zeros(len(excess), np.int8)
    ends = starts + lengths
    inside = np.flatnonzero(excess > 0)
    piece = np.searchsorted(starts, inside, side="right") - 1
    inside, piece = inside[inside < ends[piece]], piece[inside < ends[piece]]
    if len(inside):
        apart = (np.diff(inside) > 2 * AROUND) | (np.diff(piece) > 0)
        first = np.concatenate([[0], np.flatnonzero(apart) + 1])
        final = np.concatenate([first[1:], [len(inside)]]) - 1
        low = np.maximum(inside[first] - AROUND, starts[piece[first]])
        size = np.minimum(inside[final] + AROUND + 1, ends[piece[first]]) - low
        # Where the excess can't pay for a move from "none" to a kind, "none" is best throughout.
        moves = tagger.moves
        price = moves[0, 0] - max(moves[0, 1:].max(), moves[1:, 0].max())
        gain = np.add.reduceat(excess[inside], first) + size * max(0, moves[1:, 1:].max() - moves[0, 0])
        low, size = low[gain > price], size[gain > price]
        order = np.argsort(size)
        for some in np.array_split(order, max(1, -(-len(order) // 256))) if len(order) else ():
            time = np.arange(size[some].max())[:, None]
            at = np.minimum(low[some] + time, len(excess) - 1)
            asked = scores[at % STEP, :, at // STEP]
            asked[time >= size[some]] = np.array([0] + [-1e4] * len(KINDS), np.float32)
            real = time < size[some]
            labels[at[real]] = tagger.decode(asked)[real]
    return [labels[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _sections(texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """``text, from, to, skipped``: what to read of each text at once, and how much of it was read before."""
    size = BATCH_WINDOWS * STEP
    for i, text in enumerate(texts):
        for start in range(0, len(text), size):
            before = STEP if start else 0
            yield i, start - before, min(len(text), start + size + STEP), before


def network_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the network finds in each text."""
    found: list[list[Span]] = [[] for _ in texts]

    def read(sections: list[tuple[int, int, int, int]]) -> None:
        pieces = [texts[i][a:b] for i, a, b, _ in sections]
        for (i, a, _, skipped), labels in zip(sections, _labels_of(pieces, tagger), strict=True):
            labels = labels[skipped : skipped + BATCH_WINDOWS * STEP]
            edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if labels[start]:
                    kind, start, end = LABELS[labels[start]], a + skipped + start, a + skipped + end
                    if found[i] and found[i][-1][::2] == (kind, start):  # goes on from the section before
                        start = found[i].pop()[1]
                    found[i].append((kind, start, end))

    waiting, size = [], 0
    for section in _sections(texts):
        waiting.append(section)
        size += -(-(section[2] - section[1]) // STEP)
        if size >= BATCH_WINDOWS:
            read(waiting)
            waiting, size = [], 0
    if waiting:
        read(waiting)
    return found


_CREDENTIAL = re.compile(r"[A-Za-z0-9_+/-]+=*")
_INSIDE = frozenset(MIXED + "_+/-")


def _plausible(kind: str, value: str) -> bool:
    """Whether what the network takes for a kind can be one."""
    digits = _NO_DIGIT.sub("", value)
    if kind == "email":
        return "@" in value[1:-1]
    if kind == "ip":
        return value.count(".") == 3 and all(p.isdigit() and _is_byte(p) for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return PHONE_DIGITS[0] <= len(digits) <= PHONE_DIGITS[1]
    return len(value) >= SHORTEST_SECRET


def _added(text: str, spans: list[Span], fixed: list[Span]) -> list[Span]:
    """The network's spans apart from fixed ones, by kind and start; credentials are widened to whole runs of their characters."""
    kept: dict[Span, None] = {}
    for kind, start, end in spans:
        while start < end and text[start].isspace():
            start += 1
        while end > start and (text[end - 1].isspace() or text[end - 1] in ".,;:"):
            end -= 1
        if kind == "secret":
            # A run of which the span is less than half need not be followed further.
            room = end - start + 1
            low, high = _run_start(text, start, start - room), _run_end(text, end, end + room)
            runs = [m.span() for m in _CREDENTIAL.finditer(text, low, high)]
            runs = [(a, b) for a, b in runs if 2 * (min(end, b) - max(start, a)) >= b - a]
        else:
            runs = [(start, end)]
        for a, b in runs:
            if _plausible(kind, text[a:b]) and all(b <= c or a >= d for _, c, d in fixed):
                kept[(kind, a, b)] = None
    return sorted(kept, key=lambda s: (KINDS.index(s[0]), s[1]))


def _run_start(text: str, at: int, least: int) -> int:
    while at > max(0, least) and text[at - 1] in _INSIDE:
        at -= 1
    return at


def _run_end(text: str, at: int, most: int) -> int:
    run = _CREDENTIAL.match(text, at, most)
    return run.end() if run else at


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fixed, added`` of every row: arrays of ``kind, start, end``.

    Places are code points, ends exclusive; spans are ordered by kind, then
    start.  ``fixed`` follows the rules of the four fixed kinds, ``added``
    comes from the network and overlaps none of them.  A null text is empty; repeated rows
    each get the same result.
    """
    sent = documents.sparkSession.sparkContext.broadcast(trained_tagger())
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def as_array(spans: list[list[Span]]) -> pa.Array:
            return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in spans], span)

        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                fixed = [fixed_spans(t) for t in texts]
                added = [_added(*row) for row in zip(texts, network_spans(texts, sent.value), fixed, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), as_array(fixed), as_array(added)], names=["doc_id", "fixed", "added"])

    kind, spans = documents.schema[key].dataType.simpleString(), "array<struct<kind: string, start: long, end: long>>"
    return documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, fixed {spans}, added {spans}"
    )
