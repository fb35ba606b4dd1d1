"""Identify the language of whole texts with a small byte convolutional network.

A text is cut into fixed windows of ``WINDOW`` bytes.  Each byte is embedded,
filters of several widths slide over the window, every filter keeps its
highest response, and a softmax over these gives the window's languages.  A
document's answer is the mean over all its windows, weighted by their bytes.

The network is trained with numpy on labelled text of the corpus: at most
``SAMPLE_ROWS`` documents a language, chosen by a hash of their ids, and
``SAMPLE_WINDOWS`` windows from each, spread over the whole text.  Everything
else covers all rows and all bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadia.llm.text_arrays import slices, text_column

WINDOW = 64
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 6
SAMPLE_ROWS = 400
SAMPLE_WINDOWS = 6
EPOCHS = 8
BATCH = 64
UNKNOWN = "und"


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of consecutive texts, zero-padded; the text and byte count of each."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.cumsum(counts) - counts
    start = (np.arange(len(owner)) - first[owner]) * WINDOW
    used = np.minimum(lengths[owner] - start, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    at = (offsets[:-1] - offsets[0])[owner] + start
    cut = padded[at[:, None] + np.arange(WINDOW)]
    cut[np.arange(WINDOW) >= used[:, None]] = 0
    return cut, owner, used


class ByteNetwork:
    """Embedding, filters of several widths, max pooling and softmax."""

    def __init__(self, labels: list[str], seed: int = 1):
        random = np.random.default_rng(seed)
        self.labels = labels
        self.embedding = random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        self.embedding[0] = 0
        # One matrix for all widths; the rows beyond a filter's width stay zero.
        self.reach = np.repeat([[w] for w in WIDTHS], FILTERS, axis=0).ravel()
        self.mask = (np.arange(max(WIDTHS))[:, None] < self.reach).repeat(EMBEDDING, axis=0).astype(np.float32)
        self.filters = random.normal(0, 0.3, self.mask.shape).astype(np.float32) * self.mask
        self.bias = np.zeros(len(self.reach), np.float32)
        self.output = random.normal(0, 0.1, (len(self.reach), len(labels))).astype(np.float32)
        self.prior = np.zeros(len(labels), np.float32)

    def _columns(self, cut: np.ndarray) -> np.ndarray:
        """Embedded bytes of every filter position, side by side."""
        reach = max(WIDTHS)
        wide = np.zeros((len(cut), WINDOW + reach - 1, EMBEDDING), np.float32)
        wide[:, :WINDOW] = self.embedding[cut]
        size = wide.strides
        view = np.lib.stride_tricks.as_strided(
            wide, (len(cut), WINDOW, reach * EMBEDDING), (size[0], size[1], size[2]), writeable=False
        )
        return view.reshape(-1, reach * EMBEDDING)

    def pooled(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest responses of each filter, the filter inputs and where the highest ones lie."""
        columns = self._columns(cut)
        response = (columns @ self.filters).reshape(len(cut), WINDOW, -1)
        return response.max(axis=1), columns, response

    def probabilities(self, cut: np.ndarray) -> np.ndarray:
        """Probability of each label for each window."""
        hidden = np.maximum(self.pooled(cut)[0] + self.bias, 0)
        return softmax(hidden @ self.output + self.prior)

    def train(self, cut: np.ndarray, truth: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, seed: int = 2) -> None:
        """Minimise cross-entropy with Adam."""
        random = np.random.default_rng(seed)
        weights = [self.embedding, self.filters, self.bias, self.output, self.prior]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(cut))
            for i in range(0, len(order), BATCH):
                step += 1
                rows = order[i : i + BATCH]
                for w, g, (m, v) in zip(weights, self._gradients(cut[rows], truth[rows]), moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                self.embedding[0] = 0
                self.filters *= self.mask

    def _gradients(self, cut: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        top, columns, response = self.pooled(cut)
        hidden = np.maximum(top + self.bias, 0)
        error = softmax(hidden @ self.output + self.prior)
        error[np.arange(len(cut)), truth] -= 1
        error /= len(cut)
        back = (error @ self.output.T) * (hidden > 0)
        place = response.argmax(axis=1)  # window x filter
        rows = np.arange(len(cut))[:, None] * WINDOW + place
        chosen = columns[rows]  # window x filter x inputs
        g_filters = np.einsum("nfi,nf->if", chosen, back)
        g_embedding = np.zeros_like(self.embedding)
        reach = max(WIDTHS)
        padded = np.concatenate([cut, np.zeros((len(cut), reach), np.uint8)], axis=1)
        for k in range(reach):
            seen = padded[np.arange(len(cut))[:, None], place + k]
            part = back[:, :, None] * self.filters[k * EMBEDDING : (k + 1) * EMBEDDING].T[None]
            np.add.at(g_embedding, seen.ravel(), part.reshape(-1, EMBEDDING))
        return [g_embedding, g_filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sample_windows(labelled: DataFrame, text: str, label: str, key: str) -> DataFrame:
    """``label, cut``: a bounded sample of windows from labelled texts."""
    rows = labelled.select(
        F.col(label).cast("string").alias("label"), F.xxhash64(F.col(key)).alias("h"), F.col(text).alias("text")
    ).where("label IS NOT NULL")
    # Ranked by hash alone; texts are read only below each label's last chosen hash, one row a label.
    place = F.row_number().over(Window.partitionBy("label").orderBy("h"))
    last = rows.select("label", "h", place.alias("n")).where(F.col("n") <= SAMPLE_ROWS).groupBy("label").agg(F.max("h").alias("last"))
    chosen = rows.join(F.broadcast(last), "label").where("h <= last AND text RLIKE '\\\\p{L}'").select("label", "text")

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_column(batch.column(1))
            labels, cuts = [], []
            for i, j in slices(offsets):
                cut, owner, used = windows_of(data[offsets[i] : offsets[j]], offsets[i : j + 1])
                for row in range(j - i):
                    own = np.flatnonzero(owner == row)
                    own = own[np.linspace(0, len(own) - 1, min(len(own), SAMPLE_WINDOWS)).astype(int)]
                    labels += [batch.column(0)[i + row].as_py()] * len(own)
                    cuts += [cut[w].tobytes() for w in own]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(cuts, pa.binary())], names=["label", "cut"])

    return chosen.mapInArrow(cut_windows, "label string, cut binary")


def train_network(
    labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id"
) -> ByteNetwork | None:
    """A network trained on the labelled rows, or none if no text has a label."""
    rows = sorted(sample_windows(labelled, text, label, key).toPandas().itertuples(index=False))
    if not rows:
        return None
    labels = sorted({r.label for r in rows})
    network = ByteNetwork(labels)
    cut = np.frombuffer(b"".join(bytes(r.cut) for r in rows), np.uint8).reshape(-1, WINDOW)
    network.train(cut, np.array([labels.index(r.label) for r in rows]))
    return network


def identify_languages(
    documents: DataFrame, network: ByteNetwork | None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where there is no network.  Ties go to the first label.
    """
    sent = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            data, offsets = text_column(batch.column(1))
            langs, scores = [], []
            for i, j in slices(offsets, 1 << 17):
                total = np.zeros((j - i, len(model.labels) if model else 1))
                cut, owner, used = windows_of(data[offsets[i] : offsets[j]], offsets[i : j + 1])
                for a in range(0, len(cut) if model else 0, 2048):
                    part = model.probabilities(cut[a : a + 2048]) * used[a : a + 2048, None]
                    np.add.at(total, owner[a : a + 2048], part)
                weight = total.sum(axis=1)
                best = total.argmax(axis=1)
                for row in range(j - i):
                    known = weight[row] > 0
                    langs.append(model.labels[best[row]] if known else UNKNOWN)
                    scores.append(float(min(1.0, total[row, best[row]] / weight[row])) if known else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = documents.schema[key].dataType.simpleString()
    readable = F.when(F.col(text).rlike("\\p{L}"), F.col(text))
    return documents.select(F.col(key).alias("doc_id"), readable.alias("text")).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double"
    )


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id, modulo 3, is 1."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
