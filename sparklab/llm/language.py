"""Language identification by a bidirectional gated recurrent network over
bytes.  NumPy trains it on a bounded sample by backpropagation through time;
Spark tasks label every position of every text, and a document's probabilities
are the mean over its positions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: Bytes that the network reads in one run; a longer text is several runs.
WINDOW = 64
HIDDEN = 8
#: Sampled texts per language and runs per text: the bound of what training reads.
TEXTS, RUNS = 400, 6
UNKNOWN = "und"
_ASCII_LETTER = re.compile(r"[A-Za-z]")


def _soft(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), the network's bounded function; NumPy runs it four times
    as fast as tanh.  Its slope is (1 - |result|) squared."""
    below = np.abs(x)
    below += np.float32(1)
    return np.divide(x, below, out=below)


class Direction:
    """One gated recurrent layer.  ``table`` holds what each byte adds to the
    reset, update and candidate gates; ``inner`` what the last state adds."""

    def __init__(self, rng: np.random.Generator):
        self.table = rng.normal(0, 0.3, (3 * HIDDEN, 257)).astype(np.float32)
        self.inner = rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def states(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of ``steps`` (time, runs), as (time, hidden, runs)."""
        h = np.zeros((HIDDEN, steps.shape[1]), dtype=np.float32)
        out = np.empty((len(steps), *h.shape), dtype=np.float32)
        for t, seen in enumerate(steps):
            given = self.table.take(seen, axis=1)
            held = self.inner @ h
            gates = _soft(given[:2 * HIDDEN] + held[:2 * HIDDEN])
            gates += np.float32(1)
            gates *= np.float32(0.5)
            reset, keep = gates[:HIDDEN], gates[HIDDEN:]
            fresh = _soft(given[2 * HIDDEN:] + reset * held[2 * HIDDEN:])
            if trace is not None:
                trace.append((h, reset, keep, fresh, held[2 * HIDDEN:]))
            h = fresh + keep * (h - fresh)
            out[t] = h
        return out

    def gradients(self, steps: np.ndarray, trace: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of ``table`` and ``inner``, from the loss's gradients by state."""
        d_table, d_inner = np.zeros_like(self.table), np.zeros_like(self.inner)
        dh = np.zeros_like(above[0])
        for t in range(len(steps) - 1, -1, -1):
            h, reset, keep, fresh, held = trace[t]
            dh = dh + above[t]
            d_fresh = dh * (1 - keep) * (1 - np.abs(fresh)) ** 2
            d_keep = dh * (h - fresh) * (1 - np.abs(2 * keep - 1)) ** 2 / 2
            d_reset = d_fresh * held * (1 - np.abs(2 * reset - 1)) ** 2 / 2
            into = np.concatenate([d_reset, d_keep, d_fresh])
            np.add.at(d_table.T, steps[t], into.T)
            into[2 * HIDDEN:] *= reset
            d_inner += into @ h.T
            dh = dh * keep + self.inner.T @ into
        return d_table, d_inner


class ByteTagger:
    """Per-position probabilities of ``labels``."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.weights = rng.normal(0, 0.1, (len(labels), 2 * HIDDEN)).astype(np.float32)
        self.bias = np.zeros((len(labels), 1), dtype=np.float32)

    def _parameters(self) -> list[np.ndarray]:
        return [self.ahead.table, self.ahead.inner, self.back.table, self.back.inner, self.weights, self.bias]

    def positions(self, steps: np.ndarray) -> np.ndarray:
        """Probabilities as (time, labels, runs)."""
        scores = (self.weights[:, :HIDDEN] @ self.ahead.states(steps)
                  + self.weights[:, HIDDEN:] @ self.back.states(steps[::-1])[::-1] + self.bias)
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, runs: np.ndarray, wanted: np.ndarray, rounds: int = 400, batch: int = 128, rate: float = 0.01,
            seed: int = 7) -> "ByteTagger":
        """Adam on the cross-entropy of every position; ``runs`` are rows of
        bytes, with 256 for places after the end."""
        rng = np.random.default_rng(seed)
        own = self._parameters()
        first, second = [np.zeros_like(p) for p in own], [np.zeros_like(p) for p in own]
        for number in range(1, rounds + 1):
            chosen = rng.integers(0, len(runs), batch)
            steps, target = np.ascontiguousarray(runs[chosen].T), wanted[chosen]
            traces: tuple[list, list] = ([], [])
            ahead = self.ahead.states(steps, traces[0])
            back = self.back.states(steps[::-1], traces[1])[::-1]
            scores = self.weights[:, :HIDDEN] @ ahead + self.weights[:, HIDDEN:] @ back + self.bias
            slope = np.exp(scores - scores.max(axis=1, keepdims=True))
            slope /= slope.sum(axis=1, keepdims=True)
            slope[:, target, np.arange(batch)] -= 1
            slope *= (steps != 256)[:, None, :] / np.float32(max(1, (steps != 256).sum()))
            both = np.concatenate([ahead, back], axis=1)
            d_weights = np.einsum("tcb,thb->ch", slope, both, optimize=True)
            below = self.weights.T @ slope
            found = [*self.ahead.gradients(steps, traces[0], below[:, :HIDDEN]),
                     *self.back.gradients(steps[::-1], traces[1], below[::-1, HIDDEN:]),
                     d_weights, slope.sum(axis=(0, 2))[:, None]]
            size = np.sqrt(sum(float((g * g).sum()) for g in found))
            step = rate * min(1.0, 2 * (1 - number / (rounds + 1)))
            for p, g, m, v in zip(own, found, first, second):
                g = g * np.float32(min(1.0, 1.0 / (size + 1e-9)))
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (step * (m / (1 - 0.9 ** number)) / (np.sqrt(v / (1 - 0.99 ** number)) + 1e-6)).astype(np.float32)
        return self

    def documents(self, texts: list[bytes], together: int = 2048) -> np.ndarray:
        """Mean probabilities over all positions of each text; 0 if empty."""
        total = np.zeros((len(texts), len(self.labels)))
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        first = np.concatenate([[0], np.cumsum(counts)])
        for low in range(0, len(owner), together):
            high = min(low + together, len(owner))
            parts = []
            for i in range(owner[low], owner[high - 1] + 1):
                begin, end = max(0, low - first[i]) * WINDOW, (min(high, first[i + 1]) - first[i]) * WINDOW
                part = np.full(end - begin, 256, dtype=np.int16)
                data = np.frombuffer(texts[i], dtype=np.uint8, offset=int(begin), count=int(min(end, sizes[i]) - begin))
                part[:len(data)] = data
                parts.append(part)
            steps = np.ascontiguousarray(np.concatenate(parts).reshape(-1, WINDOW).T)
            real = steps != 256
            run = np.einsum("tcb,tb->bc", self.positions(steps), real.astype(np.float32))
            np.add.at(total, owner[low:high], run)
        return total / np.maximum(sizes, 1)[:, None]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few runs of each text, evenly spaced over all of it."""
    for batch in batches:
        names, runs = [], []
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = text.encode()
            for at in np.unique(np.linspace(0, max(0, len(data) - WINDOW), RUNS).astype(int)):
                names.append(label)
                runs.append(data[at:at + WINDOW])
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(runs, pa.binary())], names=["label", "run"])


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id",
          texts: int = TEXTS) -> ByteTagger | None:
    """Fit on about ``texts`` rows of each language, chosen by a hash of the
    id; rows without a text or label don't count.  None if no row is left."""
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col(label_col) == label, F.lit(min(1.0, texts / n))).otherwise(share)
    draw = F.pmod(F.xxhash64(id_col, F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    sample = (rows.where(draw < share).select(F.col(label_col).cast("string"), text_col)
              .mapInArrow(_windows, "label string, run binary").toPandas().sort_values(["label", "run"]))
    labels = sorted(counts)
    runs = np.full((len(sample), WINDOW), 256, dtype=np.int16)
    for row, run in zip(runs, sample["run"]):
        row[:len(run)] = np.frombuffer(run, dtype=np.uint8)
    # Each language counts the same, however many texts it has.
    wanted = sample["label"].map({label: i for i, label in enumerate(labels)}).to_numpy()
    most = max(np.bincount(wanted))
    even = np.concatenate([np.resize(np.flatnonzero(wanted == i), most) for i in range(len(labels))])
    return ByteTagger(labels).fit(runs[even], wanted[even])


def _has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or (not text.isascii() and any(map(str.isalpha, text)))


def identify(documents: DataFrame, model: ByteTagger | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's share of the whole text.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.  Columns of these names are replaced."""
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            known = [i for i, t in enumerate(texts) if model is not None and t and _has_letter(t)]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known:
                shares = model.documents([texts[i].encode() for i in known])
                for i, row in zip(known, shares):
                    best = int(row.argmax())
                    names[i], scores[i] = model.labels[best], min(1.0, float(row[best]))
            yield pa.record_batch([*batch.columns[:len(kept)], pa.array(names), pa.array(scores)],
                                  names=[*kept, "lang_pred", "score"])

    rows = documents.select(*kept, F.col(text_col).alias("_read"))
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], *added]))
