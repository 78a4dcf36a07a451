"""Language identification with a small convolutional network over bytes.

A text is lower-cased, encoded as UTF-8 and cut into windows of 256 bytes.
Filters two, three and four bytes wide slide over each window; the highest
response of every filter feeds a softmax over the languages.  A document's
probabilities are the mean of its windows', weighted by the bytes they hold,
so every part of a text counts.

A filter over single bytes is a table lookup per byte, and two neighbouring
bytes can share one lookup, so a window costs a few array reads per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.llm.arrow import with_text_columns

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # per width
UNDETERMINED = "und"
BATCH = 128  # windows computed at once


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, text of each window, bytes it holds); the last window of a text is filled with spaces."""
    parts, lengths = [], []
    for text in texts:
        data = text.lower().encode("utf-8", "replace")
        lengths.append(len(data))
        parts.append(data + b" " * (-len(data) % WINDOW))
    lengths = np.array(lengths, np.int64)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    held = np.minimum(lengths[owner] - place * WINDOW, WINDOW)
    return np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WINDOW), owner, held


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """``filters[w]`` has shape (w, 256, FILTERS); ``dense`` maps all filters and a constant to the labels."""

    labels: list[str]
    filters: dict[int, np.ndarray]
    dense: np.ndarray

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Per width, tables indexed by two neighbouring bytes (and one by the odd last byte)."""
        both = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, -1)
        return {
            w: [both(f[i], f[i + 1]) if i + 1 < w else f[i] for i in range(0, w, 2)] for w, f in self.filters.items()
        }

    def probabilities(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        out = np.empty((len(windows), len(self.labels)), np.float32)
        for start in range(0, len(windows), BATCH):
            one = windows[start : start + BATCH].astype(np.int32)
            two = (one[:, :-1] << 8) | one[:, 1:]
            pooled = []
            for w, parts in tables.items():
                n = WINDOW - w + 1
                response = parts[0].take(two[:, :n], axis=0)
                for i, table in enumerate(parts[1:], 1):
                    response += table.take((two if len(table) > 256 else one)[:, 2 * i : 2 * i + n], axis=0)
                pooled.append(response.max(axis=1))
            features = np.maximum(np.concatenate(pooled, axis=1), 0)
            out[start : start + BATCH] = softmax(features @ self.dense[:-1] + self.dense[-1])
        return out


def train(windows: np.ndarray, targets: np.ndarray, labels: list[str], epochs: int = 6, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on labelled windows; the gradient reaches only each filter's best position."""
    rng = np.random.default_rng(seed)
    weights = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    weights["dense"] = rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(labels))).astype(np.float32)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    step, size = 0, 64
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), size):
            x, y = windows[order[start : start + size]], targets[order[start : start + size]]
            pooled, best = [], {}
            for w in WIDTHS:
                n = WINDOW - w + 1
                response = sum(weights[w][i].take(x[:, i : i + n], axis=0) for i in range(w))
                best[w] = response.argmax(axis=1)
                pooled.append(response.max(axis=1))
            raw = np.concatenate(pooled, axis=1)
            features = np.concatenate([np.maximum(raw, 0), np.ones((len(x), 1), np.float32)], axis=1)
            error = softmax(features @ weights["dense"])
            error[np.arange(len(x)), y] -= 1
            error /= len(x)
            gradient = {"dense": features.T @ error}
            back = (error @ weights["dense"][:-1].T) * (raw > 0)
            for k, w in enumerate(WIDTHS):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                gradient[w] = np.zeros_like(weights[w])
                for i in range(w):
                    seen = np.take_along_axis(x, best[w] + i, axis=1)
                    np.add.at(gradient[w][i], (seen, np.arange(FILTERS)), part)
            step += 1
            for k, g in gradient.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return ByteNetwork(labels, {w: weights[w] for w in WIDTHS}, weights["dense"])


def fit_language_model(
    docs: DataFrame, text: str = "text", label: str = "lang", sample: int = 4000, excerpts: int = 3, seed: int = 0
) -> ByteNetwork | None:
    """Train on about ``sample`` labelled texts, spread evenly over the labels.

    ``sample`` bounds what reaches the Spark driver: of each drawn text,
    ``excerpts`` passages of one window, from places spread over the whole
    text.  Rows with a NULL label or text are not used; without any other row
    there is no model (None).
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, sample / len(counts) / n)])
    draw = lambda *salt: F.pmod(F.xxhash64(*docs.columns, F.lit(seed), *map(F.lit, salt)), F.lit(1 << 30)) / (1 << 30)
    room = F.greatest(F.length(text) - WINDOW, F.lit(0))
    drawn = (
        labelled.where(draw() < share[F.col(label)])
        .select(
            F.col(label).alias("label"),
            F.array(*[
                F.substring(F.col(text), (room * draw(i)).cast("int") + 1, F.lit(WINDOW)) for i in range(excerpts)
            ]).alias("parts"),
        )
        .distinct()
        .limit(2 * sample)
        .collect()
    )
    rows = sorted((r["label"], part) for r in drawn for part in set(r["parts"]) if part)
    if not rows:
        return None
    labels = sorted({r[0] for r in rows})
    windows, owner, held = byte_windows([r[1] for r in rows])
    targets = np.array([labels.index(r[0]) for r in rows])[owner]
    # Short windows say little, but every label keeps at least the longer half of its own.
    middle = np.array([np.median(held[targets == i]) for i in range(len(labels))])
    enough = held >= np.minimum(64, middle[targets])
    return train(windows[enough], targets[enough], labels, seed=seed)


def identify_language(docs: DataFrame, model: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` (a learned label) and ``score`` (its probability, 0 to 1) for every whole text.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text when there is no model.
    """

    def make():
        tables = model.pair_tables() if model else None

        def predict(texts: pa.Array) -> list[pa.Array]:
            readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            label, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            rows = np.flatnonzero(readable)
            if model and len(rows):
                windows, owner, held = byte_windows(texts.take(pa.array(rows)).to_pylist())
                weighted = model.probabilities(windows, tables) * held[:, None]
                sums = np.add.reduceat(weighted, np.searchsorted(owner, np.arange(len(rows))), axis=0)
                mean = sums / sums.sum(axis=1, keepdims=True)
                label[rows] = np.array(model.labels, object)[mean.argmax(axis=1)]
                score[rows] = np.clip(mean.max(axis=1), 0, 1)
            return [pa.array(label, pa.string()), pa.array(score, pa.float64())]

        return predict

    return with_text_columns(docs, text, "lang_pred string, score double", make)
