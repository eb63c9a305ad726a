"""Text quality from supervised subword embeddings.

Words, pairs of words and character trigrams are hashed to rows of a table of small learned vectors.
Their mean over a document goes through a softmax; table and output are trained together by
stochastic gradient descent in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrow_columns import with_columns
from coursemill.llm.sampling import bounded_sample
from coursemill.llm.words import TextSlice, text_slices, words_of

TABLE_BITS = 16
DIMENSIONS = 8
SAMPLE_ROWS = 6000
EPOCHS = 8
BATCH = 32
_REPEATED = np.uint64(0x5BD1E995 << 32)  # stands for any word that follows itself


def subwords(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all features of a slice, in text order by row, and each row's borders among them."""
    words = words_of(text, lower=False)
    pairs = words.hash * np.uint64(3)
    pairs[1:] += words.hash[:-1]
    pairs[1:][words.hash[1:] == words.hash[:-1]] = _REPEATED
    data = np.concatenate([text.data, np.zeros(2, np.uint8)]).astype(np.uint32)
    grams = (data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]) * np.uint32(2654435761)
    low = np.uint64(64 - TABLE_BITS)
    each = [((words.hash >> low).astype(np.int32), words.borders), ((pairs >> low).astype(np.int32), words.borders),
            ((grams >> np.uint32(32 - TABLE_BITS)).astype(np.int32), text.borders)]
    borders = sum(b for _, b in each)
    out = np.empty(int(borders[-1]), np.int32)
    before = np.zeros(len(borders) - 1, np.int64)
    for values, own in each:
        sizes = np.diff(own)
        out[np.arange(len(values)) - np.repeat(own[:-1] - borders[:-1] - before, sizes)] = values
        before += sizes
    return out, borders


def train_embeddings(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit vectors and output; return each table row's share in the log odds of label 1, and their offset."""
    rng = np.random.default_rng(seed)
    docs = []
    for text in text_slices(texts):
        features, borders = subwords(text)
        docs += [np.unique(features[a:b], return_counts=True) for a, b in zip(borders[:-1], borders[1:])]
    table = rng.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    used = np.array([i for i, d in enumerate(docs) if len(d[0])])
    steps = max(1, epochs * -(-len(used) // BATCH))
    done = 0
    for _ in range(epochs if len(used) else 0):
        for at in np.array_split(rng.permutation(used), -(-len(used) // BATCH)):
            rate = 1.0 - done / steps
            ids = np.concatenate([docs[i][0] for i in at])
            sizes = np.array([len(docs[i][0]) for i in at])
            parts = np.concatenate([docs[i][1] / docs[i][1].sum() for i in at]).astype(np.float32)
            mean = np.add.reduceat(table[ids] * parts[:, None], np.cumsum(sizes) - sizes)
            logits = mean @ output + offset
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(at)), labels[at]] -= 1
            back = chance @ output.T
            output -= rate * mean.T @ chance / len(at) * 5
            offset -= rate * chance.mean(0)
            order = np.argsort(ids, kind="stable")
            rows, begin = np.unique(ids[order], return_index=True)
            change = np.add.reduceat((np.repeat(back, sizes, 0) * parts[:, None])[order], begin)
            table[rows] -= rate * 20 * change
            done += 1
    return table @ (output[:, 1] - output[:, 0]), float(offset[1] - offset[0])


def fit_quality(labelled: DataFrame, label_col: str, key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Learn from at most ``sample_rows`` rows with a label of 0 or 1; null labels do not count."""
    rows = bounded_sample(labelled.filter(F.col(label_col).isin(0, 1)).select(key, "text", label_col), key, sample_rows)
    found = rows.toArrow().sort_by(key)
    return train_embeddings(found.column("text"), found.column(label_col).to_numpy().astype(np.int64))


def with_quality(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text") -> DataFrame:
    """Add ``quality_score``, the chance of label 1, to every row; null and empty texts get the chance without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        weights, offset = shared.value
        odds = []
        for text in text_slices(batch.column(text_col)):
            features, borders = subwords(text)
            sums = np.concatenate([[0], np.cumsum(weights[features], dtype=np.float64)])[borders]
            odds.append(np.diff(sums) / np.maximum(1, np.diff(borders)) + offset)
        return [pa.array(1 / (1 + np.exp(-np.concatenate(odds))))]

    return with_columns(docs, "quality_score double", score)
