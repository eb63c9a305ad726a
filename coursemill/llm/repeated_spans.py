"""Removal of passages that repeat across documents, by hashes of sliding runs of sentences.

A sentence starts after ``.``, ``!`` or ``?``, on a new line, or with a capitalized word.  A run is the
shortest stretch of whole sentences from a given sentence on, or up to a given sentence, that holds
two sentences and ``RUN_WORDS`` words, or ``LONG_WORDS`` words alone.  Any passage that has such a
stretch is covered by its runs from end to end, so it is found wherever it stands in a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursemill.llm.hot_keys import joined_by_key
from coursemill.llm.staging import staged
from coursemill.llm.words import TextSlice, running_hashes, text_slices, words_of

RUN_WORDS = 20
LONG_WORDS = 40

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


class Runs(NamedTuple):
    """Runs of one text: first and last sentence (inclusive) and hash; ``starts`` are its sentences' byte offsets."""

    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray
    starts: np.ndarray


def sentence_runs(text: TextSlice) -> list[Runs]:
    """The runs of every row of a slice; white space and the case of A-Z do not matter."""
    words = words_of(text)
    data = np.concatenate([text.data, np.zeros(4, np.uint8)])
    opens = np.zeros(len(words.start) + 1, bool)
    opens[words.borders] = True
    if len(words.start):
        opens[1:-1] |= _ENDS[data[words.end[:-1] - 1]]
        lines = np.concatenate([[0], np.cumsum(text.data == 10)])
        opens[1:-1] |= lines[words.start[1:]] > lines[words.end[:-1]]
        opens[:-1] |= _capitalized(data, words.start)
    hashes = running_hashes(words.hash)
    bounds = np.flatnonzero(opens)  # word index of each sentence, and the end
    out = []
    for row in range(len(words.borders) - 1):
        a, b = np.searchsorted(bounds, words.borders[row:row + 2])
        start, end = bounds[a:b], bounds[a + 1:b + 1]
        each = np.arange(len(start))
        last = np.minimum(np.maximum(np.searchsorted(end, start + RUN_WORDS), each + 1), np.searchsorted(end, start + LONG_WORDS))
        first = np.maximum(np.minimum(np.searchsorted(start, end - RUN_WORDS, side="right") - 1, each - 1),
                           np.searchsorted(start, end - LONG_WORDS, side="right") - 1)
        forward, backward = last < len(start), first >= 0
        spans = np.unique(np.concatenate([np.stack([each[forward], last[forward]], 1), np.stack([first[backward], each[backward]], 1)]), axis=0)
        offsets = words.start[start] - text.borders[row] if len(start) else start
        out.append(Runs(spans[:, 0], spans[:, 1], hashes(start[spans[:, 0]], end[spans[:, 1]]), offsets))
    return out


def _capitalized(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Words that begin with a capital letter and go on with a small one (ASCII and Latin-1 letters)."""
    def kind(at: np.ndarray, low: int, high: int) -> np.ndarray:
        plain = (data[at] >= low) & (data[at] <= high)
        return plain | (data[at] == 0xC3) & (data[at + 1] >= low + 0x3F) & (data[at + 1] <= high + 0x44)
    second = start + 1 + (data[start] == 0xC3)
    return kind(start, 65, 90) & kind(second, 97, 122)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every sentence covered by a run that also stands earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same text.  All columns of
    ``docs`` are kept; the text column holds what is left, with its own white space, and
    ``removed_spans`` lists the removed parts of the old text as ``start`` and ``end`` in code points.
    Texts without repeated runs come back unchanged, null stays null.  Ids are integers;
    rows that repeat an id count as one place, so neither loses its text to the other, and rows without an
    id only lose what repeats within them.
    """
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    runs = staged(keyed.mapInArrow(_run_rows, "id long, run long"), "runs")
    first = runs.groupBy("run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("n")).filter("first_id < last_id")
    repeated = (joined_by_key(runs, staged(first, "repeated_runs"), "run", "n").filter("id > first_id").groupBy("id")
                .agg(F.collect_set("run").alias("runs")))
    # Whole rows travel in one column, so that their names cannot clash with those used here.
    others = [c for c in docs.columns if c not in (text_col, "removed_spans")]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    joined = packed.join(repeated, "id", "left").select("row", "text", "runs")
    schema = T.StructType([*joined.schema.fields[:2], T.StructField("removed_spans", T.DataType.fromDDL("array<struct<start:long,end:long>>"))])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), *_cleaned(batch.column("text"), batch.column("runs"))], schema.names)

    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_spans"]
    return joined.mapInArrow(clean, schema).select(*columns, "removed_spans")


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for text in text_slices(batch.column("text")):
            found = [np.unique(r.hash) for r in sentence_runs(text)]
            owner = np.repeat(ids[text.first:text.last], [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(found).view(np.int64))], ["id", "run"])


def _cleaned(column: pa.Array, repeated: pa.Array) -> tuple[pa.Array, pa.Array]:
    texts, spans = column.to_pylist(), []
    known = repeated.to_pylist()
    for text in text_slices(column):
        for row, runs in enumerate(sentence_runs(text), text.first):
            gone = np.isin(runs.hash.view(np.int64), known[row]) if known[row] else np.zeros(len(runs.hash), bool)
            order = np.lexsort([runs.first, runs.hash])
            again = np.zeros(len(order), bool)
            again[order[1:]] = runs.hash[order[1:]] == runs.hash[order[:-1]]
            gone |= again
            if not gone.any():
                spans.append([])
                continue
            change = np.zeros(len(runs.starts) + 1, np.int64)
            np.add.at(change, runs.first[gone], 1)
            np.add.at(change, runs.last[gone] + 1, -1)
            covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
            data = texts[row].encode()
            edges = np.append(runs.starts, len(data))
            cuts = [(int(edges[a]), int(edges[b])) for a, b in
                    zip(np.flatnonzero(~covered[:-1] & covered[1:]), np.flatnonzero(covered[:-1] & ~covered[1:]))]
            kept, end, chars, own = [], 0, 0, []
            for a, b in cuts:
                part, cut = data[end:a].decode(), data[a:b].decode()
                kept.append(part)
                own.append({"start": chars + len(part), "end": chars + len(part) + len(cut)})
                chars, end = own[-1]["end"], b
            texts[row] = "".join(kept) + data[end:].decode()
            spans.append(own)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.array(texts, column.type), pa.array(spans, kind)
