"""Exact word counts of a corpus, brought back to every document without a broadcast vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.staging import staged
from coursemill.llm.words import mixed, text_slices, words_of

BLOCK_BYTES = 8 << 20
GROUP_ROWS = 2  # blocks in a row group of a file


def word_blocks(docs: DataFrame, groups) -> DataFrame:
    """Blocks of neighbouring documents, each with its own list of distinct words.

    ``docs`` has ``doc_id``, ``text`` and ``counted`` (whether its words enter the counts).  ``groups``
    is a function that gives each word of a slice a group number.  One row per block: its documents'
    ids, word numbers per document and whether it is counted, and per distinct word its hash, count and group.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), BLOCK_BYTES):
                rows = batch.slice(part.first, part.last - part.first)
                hashes, sizes, kinds = [], [], []
                for text in text_slices(rows.column("text")):
                    words = words_of(text)
                    hashes.append(words.hash)
                    sizes.append(np.diff(words.borders))
                    kinds.append(groups(text, words))
                own, sizes = np.concatenate(hashes), np.concatenate(sizes)
                distinct, first, which = np.unique(own, return_index=True, return_inverse=True)
                counted = np.repeat(rows.column("counted").to_numpy(zero_copy_only=False), sizes)
                counts = np.bincount(which[counted], minlength=len(distinct))
                ids = rows.column("doc_id").to_numpy()
                block = mixed(ids.astype(np.uint64) + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(block)]), _list(ids), _list(sizes.astype(np.int64)), _list(rows.column("counted")), pa.array([which.astype(np.uint32).tobytes()], pa.binary()),
                    _list(distinct.view(np.int64)), _list(counts.astype(np.int32)), _list(np.concatenate(kinds)[first].astype(np.int32))],
                    ["block", "doc_ids", "sizes", "counted", "numbers", "words", "counts", "kinds"])

    return docs.select("doc_id", "text", "counted").mapInArrow(build, (
        "block long, doc_ids array<long>, sizes array<long>, counted array<boolean>, numbers binary, words array<long>, counts array<int>, kinds array<int>"))


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def total_counts(blocks: DataFrame) -> DataFrame:
    """Per block and word number: the word's ``total`` in all blocks, its ``kind``, and whether this is its ``first`` row.

    Only the first row has the ``word`` itself, as a hash.
    A frequent word has one row per block here, however often it is written.
    """
    each = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts", "kinds")).alias("number", "w"))
    same = Window.partitionBy("word")
    return (each.select("block", "number", F.col("w.words").alias("word"), F.col("w.counts").alias("own"), F.col("w.kinds").alias("kind"))
            .withColumn("total", F.sum("own").over(same)).withColumn("first", F.col("block") == F.min("block").over(same))
            .select("block", "number", "own", "kind", "total", "first", F.when(F.col("first"), F.col("word")).alias("word")))


def document_sums(blocks: DataFrame, totals: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_known`` (words counted at all) and ``log_counts``, the sum of log10(total + 1)."""
    changed = totals.filter("total <> own").select("block", "number", "total")  # the others are known to the block

    def total_up(own: pa.Table, elsewhere: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        for row in range(own.num_rows):
            counts = own.column("counts")[row].values.to_numpy().astype(np.int64)
            counts[elsewhere.column("number").to_numpy()] = elsewhere.column("total").to_numpy()
            numbers = np.frombuffer(own.column("numbers")[row].as_buffer(), np.uint32)
            sizes = own.column("sizes")[row].values.to_numpy()
            borders = np.concatenate([[0], np.cumsum(sizes)])
            known = np.concatenate([[0], np.cumsum(counts[numbers] > 0)])[borders]
            logs = np.concatenate([[0], np.cumsum(np.log10(counts + 1.0)[numbers])])[borders]
            found.append((own.column("doc_ids")[row].values.to_numpy(), sizes, np.diff(known), np.diff(logs)))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["doc_id", "n_words", "n_known", "log_counts"])

    own = blocks.select("block", "doc_ids", "sizes", "numbers", "counts")
    return (own.groupBy("block").cogroup(changed.groupBy("block"))
            .applyInArrow(total_up, "doc_id long, n_words long, n_known long, log_counts double"))


def staged_counts(docs: DataFrame, groups) -> tuple[DataFrame, DataFrame]:
    """``word_blocks`` and their ``total_counts``, both written once."""
    blocks = staged(word_blocks(docs, groups), "word-blocks", GROUP_ROWS)
    return blocks, staged(total_counts(blocks), "word-totals")
