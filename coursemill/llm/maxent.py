"""Log probability of texts under a hashed maximum-entropy model of words.

Every word belongs to a code: the most frequent words have one each, the others share codes by their
last letters.  Codes are grouped into classes by the company they keep.  The model predicts the class
of the next word, then the code within the class, each by a softmax over hashed n-gram and skip
features of the codes before it, fitted on every text to learn from; the word itself follows from its exact count within its code.  Unseen
words share the part of one more count, so the probabilities of all words add up to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coursemill.llm.staging import staged
from coursemill.llm.word_counts import GROUP_ROWS, document_sums, staged_counts
from coursemill.llm.words import TextSlice, Words, span_hashes, text_slices, words_of

CLASSES = 16
MEMBERS = 16
CODES = CLASSES * MEMBERS
FREQUENT = 95  # words with a code of their own; code 0 is the end of a text
TABLE_BITS = 12
HISTORY = 4
FEATURES = HISTORY + 3
PARTS = 6  # at least; larger corpora have one per PART_WORDS
PART_WORDS = 8_000_000
RUN_WORDS = 1 << 17
SLICES = 64
ROUNDS = 2  # a third pass raises the held-out score by less than 0.0005 a word
RATE = 0.15
BATCH = 8192
CACHED = 8192  # gradients of 128 bytes each
_SPREAD = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)
_STEPS = np.arange(HISTORY + 1, dtype=np.uint32) * _SPREAD[1]


class WordModel(NamedTuple):
    """Class of each code and its place in it, and the weights of both softmaxes by feature."""

    class_of: np.ndarray
    member_of: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


def own_codes(frequent: np.ndarray, words: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Code of each word, given by its hash: its own if it is one of the ``frequent`` ones (sorted), else the shared one."""
    if not len(frequent):
        return shared
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at + 1, shared)


def shared_codes(text: TextSlice, words: Words) -> np.ndarray:
    """Code of each word by its last three bytes, as if no word had its own."""
    tail = span_hashes(text.data, np.maximum(words.start, words.end - 3), words.end)
    return ((tail >> np.uint64(32)) % np.uint64(CODES - FREQUENT - 1)).astype(np.int64) + FREQUENT + 1


def _runs(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut codes after ends of texts into runs of about ``RUN_WORDS``, each with the borders of its texts."""
    ends = np.flatnonzero(codes == 0) + 1
    first = begin = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, begin + RUN_WORDS, side="right")))
        yield codes[begin:ends[last - 1]].astype(np.int64), np.concatenate([[0], ends[first:last] - begin])
        first, begin = last, int(ends[last - 1])


def _features(codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Table rows of the features that predict each word: single codes before it, pairs of them, and a constant."""
    place = np.arange(len(codes)) - np.repeat(borders[:-1], np.diff(borders))
    before = np.full((HISTORY + 1, len(codes)), CODES, np.uint32)
    for back in range(1, HISTORY + 1):
        before[back, back:] = codes[:-back] if len(codes) > back else codes[:0]
        before[back, place < back] = CODES  # before the text
    rows = [before[back] * _SPREAD[0] + _STEPS[back] for back in range(1, HISTORY + 1)]
    rows += [before[1] * _SPREAD[2] + before[back] * _SPREAD[3] + _STEPS[back] for back in (2, 3)]
    rows.append(np.full(len(codes), 12345, np.uint32))
    return (np.stack(rows) * _SPREAD[0]) >> np.uint32(32 - TABLE_BITS)


def _log_shares(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax probability of one choice per example."""
    columns = np.ascontiguousarray(logits.T)  # sums over the first axis are faster
    columns -= columns.max(0)
    own = columns[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(columns, out=columns).sum(0))


def _logits(model: WordModel, rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logits of the classes, and of the members of one class each; ``keys`` are rows of the members' table."""
    members = model.to_member.reshape(-1, MEMBERS)
    first, second = model.to_class.take(rows[0], 0), members.take(keys[0], 0)
    for row, key in zip(rows[1:], keys[1:]):
        first += model.to_class.take(row, 0)
        second += members.take(key, 0)
    return first, second


def _errors(logits: np.ndarray, true: np.ndarray) -> np.ndarray:
    """Softmax probabilities less one for the true choice, one column per example."""
    shares = np.ascontiguousarray(logits.T)
    shares -= shares.max(0)
    np.exp(shares, out=shares)
    shares /= shares.sum(0)
    shares[true, np.arange(len(true))] -= 1
    return shares


def _put(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """``table[at] = rows``, with each row copied as one value, which is three times as fast."""
    whole = np.dtype((np.void, table.shape[1] * table.itemsize))
    table.view(whole).ravel()[at] = rows.view(whole).ravel()


def _sums_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a sorted array, and the sum of the rows of ``values`` of each; changes ``values``.

    Neighbours with the same key are added in pairs until one row of each is left.
    """
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(begin, len(keys)))
    starts, step = begin[sizes > 1], 1
    sizes = sizes[sizes > 1]
    while len(starts):
        pairs = sizes // 2
        ends = np.cumsum(pairs)
        left = np.repeat(starts - (ends - pairs) * 2 * step, pairs) + np.arange(ends[-1]) * 2 * step
        _put(values, left, values.take(left, 0) + values.take(left + step, 0))
        sizes = sizes - pairs
        starts, sizes, step = starts[sizes > 1], sizes[sizes > 1], 2 * step
    return keys[begin], values.take(begin, 0)


def _descend(table: np.ndarray, past: np.ndarray, rows: np.ndarray, total: np.ndarray, rate: float) -> None:
    """One step down the gradient for some table rows, shorter for rows that have moved much."""
    moved = past.take(rows, 0) + total * total
    _put(past, rows, moved)
    moved += np.float32(1e-2)
    np.sqrt(moved, out=moved)
    np.divide(total, moved, out=moved)
    moved *= np.float32(rate)
    _put(table, rows, table.take(rows, 0) - moved)


def _key_ranges(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut sorted keys between table rows into ranges of about ``CACHED``, whose gradients fit a core's cache."""
    rows = keys // CLASSES
    cuts = np.unique(np.append(np.searchsorted(rows, rows[::CACHED]), len(keys)))
    return zip(cuts[:-1].tolist(), cuts[1:].tolist())


def _updated(model: WordModel, past: tuple[np.ndarray, np.ndarray], codes: np.ndarray, seed: int) -> tuple[WordModel, tuple]:
    """The model after one pass of gradient updates over the codes of some texts, and how much its rows have moved."""
    rng = np.random.default_rng(seed)
    first, second = model.to_class.copy(), model.to_member.reshape(-1, MEMBERS).copy()
    model = model._replace(to_class=first, to_member=second.reshape(model.to_member.shape))
    past = past[0].copy(), past[1].reshape(second.shape).copy()
    for own, borders in _runs(codes):
        features = _features(own, borders).astype(np.int64)
        for at in np.array_split(rng.permutation(len(own)), -(-len(own) // BATCH)):
            classes, members = model.class_of[own[at]], model.member_of[own[at]]
            rows = features.take(at, 1)
            keys = rows * CLASSES + classes
            logits = _logits(model, rows, keys)
            change = np.ascontiguousarray(np.concatenate([_errors(logits[0], classes), _errors(logits[1], members)]).T)
            sort = np.argsort(keys.ravel().astype(np.uint16), kind="stable")
            example = np.tile(np.arange(len(at)), FEATURES)
            keys, example = keys.ravel()[sort], example[sort]
            for a, b in _key_ranges(keys):
                found, total = _sums_by_key(keys[a:b], change.take(example[a:b], 0))
                _descend(second, past[1], found, total[:, CLASSES:], RATE)
                _descend(first, past[0], *_sums_by_key(found // CLASSES, total[:, :CLASSES].copy()), RATE)
    return model, past


def _classes(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deal codes into classes of equal size so that codes with similar neighbours share one."""
    share = pairs / np.maximum(1, pairs.sum(0)) / np.maximum(1e-9, pairs.sum(1, keepdims=True) / max(1, pairs.sum()))
    main = np.linalg.svd(np.log1p(share) - np.log1p(share).mean(1, keepdims=True))[2][:2]
    order = np.lexsort([main[1], np.argsort(np.argsort(main[0])) // (4 * MEMBERS)])
    class_of, member_of = np.zeros(CODES, np.int64), np.zeros(CODES, np.int64)
    class_of[order], member_of[order] = np.arange(CODES) // MEMBERS, np.arange(CODES) % MEMBERS
    return class_of, member_of


def frequent_words(totals: DataFrame) -> list[Row]:
    """The ``FREQUENT`` words with the largest counts in the whole corpus: ``word``, ``total`` and ``kind``."""
    return totals.filter("first and total > 0").select("word", "total", "kind").orderBy(F.desc("total"), "word").limit(FREQUENT).collect()


def coded_texts(blocks: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """All texts as codes, an end after each, in ``parts`` rows.

    ``blocks`` are the ``word_blocks`` of the texts, with ``shared_codes`` as groups.  ``learn`` has the codes of the
    counted texts and ``held`` those of the others, in the order of their ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, counted, words, kinds = (batch.column(c)[row].values for c in ("doc_ids", "sizes", "counted", "words", "kinds"))
                codes = own_codes(frequent, words.to_numpy().view(np.uint64), kinds.to_numpy())
                borders = np.concatenate([[0], np.cumsum(sizes.to_numpy())])
                texts = np.insert(codes.astype(np.uint8)[np.frombuffer(batch.column("numbers")[row].as_buffer(), np.uint32)], borders[1:], 0)
                borders = (borders + np.arange(len(borders))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids, counted, pa.Array.from_buffers(
                    pa.binary(), len(ids), [None, pa.py_buffer(borders), pa.py_buffer(texts)])], ["doc_id", "counted", "codes"])

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        out = []
        for chosen in (rows.filter(rows["counted"]), rows.filter(pc.invert(rows["counted"]))):
            out += [[chosen["doc_id"].to_pylist()], [b"".join(chosen["codes"].to_pylist())]]
        return pa.table([pa.array(out[0], pa.list_(pa.int64())), pa.array(out[1], pa.binary()), pa.array(out[2], pa.list_(pa.int64())),
                         pa.array(out[3], pa.binary())], ["learn_ids", "learn", "held_ids", "held"])

    coded = blocks.select("doc_ids", "sizes", "counted", "words", "kinds", "numbers").mapInArrow(encode, "doc_id long, counted boolean, codes binary")
    return staged(coded.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
                  .applyInArrow(pack, "learn_ids array<long>, learn binary, held_ids array<long>, held binary"), "codes", GROUP_ROWS)


def fit_word_model(coded: DataFrame, rounds: int = ROUNDS) -> WordModel:
    """Fit word classes and softmax weights on all texts to learn from.

    In each round every part of the corpus updates a copy of the weights by its own gradients, and the
    copies are averaged, together with what they remember of earlier steps.
    """
    spark = coded.sparkSession
    learn = coded.select("learn").filter("length(learn) > 0")

    def code_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CODES * CODES, np.int64)
        for codes in _each(batches):
            for own, _ in _runs(codes):
                pairs += np.bincount(own[:-1] * CODES + own[1:], minlength=len(pairs))
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(pairs[found])], ["pair", "n"])

    found = learn.mapInArrow(code_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    pairs = np.zeros(CODES * CODES, np.int64)
    pairs[[r.pair for r in found]] = [r.n for r in found]
    model = WordModel(*_classes(pairs.reshape(CODES, CODES)), np.zeros((1 << TABLE_BITS, CLASSES), np.float32),
                      np.zeros((1 << TABLE_BITS, CLASSES, MEMBERS), np.float32))
    past = np.zeros_like(model.to_class), np.zeros_like(model.to_member)
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast((model, past))
        slices = (learn.mapInArrow(_one_round(shared, turn), "slice long, weights binary")
                  .groupBy("slice").applyInArrow(_mean_weights, "slice long, weights binary").collect())
        if slices:
            weights = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(slices)])
            tables = np.split(weights, np.cumsum([model.to_class.size, model.to_member.size, past[0].size]))
            first, second, *past = (t.reshape(like.shape) for t, like in zip(tables, (model.to_class, model.to_member, *past)))
            model = model._replace(to_class=first, to_member=second)
        shared.unpersist()
    return model


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for codes in batch.column(0):
            yield np.frombuffer(codes.as_buffer(), np.uint8)


def _one_round(shared: Broadcast, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _each(batches):
            new, past = _updated(*shared.value, codes, turn)
            weights = np.split(np.concatenate([x.ravel() for x in (new.to_class, new.to_member, *past)]), SLICES)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLICES)), pa.array([w.tobytes() for w in weights], pa.binary())], ["slice", "weights"])

    return update


def _mean_weights(copies: pa.Table) -> pa.Table:
    """The average of all copies of one slice of the weights."""
    total = sum(np.frombuffer(w.as_buffer(), np.float32).astype(np.float64) for w in copies.column("weights"))
    return pa.table([copies.column("slice")[:1], [(total / copies.num_rows).astype(np.float32).tobytes()]], ["slice", "weights"])


def _text_scores(model: WordModel, log_totals: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Per text, the sum of log10 P(code | history) - log10(count of all words of the code)."""
    found = [np.zeros(0)]
    for run, borders in _runs(codes):
        features = _features(run, borders).astype(np.int64)
        out = np.empty(len(run))
        for a in range(0, len(run), BATCH):
            own, rows = run[a:a + BATCH], features[:, a:a + BATCH]
            classes, members = model.class_of[own], model.member_of[own]
            first, second = _logits(model, rows, rows * CLASSES + classes)
            out[a:a + len(own)] = (_log_shares(first, classes) + _log_shares(second, members)) / np.log(10) - log_totals[own]
        found.append(np.add.reduceat(out, borders[:-1]))
    return np.concatenate(found)


def scored_texts(docs: DataFrame, held_out) -> DataFrame:
    """Score every text by the model and by counts alone, learning only from rows that are not held out.

    ``docs`` has an integer, unique ``doc_id`` (rows without one are left out) and ``text`` (null: empty).  Words are
    runs of characters other than ASCII white space, A-Z in lower case, with an end after each text.
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: ``base_score`` is
    the log10 probability by counts with one added to each, ``score`` that of the model.  The weights are
    averaged over one copy per ``PART_WORDS`` words, so the same text scores slightly differently in a larger corpus.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~held_out).alias("counted"))
    blocks, totals = staged_counts(docs, shared_codes)
    texts = docs.filter("counted").select("doc_id").count()
    by_code = totals.filter("first and total > 0").groupBy("kind").agg(F.sum("total").alias("n"), F.count("*").alias("words")).collect()
    tokens, words = texts + sum(r.n for r in by_code), bool(texts) + sum(r.words for r in by_code)
    per_code = np.ones(CODES)  # one for all unseen words of the code
    per_code[0] = 1 + texts  # the end of a text is the only member of its code
    for r in by_code:
        per_code[r.kind] += r.n + r.words
    top = sorted(frequent_words(totals), key=lambda r: r.word % 2**64)
    for code, r in enumerate(top, 1):  # these words leave the code they would share
        per_code[r.kind] -= r.total + 1
        per_code[code] += r.total + 1
    frequent = np.array([r.word for r in top], np.int64).view(np.uint64)
    coded = coded_texts(blocks, frequent, max(PARTS, -(-tokens // PART_WORDS)))
    shared = docs.sparkSession.sparkContext.broadcast((fit_word_model(coded), np.log10(per_code)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, codes, held in ((0, 1, False), (2, 3, True)):
                for own, sequence in zip(batch.column(ids), _each([batch.select([codes])])):
                    found = _text_scores(*shared.value, sequence)
                    yield pa.RecordBatch.from_arrays([own.values, pa.array(np.full(len(found), held)), pa.array(found)], ["doc_id", "held_out", "by_code"])

    by_model = coded.mapInArrow(score, "doc_id long, held_out boolean, by_code double")
    end = float(np.log10(texts + 1))
    n_tokens = F.col("n_words") + 1
    return (by_model.join(document_sums(blocks, totals), "doc_id")
            .select("doc_id", "held_out", n_tokens.alias("n_tokens"), (F.col("n_known") + int(texts > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + end - n_tokens * float(np.log10(tokens + words + 1))).alias("base_score"),
                    (F.col("log_counts") + end + F.col("by_code")).alias("score")))
