"""Language of texts, also mixed ones: script ranges, word scores and a Viterbi path over words.

The script of a word leaves only the languages written in it.  Its letters' trigrams score those, and
the best path through all words, with a penalty for each change of language, labels spans of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coursemill.llm.arrow_columns import with_columns
from coursemill.llm.sampling import bounded_sample
from coursemill.llm.words import TextSlice, Words, text_slices, words_of

TABLE_BITS = 16
SAMPLE_ROWS = 4000
SWITCH_PENALTY = 12.0
RARE_SCRIPT = 0.001  # part of a language's words below which a script is foreign to it
UNKNOWN = "und"

#: First bytes of UTF-8 letters by script; everything else has no script of its own.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD4)],
    "hebrew": [0xD6, 0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "indic": [0xE0],
    "kana": [0xE3],
    "han": [*range(0xE4, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
_SCRIPT = np.zeros(256, np.int64)
for _number, _bytes in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[_bytes] = _number
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[:65] = 32  # digits, signs and white space look alike
_PLAIN[91:97] = 32
_PLAIN[123:128] = 32


class LanguageModel(NamedTuple):
    """``scores``: log probability of each hashed trigram by language; ``foreign``: by script and language."""

    languages: list[str]
    scores: np.ndarray
    foreign: np.ndarray


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Table row of the trigram around each byte."""
    plain = np.concatenate([[32], _PLAIN[data], [32]]).astype(np.uint32)
    code = plain[:-2] * np.uint32(65536) + plain[1:-1] * np.uint32(256) + plain[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


def _scripts(data: np.ndarray, words: Words) -> np.ndarray:
    """The highest script number among a word's letters; 0 if it has none."""
    return np.maximum.reduceat(_SCRIPT[data], words.start) if len(words.start) else words.start


def fit_languages(labelled: DataFrame, key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample_rows`` rows; rows where either is null do not count."""
    rows = bounded_sample(labelled.filter("text is not null and lang is not null").select(key, "text", "lang"), key, sample_rows)
    counts = rows.mapInArrow(_count_trigrams, "lang string, trigrams binary, scripts binary").collect()
    languages = sorted({r.lang for r in counts})
    grams = np.zeros((1 << TABLE_BITS, len(languages)))
    scripts = np.zeros((len(SCRIPTS) + 1, len(languages)))
    for r in counts:
        at = languages.index(r.lang)
        pairs = np.frombuffer(r.trigrams, np.uint32).reshape(2, -1)
        grams[pairs[0], at] += pairs[1]
        scripts[:, at] += np.frombuffer(r.scripts, np.int64)
    used = max(1, int((grams.sum(1) > 0).sum()))
    scores = np.log(grams + 0.5) - np.log(grams.sum(0) + 0.5 * used)
    foreign = scripts < RARE_SCRIPT * np.maximum(1, scripts.sum(0))
    foreign[foreign.all(1)] = False  # a script that no language is known to use excludes none
    foreign[0] = False
    return LanguageModel(languages, scores.astype(np.float32), foreign)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for text in text_slices(batch.column("text"), 1):
            words, lang = words_of(text), languages[text.first]
            grams[lang] = grams.get(lang, 0) + np.bincount(_trigrams(text.data), minlength=1 << TABLE_BITS)
            scripts[lang] = scripts.get(lang, 0) + np.bincount(_scripts(text.data, words), minlength=len(SCRIPTS) + 1)
    packed = [np.stack([g.nonzero()[0], g[g > 0]]).astype(np.uint32).tobytes() for g in grams.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(grams), pa.string()), pa.array(packed, pa.binary()),
                                      pa.array([s.tobytes() for s in scripts.values()], pa.binary())],
                                     ["lang", "trigrams", "scripts"])


def with_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to every row.

    ``lang_pred`` is the language of most words and ``lang_score`` their part of all words, 0 to 1.
    ``lang_spans`` lists stretches of one language as ``start``, ``end`` (code points) and ``lang``.
    Null texts and texts without a letter are ``und`` with score 0 and no spans.  Other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [x for text in text_slices(batch.column(text_col)) for x in _label(text, shared.value, penalty)]
        return [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.string(), pa.float64(), spans))]

    return with_columns(docs, "lang_pred string, lang_score double, lang_spans array<struct<start:long,end:long,lang:string>>", label)


def _label(text: TextSlice, model: LanguageModel, penalty: float) -> list[tuple]:
    words = words_of(text)
    languages = len(model.languages)
    nothing = (UNKNOWN, 0.0, [])
    if not len(words.start) or not languages:
        return [nothing] * (len(words.borders) - 1)
    scripts = _scripts(text.data, words)
    scores = np.add.reduceat(model.scores[_trigrams(text.data)], words.start)
    scores[model.foreign[scripts]] -= 1e4
    scores[scripts == 0] = 0  # numbers and signs take the language around them
    path = viterbi(scores, words.borders, penalty)
    chars = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
    changes = np.flatnonzero(np.diff(path)) + 1
    out = []
    for row, (a, b) in enumerate(zip(words.borders[:-1].tolist(), words.borders[1:].tolist())):
        begin, end = text.borders[row], text.borders[row + 1]
        if a == b or not scripts[a:b].any() and not any(c.isalpha() for c in text.data[begin:end].tobytes().decode()):
            out.append(nothing)
            continue
        letters = scripts[a:b] > 0
        counts = np.bincount(path[a:b][letters] if letters.any() else path[a:b], minlength=languages)
        cuts = [a, *changes[np.searchsorted(changes, a, side="right"):np.searchsorted(changes, b)].tolist(), b]
        out.append((model.languages[int(counts.argmax())], float(counts.max() / counts.sum()),
                    [{"start": int(chars[words.start[i]] - chars[begin]), "end": int(chars[words.end[j - 1]] - chars[begin]),
                      "lang": model.languages[path[i]]} for i, j in zip(cuts[:-1], cuts[1:])]))
    return out


def viterbi(scores: np.ndarray, borders: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of each word, where ``borders`` part the texts and each change of label costs ``penalty``.

    All texts of the slice advance by one word at a time, the longest ones first in order.
    """
    sizes = np.diff(borders)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = borders[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with more words than each step
    best = scores.astype(np.float64)
    switch = np.zeros(best.shape, bool)
    top = np.zeros(len(best), np.int64)
    total = np.zeros((len(sizes), best.shape[1]))
    for step in range(longest):
        n = active[step]
        at = begins[:n] + step
        if step:
            before = total[:n]
            leader = before.argmax(1)
            top[at - 1] = leader
            jump = before[np.arange(n), leader][:, None] - penalty
            switch[at] = jump > before
            total[:n] = np.maximum(before, jump) + best[at]
        else:
            total[:n] = best[at]
    path = np.zeros(len(best), np.int64)
    label = total.argmax(1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        path[at] = label[:n]
        if step:
            label[:n] = np.where(switch[at, label[:n]], top[at - 1], label[:n])
    return path
