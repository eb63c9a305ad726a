"""SentencePiece encoding with seeded merge-dropout, and decoding that gives back the exact text.

A merge-type (BPE) model joins neighbouring pieces in the order of their scores.  Here every candidate
merge is dropped for good with a given chance when it comes up, decided by a hash of the seed, the
document, the word, its position and the place of the merge.  A text thus gets other pieces under
another seed, and the same ones whenever the job is run again.  Each occurrence of a word has draws of
its own; those that drop nothing share the merges of the distinct word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from coursemill.llm.arrow_columns import with_columns
from coursemill.llm.words import TextSlice, mixed, running_hashes, text_slices

SPACE = 0x2581  # stands for a blank in pieces
SLICE_BYTES = 1 << 18
_NEVER = np.int64(1) << 62
_RAW = 1 << 30  # symbols from here on are characters without a piece, spelled as bytes
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all stretches that begin at ``starts`` and have ``sizes`` entries, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PieceTables:
    """Lookup tables of a merge-type model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = len(vocab)
        normal = {vocab.id_to_piece(i): i for i in range(size)
                  if not (vocab.is_byte(i) or vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_unused(i))}
        self.bytes = np.array([vocab.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if vocab.unk_id() in self.bytes or any(chr(SPACE) in p.lstrip(chr(SPACE)) for p in normal):
            raise ValueError("the model must have byte fallback and no piece with a blank after another character")
        self.char = np.full(0x110000, -1, np.int64)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        order = np.argsort(np.argsort([-vocab.get_score(i) for i in range(size)], kind="stable"))
        pairs = {(normal[p[:k]] << 20) + normal[p[k:]]: i for p, i in normal.items()
                 for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal}
        bits = max(20, len(pairs).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        self.keys, self.merged = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int64)
        self.probes = 1
        for key, piece in pairs.items():
            at, tries = int(self._slot(np.array([key]))[0]), 1
            while self.keys[at] >= 0:
                at, tries = (at + 1) % len(self.keys), tries + 1
            self.keys[at], self.merged[at], self.probes = key, piece, max(self.probes, tries)
        self.rank, self.by_rank = order.astype(np.int64), np.argsort(order)
        texts = [bytes([int(vocab.id_to_piece(i)[1:-1], 16)]) if vocab.is_byte(i) else
                 vocab.id_to_piece(i).replace(chr(SPACE), " ").encode() if vocab.id_to_piece(i) in normal else b"" for i in range(size)]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_size = np.array([len(t) for t in texts])
        self.text_start = np.cumsum(self.text_size) - self.text_size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _FACTORS[0]) >> self.shift).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of neighbours forms, or -1."""
        keys = (left << 20) + right
        at = self._slot(keys)
        out = np.where(self.keys[at] == keys, self.merged[at], -1)
        open_ = np.flatnonzero((out < 0) & (self.keys[at] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            now = (at[open_] + step) % len(self.keys)
            hit = self.keys[now] == keys[open_]
            out[open_[hit]] = self.merged[now[hit]]
            open_ = open_[~hit & (self.keys[now] >= 0)]
        return out


def _limit(dropout: float) -> np.uint64:
    """Draws below this drop their merge."""
    return np.uint64(min(int(dropout * 2**64), 2**64 - 1))


def _merge_units(tables: PieceTables, symbols: np.ndarray, sizes: np.ndarray, keys: np.ndarray | None = None, dropout: float = 0,
                 seen: list[tuple[np.ndarray, np.ndarray]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each unit until no candidate is left; returns symbols and sizes in the same order.

    ``keys`` decide, with the marks of the candidates, which merges are dropped; without them none is.
    The units and marks of all candidates that come up are added to ``seen``.
    """
    origin = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    unit = np.repeat(np.arange(len(sizes)), sizes)

    def candidates(at: np.ndarray) -> np.ndarray:
        """Order (score, then place) of the merges of the pairs that begin at ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        fits = (unit[after] == unit[at]) & (after > at) & (left < _RAW) & (right < _RAW)
        piece = np.full(len(at), -1, np.int64)
        piece[fits] = tables.merge(left[fits], right[fits])
        found = np.flatnonzero(piece >= 0)
        if keys is not None or seen is not None:
            marks = (origin[at[found]].astype(np.uint64) * _FACTORS[1] + left[found].astype(np.uint64) * _FACTORS[2]
                     + right[found].astype(np.uint64) * _FACTORS[3])
            if seen is not None:
                seen.append((unit[at[found]], marks))
            if keys is not None:
                piece[found[mixed(keys[unit[at[found]]] + marks) < _limit(dropout)]] = -1
        return np.where(piece >= 0, (tables.rank[piece] << 32) + origin[at], _NEVER)

    order = candidates(np.arange(len(symbols)))
    done_symbols, done_units, done_origin = [], [], []
    while len(symbols):
        begin = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
        best = np.minimum.reduceat(order, begin)
        best = np.repeat(best, np.diff(np.append(begin, len(unit))))
        keep = best < _NEVER
        if not keep.all():  # finished units leave
            done = np.flatnonzero(~keep)
            done_symbols.append(symbols.take(done))
            done_units.append(unit.take(done))
            done_origin.append(origin.take(done))
        at = np.flatnonzero(keep & (order == best))
        symbols[at] = tables.by_rank[order[at] >> 32]
        keep[at + 1] = False
        kept = np.flatnonzero(keep)
        symbols, unit, origin, order = (x.take(kept) for x in (symbols, unit, origin, order))
        now = np.searchsorted(kept, at)
        before = now - 1
        before = before[before > np.concatenate([[-1], now[:-1]])]  # those that did not merge themselves
        changed = np.concatenate([now, before])
        order[changed] = candidates(changed)
    units = np.concatenate(done_units) if done_units else np.zeros(0, np.int64)
    place = np.lexsort([np.concatenate(done_origin), units]) if done_units else units
    found = np.concatenate(done_symbols)[place] if done_units else np.zeros(0, np.int64)
    return found, np.bincount(units, minlength=len(sizes))


def encode_slice(tables: PieceTables, text: TextSlice, ids: np.ndarray, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows of a slice, and the number of tokens of each row."""
    chars = np.frombuffer(text.data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    borders = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])[text.borders]
    full = np.flatnonzero(np.diff(borders))
    symbols = tables.char[chars]
    raw = (symbols < 0) | (chars == SPACE)
    symbols[raw] = chars[raw] + _RAW
    blank = tables.char[SPACE]
    symbols[chars == 32] = blank
    begins = borders[:-1][full]
    symbols = np.insert(symbols, begins, blank)  # each text starts with a blank of its own
    begins = begins + np.arange(len(begins))
    opens = symbols == blank
    opens[1:] &= symbols[:-1] != blank
    opens[begins] = True
    starts = np.flatnonzero(opens)
    sizes = np.diff(np.append(starts, len(symbols)))
    row = full[np.searchsorted(begins, starts, side="right") - 1] if len(starts) else starts
    words = running_hashes(mixed(symbols.astype(np.uint64)))(starts, starts + sizes)
    _, first, which = np.unique(words, return_index=True, return_inverse=True)
    seen = [] if dropout > 0 else None
    merged, counts = _merge_units(tables, symbols[places(starts[first], sizes[first])], sizes[first], seen=seen)
    if seen:
        position = np.arange(len(starts)) - np.searchsorted(row, row)
        owner = mixed(ids[row].astype(np.uint64) * _FACTORS[1] + position.astype(np.uint64))
        keys = mixed(words + owner * _FACTORS[2] + np.uint64(seed * int(_FACTORS[3]) % 2**64))
        own = _with_drops(keys, which, len(first), seen, dropout)
        again, more = _merge_units(tables, symbols[places(starts[own], sizes[own])], sizes[own], keys[own], dropout)
        which[own] = len(counts) + np.arange(len(own))
        merged, counts = np.concatenate([merged, again]), np.concatenate([counts, more])
    offsets = np.cumsum(counts) - counts
    tokens = merged[places(offsets[which], counts[which])]
    per_row = np.bincount(row, counts[which], minlength=len(borders) - 1).astype(np.int64)
    return _spelled(tables, tokens, per_row)


def _with_drops(keys: np.ndarray, which: np.ndarray, words: int, seen: list[tuple[np.ndarray, np.ndarray]], dropout: float) -> np.ndarray:
    """Occurrences that drop any of the merges that come up in their distinct word, of number ``which``."""
    unit, marks = (np.concatenate(x) for x in zip(*seen))
    marks = marks[np.argsort(unit, kind="stable")]
    sizes = np.bincount(unit, minlength=words)
    starts = np.cumsum(sizes) - sizes
    occurrence = np.repeat(np.arange(len(which)), sizes[which])
    dropped = mixed(keys[occurrence] + marks[places(starts[which], sizes[which])]) < _limit(dropout)
    return np.flatnonzero(np.bincount(occurrence[dropped], minlength=len(which)))


def _spelled(tables: PieceTables, tokens: np.ndarray, per_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the tokens of their UTF-8 bytes."""
    raw = np.flatnonzero(tokens >= _RAW)
    if not len(raw):
        return tokens.astype(np.int32), per_row
    spelled = [chr(c).encode() for c in (tokens[raw] - _RAW).tolist()]
    sizes = np.ones(len(tokens), np.int64)
    sizes[raw] = [len(s) for s in spelled]
    out = np.repeat(tokens, sizes)
    out[places((np.cumsum(sizes) - sizes)[raw], sizes[raw])] = tables.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(per_row)])]
    return out.astype(np.int32), np.diff(ends)


def decode_tokens(tables: PieceTables, tokens: np.ndarray, per_row: np.ndarray) -> pa.Array:
    """Texts of rows of tokens, without the blank that encoding put before each."""
    sizes = tables.text_size[tokens]
    data = tables.text[places(tables.text_start[tokens], sizes)]
    borders = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(per_row)])]
    full = np.diff(borders) > 0
    keep = np.ones(len(data), bool)
    keep[borders[:-1][full]] = False
    offsets = borders - np.concatenate([[0], np.cumsum(full)])
    return pa.Array.from_buffers(pa.large_string(), len(per_row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])])


def changed_rows(ids: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Whether each row differs from the one before it in id or text."""
    changed = np.ones(len(ids), bool)
    changed[1:] = (ids[1:] != ids[:-1]) | pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
    return changed


def with_tokens(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Add ``tokens`` and ``lossless`` to every row: token ids, and whether they decode to the exact text.

    ``model`` is the content of a merge-type SentencePiece model file with byte fallback.  ``dropout``
    is the chance to skip each merge, 0 for the model's own segmentation.  Null and empty texts have no
    tokens and decode to an empty text.  Other columns stay; rows of equal id and text get equal tokens, and
    neighbours that are equal in both are encoded once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        tables = _tables(shared.value)
        ids = batch.column(id_col).cast(pa.int64()).fill_null(0).to_numpy()
        texts = batch.column(text_col).fill_null("").cast(pa.large_string())
        new = changed_rows(ids, texts)  # a row that repeats the one before has its tokens
        ids, texts = ids[new], texts.filter(pa.array(new))
        found, sizes, same = [], [], []
        for text in text_slices(texts, SLICE_BYTES):
            tokens, per_row = encode_slice(tables, text, ids[text.first:text.last], dropout, seed)
            same.append(pc.equal(decode_tokens(tables, tokens, per_row), texts[text.first:text.last]))
            found.append(tokens)
            sizes.append(per_row)
        borders = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        columns = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(np.concatenate(found))), pa.concat_arrays(same)
        return list(columns) if new.all() else [c.take(pa.array(np.cumsum(new) - 1)) for c in columns]

    return with_columns(docs, "tokens array<int>, lossless boolean", encode)


_loaded: dict[int, PieceTables] = {}


def _tables(model: bytes) -> PieceTables:
    """Tables of a model, built once in each Python worker."""
    if hash(model) not in _loaded:
        _loaded.clear()
        _loaded[hash(model)] = PieceTables(model)
    return _loaded[hash(model)]
