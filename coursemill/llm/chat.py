"""Chat records of any known layout, as turns in one template with a loss mask.

A record is a JSON object.  Its schema fingerprint, a hash of its nested field paths, selects a
declarative mapping to canonical turns.  The template marks turns with control strings; wherever a text
holds such a string itself, it is escaped in a way that can be undone exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates give a meaning; none survives inside a text.
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
#: Other names that datasets give the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


class TurnList(NamedTuple):
    """A list of objects, one per turn, with the names of their role and text fields."""

    turns: str
    role: str
    text: str


class Fields(NamedTuple):
    """Single fields, each with the role that speaks it; an empty optional field gives no turn."""

    spoken: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()


LAYOUTS: list[TurnList | Fields] = [
    TurnList("messages", "role", "content"),
    TurnList("conversations", "from", "value"),
    TurnList("turns", "speaker", "text"),
    Fields((("prompt", "user"), ("response", "assistant"))),
    Fields((("prompt", "user"), ("completion", "assistant"))),
    Fields((("question", "user"), ("answer", "assistant"))),
    Fields((("system", "system"), ("prompt", "user"), ("response", "assistant"))),
    Fields((("instruction", "user"), ("output", "assistant"))),
    Fields((("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=("input",)),
]


def field_paths(value: object, path: str = "") -> set[str]:
    """Nested field paths of a JSON value; ``[]`` stands for every item of a list."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)} or {path}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, path + "[]")} or {path + "[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of field paths; their order and the values do not matter."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _mappings() -> dict[str, TurnList | Fields]:
    found: dict[str, TurnList | Fields] = {}
    for layout in LAYOUTS:
        if isinstance(layout, TurnList):
            found[fingerprint({f"{layout.turns}[].{layout.role}", f"{layout.turns}[].{layout.text}"})] = layout
            found[fingerprint({f"{layout.turns}[]"})] = layout  # no turns
        else:
            found[fingerprint({f for f, _ in layout.spoken})] = layout
    return found


MAPPINGS = _mappings()


def canonical_turns(record: object) -> list[tuple[str, str]] | None:
    """Role and text of each turn; None if no mapping fits the record's schema.  A null or missing field counts as empty."""
    layout = MAPPINGS.get(fingerprint(field_paths(record)))
    if layout is None:
        return None
    if isinstance(layout, TurnList):
        turns = [(t.get(layout.role) or "", t.get(layout.text) or "") for t in record[layout.turns]]
    else:
        turns = [(role, record[f] or "") for f, role in layout.spoken if record[f] or f not in layout.optional]
    return [(ROLES.get(str(role), str(role)), str(text)) for role, text in turns]


_PLAIN = re.compile("|".join(f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, also of escaped ones."""
    return _PLAIN.sub("\\\\", text)


def unescape(text: str) -> str:
    """Undo ``escape`` exactly."""
    return _ESCAPED.sub("", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The chat in the template, and the spans (code points) of the assistant's texts in it."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
        body = escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        size += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    found = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn[:-len(END) - 1].partition("\n")
        plain = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        found.append((plain, unescape(text)))
    return found


def formatted_chats(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Replace the JSON column by ``formatted`` and ``loss_spans`` (``start`` and ``end`` in code points).

    The spans cover the assistant's texts, which a model learns to write.  Null records, text that is not
    JSON and records of an unknown schema get null in both.  Other columns stay; those named like the new ones are replaced.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_formatted(r) for r in batch.column("_record").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f for f, _ in found], pa.string()),
                 pa.array([s and [{"start": a, "end": b} for a, b in s] if s is not None else None for _, s in found], spans)],
                [*batch.schema.names[:-1], "formatted", "loss_spans"])

    kept = [f for f in records.schema.fields if f.name not in (record_col, "formatted", "loss_spans")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "formatted string, loss_spans array<struct<start:long,end:long>>"])
    return records.select(*[F.col(f"`{f.name}`") for f in kept], F.col(record_col).alias("_record")).mapInArrow(form, schema)


def _formatted(record: str | None) -> tuple[str | None, list[tuple[int, int]] | None]:
    try:
        turns = canonical_turns(json.loads(record)) if record else None
    except ValueError:
        turns = None
    return format_turns(turns) if turns is not None else (None, None)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: number and digest of turns, size and digest of what the mask covers.

    Replaces ``formatted`` and ``loss_spans`` by ``n_turns, turns_sha256, loss_chars, loss_sha256`` and
    ``formatted_chars``; all are null where the chat is null.  Columns that have these names already are replaced.
    """
    added = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_digests(*x) for x in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist())]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], [*batch.schema.names[:-2], *added])

    kept = [f for f in chats.schema.fields if f.name not in ("formatted", "loss_spans", *added)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"])
    return chats.select(*[F.col(f"`{f.name}`") for f in kept], "formatted", "loss_spans").mapInArrow(digest, schema)


def _digests(formatted: str | None, spans: list[dict] | None) -> tuple:
    if formatted is None or spans is None:
        return (None,) * 5
    turns = read_turns(formatted)
    learned = "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans)
    return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted))
