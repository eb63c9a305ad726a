"""Finds faulty turns of conversations and the cheapest edits that make each a regular exchange.

A regular conversation is empty or alternates between user and assistant, ends with the assistant, and may
open with one system turn.  Blank and repeated turns must go; keeping a truncated one has a price.

Turns are put in one order over the whole table, so that a conversation of any length is spread over
tasks.  Each piece of it is reduced to a transfer matrix (``turn_grammar``), and only these meet in one task.  Texts are
sorted once and then joined to the edits that keep them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.staging import staged
from coursemill.llm.turn_grammar import cheapest, flat, transfers
from coursemill.session import parallelism

PIECE_BITS = 14  # turns of a conversation that are reduced to one matrix: at most 2 to the power of this
_CELL = "array<array<struct<cost:long,edits:string>>>"


def ordered_turns(rows: DataFrame) -> DataFrame:
    """The turns in order, each with its ``place`` in the whole table and its first ``fault``.

    Order: conv_id, turn (null first), role, text.  Null roles and texts count as one space.  A turn is ``blank``
    without any character but ASCII white space, ``duplicate`` if its conversation has the same role and text earlier,
    and ``truncated`` if its last such character is none of ``.!?``; otherwise its fault is null.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    keys = ["conv_id", "turn", "role", "text", "copy"]  # the last one lets equal rows lie in several tasks
    placed = (turns.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(parallelism(rows.sparkSession), *keys)
              .sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()).drop("copy"))
    placed = staged(placed, "turns")
    said = placed.select("place", "conv_id", F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")).alias("said"))
    first = said.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")).rlike(r"[.!?]\z"), "truncated"))
    role = F.substring("role", 1, 1)
    return placed.join(first, "place", "left").select("conv_id", "turn", "place", F.when(role.isin("s", "u", "a"), role).otherwise("x").alias("initial"), fault.alias("fault"), "role", "text")


def repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``ordered_turns``: the least ``cost``, the ``audit`` (one letter per edit) and ``edits``.

    ``edits`` lists the repaired turns as structs of place (null if inserted) and role (null if kept).
    """
    symbol = F.concat("initial", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", "t").otherwise("-"))
    # Turns of one conversation that one task wrote have consecutive places.
    pieces = (turns.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece"))
              .agg(F.min("place").alias("first"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", symbol.alias("s")))), lambda t: t["s"]), "").alias("symbols")))
    reduced = pieces.select("conv_id", "first", "symbols").mapInArrow(_reduced, f"conv_id long, first long, illegal long, ends string, matrix {_CELL}")
    whole = reduced.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "illegal", "ends", "matrix"))).alias("pieces"))
    return whole.mapInArrow(_repaired, "conv_id long, illegal long, cost long, audit string, edits array<struct<place:long,role:string>>")


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, ``position`` from 0, role and text; inserted ones have no text."""
    edits = found.select("conv_id", F.posexplode("edits").alias("position", "e")).select("conv_id", "position", "e.place", F.col("e.role").alias("new_role"))
    kept = edits.filter("place IS NOT NULL").join(turns.select("place", "role", "text"), "place")
    new = edits.filter("place IS NULL").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text").unionByName(new)


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations``: its faults, the cheapest repair and a digest of the result.

    ``rows`` has conv_id (never null), turn, role and text; other columns are ignored.  ``gaps`` counts turn numbers
    that are missing between the first and the last, ``illegal`` neighbours whose role initials are not su, ua or au.
    The digest is the SHA-256 of the repaired turns as ``role:text``, joined by newlines.  A conversation without
    rows has zeros, no edits and the digest of an empty text.
    """
    turns = staged(ordered_turns(rows), "marked_turns")
    found = staged(repairs(turns), "repairs")
    none = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    faults = turns.groupBy("conv_id").agg(none.alias("gaps"), *[F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")])
    digests = (repaired_turns(turns, found).repartition("conv_id").sortWithinPartitions("conv_id", "position")
               .mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    whole = (conversations.select("conv_id").distinct().join(faults, "conv_id", "left")
             .join(found.drop("edits"), "conv_id", "left").join(digests, "conv_id", "left"))
    return whole.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = batch.column("symbols").to_pylist()
        kinds = sorted(set(symbols))
        plain = [[[cell and {"cost": cell[0], "edits": flat(cell[1])} for cell in row] for row in m] for m in transfers(kinds)]
        number = {kind: i for i, kind in enumerate(kinds)}
        distinct = pa.array(plain, pa.list_(pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string())]))))
        roles = [s[::2] for s in symbols]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("first"), pa.array([sum(map(_illegal, r, r[1:])) for r in roles], pa.int64()),
             pa.array([r[0] + r[-1] for r in roles]), distinct.take(pa.array([number[s] for s in symbols], pa.int64()))],
            ["conv_id", "first", "illegal", "ends", "matrix"])


def _illegal(first: str, second: str) -> bool:
    return first + second not in ("su", "ua", "au")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        illegal, costs, audits, edits = [], [], [], []
        for pieces in batch.column("pieces"):
            pieces = pieces.as_py()
            cost, parts, last = cheapest([[[cell and (cell["cost"], cell["edits"]) for cell in row] for row in p["matrix"]] for p in pieces])
            illegal.append(sum(p["illegal"] for p in pieces) + sum(_illegal(a["ends"][1], b["ends"][0]) for a, b in zip(pieces, pieces[1:])))
            costs.append(cost)
            audits.append("".join(parts) + last)
            edits.append(_turns_after([p["first"] for p in pieces], parts, last))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
                                          pa.array(edits, pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())])))], ["conv_id", "illegal", "cost", "audit", "edits"])


def _turns_after(firsts: list[int], parts: list[str], last: str) -> list[dict]:
    """The repaired turns that the edits of the pieces, and insertions at the end, leave."""
    out = []
    for place, part in zip([*firsts, 0], [*parts, last]):
        for edit in part:
            if edit != "D":
                out.append({"place": None if edit == "I" else place, "role": None if edit == "K" else edit})
            place += edit != "I"
    for i, turn in enumerate(out):
        if turn["role"]:  # user and assistant alternate, after a system turn if their number is odd
            turn["role"] = ("user", "assistant")[(i - len(out) % 2) % 2]
    return out


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation; its turns pass by one at a time."""
    row = lambda *found: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["conv_id", "repaired_sha256"])
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield row(*done)
    if digest:
        yield row((current, digest.hexdigest()))
