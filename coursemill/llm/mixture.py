"""Mixing sources to target weights by hash thresholds, without sorting rows.

Every row has a place between 0 and 2**60, a hash of its id.  A source takes all its rows as often as
its target allows, and once more those below a threshold.  The threshold comes from nested histograms:
words are summed by source and hash bucket, the bucket in which the budget runs out is found, and only
that bucket is summed again in finer steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.staging import staged

LEVELS = 5
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                   most: float = 2.0, least: float = 0.0) -> dict[str | None, float]:
    """Share ``total`` over sources by weight, each between ``least`` and ``most`` times its size.

    What a source cannot take is shared again by weight among the others, until none is above its
    limit; then sources below their lower limit are raised to it.  Sources without weight get only that.
    """
    targets = {s: 0.0 for s in sizes}
    free, left = {s for s in sizes if weights[s] > 0}, float(total)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= most * sizes[s]}
        for s in full or free:
            targets[s] = most * sizes[s] if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        free -= full
    return {s: max(t, least * sizes[s]) for s, t in targets.items()}


def mixture_plan(rows: DataFrame, weigh, portion: float, most: float = 2.0, least: float = 0.0, seed: int = 0) -> DataFrame:
    """One row per source that says which of its rows a mix takes, and how often.

    ``rows`` has ``doc_id``, ``source`` and ``size`` (words, not null).  ``weigh`` maps the list of
    sources, by code point with null last, to their weights; together they share ``portion`` times all
    words.  Only one row per source reaches the driver: sources are a list that people weigh.
    A source misses its target by at most half of the words of one row (or of rows of equal id).
    """
    spark = rows.sparkSession
    totals = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = source_targets(totals, dict(zip(order, weigh(order))), portion * sum(totals.values()), most, least)
    placed = rows.withColumn("place", _place(seed))
    full = {s: int(targets[s] // totals[s]) if totals[s] else 1 for s in order}
    # source -> lowest place of the bucket where its budget runs out, and what is left of the budget there
    cut = {s: (0, targets[s] - full[s] * totals[s]) for s in order}
    for level in range(LEVELS - 1, -1, -1):
        cut |= _refined(placed, cut, level * LEVEL_BITS)
    return spark.createDataFrame([(s, totals[s], float(targets[s]), full[s], cut[s][0], seed) for s in order],
                                 "source string, source_size long, target double, full long, cut long, seed int")


def with_repeats(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, how often a mix takes the row, by ``mixture_plan``.

    The plan has one row per source and is broadcast, so rows are neither sorted nor shuffled.  The same ids, plan and
    seed always give the same mix.  Rows of a source that the plan does not know get null.  Columns of these
    names are replaced.
    """
    added = ("source_size", "target", "repeats")
    return _planned(rows, plan).select(*[f"row.`{c}`" for c in rows.columns if c.lower() not in added], *added)


def repeated_rows(rows: DataFrame, plan: DataFrame, least: int = 0) -> DataFrame:
    """Every row as often as a mix takes it, at least ``least`` times, with the columns it had."""
    times = F.greatest(F.coalesce("repeats", F.lit(0)), F.lit(least))
    return _planned(rows, plan).filter(times > 0).withColumn("n", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Each whole row as ``row``, beside what the plan says about it."""
    packed = rows.select(F.struct("*").alias("row"), F.col("source").alias("own"), "doc_id")
    repeats = F.col("full") + (_place(F.col("seed")) < F.col("cut")).cast("long")
    return (packed.join(F.broadcast(plan), F.col("own").eqNullSafe(F.col("source")), "left")
            .select("row", "source_size", "target", repeats.alias("repeats")))


def _place(seed) -> Column:
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.shiftrightunsigned(F.xxhash64(seed.cast("int"), "doc_id"), 64 - LEVELS * LEVEL_BITS)


def _refined(placed: DataFrame, cut: dict, shift: int) -> dict:
    """Within each source's current bucket, the finer bucket in which its budget runs out."""
    spark, wide = placed.sparkSession, 1 << (shift + LEVEL_BITS)
    open_ = [(s, low, float(left)) for s, (low, left) in cut.items() if left > 0]
    if not open_:
        return {}
    bounds = spark.createDataFrame(open_, "_source string, _low long, _left double")
    inside = (placed.join(F.broadcast(bounds), F.col("source").eqNullSafe(F.col("_source")))
              .filter((F.col("place") >= F.col("_low")) & (F.col("place") < F.col("_low") + wide)))
    bucket = (F.shiftright(F.col("place") - F.col("_low"), shift)).alias("bucket")
    sums = inside.groupBy("_source", "_low", "_left", bucket).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("_source").orderBy("bucket")) - F.col("size")
    found = (sums.withColumn("before", before).filter("before < _left").groupBy("_source", "_low", "_left")
             .agg(F.max_by(F.struct("bucket", "before", "size"), "bucket").alias("last")).collect())
    out = {}
    for r in found:
        low, left = r._low + (r.last.bucket << shift), r._left - r.last.before
        if shift == 0:  # the rows of one place go together: take them if that comes closer
            low, left = low + (2 * left >= r.last.size), 0.0
        out[r._source] = (low, left)
    return out


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of each document, written once for the passes of a mix."""
    return staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
