"""Successive downloads of the enrollment feeds: which one counted when, and what changed between two.

The download log has a handful of rows per feed file, and what is derived from it one row per file; only
such frames are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.feeds import parse_feed_lines

GOOD = "http_status = 200"
SECTION = ["term_id", "url", "crn", "sec"]


def fetched_by(until: str | None) -> Column:
    """Whether a fetch was made by the time ``until`` (ISO text with its zone); always true without one."""
    return F.col("fetched_at") <= F.lit(until).cast("timestamp") if until else F.lit(True)


def lines_as_of(fetches: DataFrame, lines: DataFrame, earlier: DataFrame, until: str | None) -> DataFrame:
    """The lines each feed file had at a given time: those of its latest good download by then.

    ``lines`` hold the last good download of every file and ``earlier`` the one before; a file whose latest
    good download by then is older still, or that had none, has no lines.
    """
    newest_first = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    good = fetches.filter(GOOD).withColumn("age", F.row_number().over(newest_first))
    chosen = good.filter(fetched_by(until)).groupBy("url").agg(F.min("age").alias("age"))
    of_age = lambda age: F.broadcast(chosen.filter(F.col("age") == age).select("url"))
    return lines.join(of_age(1), "url", "left_semi").unionByName(earlier.join(of_age(2), "url", "left_semi"))


def latest_downloads(fetches: DataFrame, until: str | None = None) -> DataFrame:
    """Per feed file: status of its latest download, time of its latest good one and failures since then."""
    known = fetches.filter(fetched_by(until))
    last = known.groupBy("url").agg(F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
                                    F.max(F.when(F.expr(GOOD), F.col("fetched_at"))).alias("last_good_at"))
    later = F.col("last_good_at").isNull() | (F.col("fetched_at") > F.col("last_good_at"))
    return (known.join(F.broadcast(last), "url").groupBy("url", "last_status", "last_good_at")
            .agg(F.count(F.when(later, 1)).alias("failures")))


def feed_freshness(active: DataFrame, fetches: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Whether each active term's feed is ``current``, ``stale``, ``empty`` or ``missing``.

    It is missing without any good download, stale if the latest download failed, and empty if the last good
    one held no data lines.  Malformed lines count as data lines.
    """
    none = F.lit(0).cast("long")
    counts = parsed_lines.groupBy("term_id", F.col("url").alias("feed_url")).agg(F.count("*").alias("lines"))
    state = (F.when(F.col("last_good_at").isNull(), "missing").when(F.col("last_status") != 200, "stale")
             .when(F.col("lines") == 0, "empty").otherwise("current"))
    return (active.join(F.broadcast(latest_downloads(fetches).withColumnRenamed("url", "feed_url")), "feed_url", "left")
            .join(counts, ["term_id", "feed_url"], "left")
            .withColumns({"failures": F.coalesce("failures", none), "lines": F.coalesce("lines", none)})
            .select("term_id", "label", "feed_url", "last_status", "last_good_at", "failures", "lines", state.alias("state")))


def _full(version: str) -> Column:
    return F.coalesce(F.col(f"{version}.current_enrollment") >= F.col(f"{version}.max_enrollment"), F.lit(False))


def seat_changes(active: DataFrame, earlier: DataFrame, lines: DataFrame) -> DataFrame:
    """Sections that appeared, vanished or changed their counts between two downloads of a term's feed.

    Only files with lines in ``earlier`` are compared.  A section's counts are those of its last line in a file;
    lines without a crn or section code and malformed lines are left out.  ``change`` is added, removed,
    opened (it was full), filled (it is full now) or counts.
    """
    compared = active.join(F.broadcast(earlier.select(F.col("url").alias("feed_url")).distinct()), "feed_url", "left_semi")
    loaded = [parse_feed_lines(version, compared).filter(F.col("reason").isNull() & F.col("crn").isNotNull() & F.col("sec").isNotNull())
              .select(*SECTION, "line_no", F.struct("max_enrollment", "current_enrollment").alias("counts"), F.lit(name).alias("version"))
              for name, version in (("before", earlier), ("after", lines))]
    of = lambda name: F.max_by(F.when(F.col("version") == name, F.col("counts")), F.when(F.col("version") == name, F.col("line_no"))).alias(name)
    sections = loaded[0].unionByName(loaded[1]).groupBy(*SECTION).agg(of("before"), of("after"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(_full("before") & ~_full("after"), "opened").when(~_full("before") & _full("after"), "filled").otherwise("counts"))
    return sections.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *SECTION, F.col("before.max_enrollment").alias("max_before"), F.col("before.current_enrollment").alias("current_before"),
        F.col("after.max_enrollment").alias("max_after"), F.col("after.current_enrollment").alias("current_after"), change.alias("change"))
