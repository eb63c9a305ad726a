"""What the catalog said about each course, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.listings import listing_cells, scraped_courses
from coursemill.session import parallelism
from coursemill.sources.pages import with_query_params

ENTRY = ["term_id", "subject", "number", "title", "description"]


def page_versions(fetches: DataFrame) -> DataFrame:
    """The spans in which each url kept the same HTML: ``page_id`` of the first fetch, ``valid_from`` and ``valid_to``.

    Only successful fetches count, and of several at one time the one with the largest page id.  The last
    span of a url is open (NULL).  Pages are compared by digest, so no HTML is shuffled here.
    """
    good = (fetches.filter(F.col("http_status") == 200)
            .select("url", "fetched_at", "page_id", F.coalesce(F.sha2("html", 256), F.lit("")).alias("digest"))
            .groupBy("url", "fetched_at").agg(F.max(F.struct("page_id", "digest")).alias("page")))
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    changed = ~F.col("page.digest").eqNullSafe(F.lag("page.digest").over(by_time))
    return (good.withColumn("changed", changed).filter("changed")
            .select("page.page_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to")))


def version_entries(fetches: DataFrame, versions: DataFrame) -> DataFrame:
    """The distinct course entries of every page version; unchanged pages fetched again are not parsed again."""
    pages = (fetches.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).select("page_id", "url", "html")
             .repartition(parallelism(fetches.sparkSession), "page_id")
             .join(versions.select("page_id"), "page_id", "left_semi").dropDuplicates(["page_id"]))
    return scraped_courses(listing_cells(with_query_params(pages))).select("page_id", *ENTRY).distinct()


def text_history(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per course entry and unbroken span in which at least one page held it.

    An entry is its exact texts, NULLs being equal.  ``valid_to`` is NULL while the entry still stands.  One that
    left and came back has two rows; one that moved to another page without a gap has one.
    """
    held = entries.join(versions, "page_id").select(*ENTRY, "valid_from", "valid_to").distinct()
    before = Window.partitionBy(*ENTRY).orderBy("valid_from", "valid_to").rowsBetween(Window.unboundedPreceding, -1)
    still_open = F.max(F.col("valid_to").isNull()).over(before)
    starts = F.coalesce(~still_open & (F.max("valid_to").over(before) < F.col("valid_from")), F.lit(False))
    so_far = Window.partitionBy(*ENTRY).orderBy("valid_from", "valid_to").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = held.withColumn("starts", starts).withColumn("span", F.sum(F.col("starts").cast("int")).over(so_far))
    end = F.when(~F.max(F.col("valid_to").isNull()), F.max("valid_to"))
    return spans.groupBy(*ENTRY, "span").agg(F.min("valid_from").alias("valid_from"), end.alias("valid_to")).drop("span")
