"""Course descriptions from the catalog's listing pages.

A listing page holds a ``table.datadisplaytable`` whose cells alternate
between title cells (class ``nttitle``, text "SUBJ 1234 - Title") and
description cells (class ``ntdefault``).  Every description cell belongs to
the latest title cell before it on the page; a title that does not fit the
catalog pattern makes the descriptions behind it invalid until the next title.

All steps after the HTML parse are windows partitioned by page: a page's
cells are shuffled together once and every later window reuses that
partitioning.  A page is bounded by what one fetch returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.text import clean_description, parse_title
from coursemill.session import parallelism
from coursemill.sources.pages import elements, good_pages, with_query_params

LISTING_TABLE_CLASS = "datadisplaytable"
TITLE_CLASS = "nttitle"
BODY_CLASS = "ntdefault"

def _by_page():
    return Window.partitionBy("page_id")


def _so_far():
    """Cells of the page up to and including the current one."""
    return Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)


def good_listing_pages_html(course_fetches: DataFrame) -> DataFrame:
    """Usable fetch of every listing URL, with HTML, spread for parsing."""
    return with_query_params(good_pages(course_fetches, ("page_id", "fetched_at", "html"), spread=True))


def listing_cells(listing_pages: DataFrame) -> DataFrame:
    """Every visit of a ``td`` under a listing table, in visiting order.

    Tables with class ``datadisplaytable`` are taken in document order and
    their descendant cells in document order, so a cell nested in two such
    tables is visited twice.  kind is ``title`` for class ``nttitle``, else
    ``body`` for class ``ntdefault``, else NULL.  Columns: term_id, page_id,
    pos (1-based visit number), kind, text, first_text.
    """
    els = elements(listing_pages, tags=("table", "td"), keep=("page_id", "term_in"), text_tags=("td",))
    is_listing_table = (F.col("tag") == "table") & F.array_contains("classes", LISTING_TABLE_CLASS)
    tables = F.collect_list(F.when(is_listing_table, F.col("pos"))).over(_by_page())
    visits = (els.withColumn("listing_tables", tables)
              .filter(F.col("tag") == "td")
              .select("page_id", "term_in", "pos", "classes", "text", "first_text",
                      F.explode(F.filter("listing_tables",
                                         lambda t: F.array_contains("ancestors", t))).alias("table_pos")))
    order = Window.partitionBy("page_id").orderBy("table_pos", "pos")
    kind = (F.when(F.array_contains("classes", TITLE_CLASS), F.lit("title"))
            .when(F.array_contains("classes", BODY_CLASS), F.lit("body")))
    return visits.select(F.col("term_in").alias("term_id"), "page_id",
                         F.row_number().over(order).cast("int").alias("pos"),
                         kind.alias("kind"), "text", "first_text")


def title_parses(cells: DataFrame) -> DataFrame:
    """Each distinct title-cell text split into subject, number and title."""
    return (cells.filter(F.col("kind") == "title").select("text").distinct()
            .select("text", parse_title("text").alias("p"))
            .select("text", "p.subject", "p.number", "p.title"))


def _with_state(cells: DataFrame) -> DataFrame:
    """Attach the title state in force at each cell.

    The state starts as the valid empty course ('', '', ''); each title cell
    replaces it with its parse, or with an invalid state when the title does
    not fit.  Carried as one struct so an invalid title hides earlier ones.
    """
    parsed = parse_title("text")
    own = F.when(F.col("kind") == "title",
                 F.struct(parsed.getField("subject").isNotNull().alias("valid"),
                          parsed.getField("subject").alias("subject"),
                          parsed.getField("number").alias("number"),
                          parsed.getField("title").alias("title")))
    start = F.struct(F.lit(True).alias("valid"), F.lit("").alias("subject"),
                     F.lit("").alias("number"), F.lit("").alias("title"))
    return cells.withColumn("state", F.coalesce(F.last(own, ignorenulls=True).over(_so_far()), start))


def carry_title(cells: DataFrame) -> DataFrame:
    """The course in force at every description cell of a page."""
    return (_with_state(cells).filter(F.col("kind") == "body")
            .select("page_id", "pos", F.col("state.valid").alias("valid"),
                    F.col("state.subject").alias("subject"), F.col("state.number").alias("number"),
                    F.col("state.title").alias("title")))


def scraped_courses(cells: DataFrame) -> DataFrame:
    """One course row per description cell whose title state is valid.

    The description is the cell's first child text, trimmed, with each LF
    turned into a space.
    """
    return (_with_state(cells).filter((F.col("kind") == "body") & F.col("state.valid"))
            .select("term_id", "page_id", "pos", F.col("state.subject").alias("subject"),
                    F.col("state.number").alias("number"), F.col("state.title").alias("title"),
                    clean_description("first_text").alias("description")))


def rejected_titles(cells: DataFrame) -> DataFrame:
    """Title cells that fail the pattern, with the description cells lost behind each."""
    group = F.sum(F.when(F.col("kind") == "title", 1).otherwise(0)).over(_so_far())
    grouped = cells.withColumn("grp", group)
    bodies = F.sum(F.when(F.col("kind") == "body", 1).otherwise(0)).over(
        Window.partitionBy("page_id", "grp"))
    return (grouped.withColumn("dropped_bodies", bodies.cast("long"))
            .filter((F.col("kind") == "title") & parse_title("text").getField("subject").isNull())
            .select("term_id", "page_id", "pos", "text", "dropped_bodies"))


def requested_listing_pages_html(course_fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Good listing pages (with HTML) that serve a request, chosen before parsing.

    Fetches are matched to the listing requests on their url's term and
    subject first, then
    the usable fetch per url is picked and spread for the parse, so pages no
    request needs are never shuffled or parsed.
    """
    keys = (requests.filter(F.col("kind") == "listing")
            .select(F.col("term_id").alias("term_in"), F.col("subject_id").alias("one_subj")).distinct())
    wanted = with_query_params(course_fetches).join(keys, ["term_in", "one_subj"], "left_semi")
    return with_query_params(good_pages(wanted, ("page_id", "fetched_at", "html"), spread=True))


def served_pages_html(course_fetches: DataFrame, served: DataFrame) -> DataFrame:
    """The pages of ``served`` with HTML, each once, spread for parsing."""
    pages = course_fetches.join(served.select("page_id").distinct(), "page_id", "left_semi")
    return with_query_params(pages.repartition(parallelism(pages.sparkSession), "page_id").dropDuplicates(["page_id"]))


def course_descriptions(scraped: DataFrame, served: DataFrame) -> DataFrame:
    """Description table: scraped rows of requested pages, title dropped, repeats kept."""
    page_ids = served.select("page_id").distinct()
    return (scraped.join(page_ids, "page_id", "left_semi")
            .select("term_id", "subject", "number", "description"))


def description_fanout(descriptions: DataFrame) -> DataFrame:
    """Course keys with more than one description row."""
    return (descriptions.groupBy("term_id", "subject", "number")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("description").alias("distinct_descriptions"))
            .filter(F.col("rows") > 1))


def subject_coverage(subjects_df: DataFrame, served: DataFrame, scraped: DataFrame,
                     rejected: DataFrame) -> DataFrame:
    """Per listed subject: pages crawled, descriptions and courses found, titles rejected."""
    pages = served.select("term_id", "subject_id", "page_id").distinct()
    found = (pages.join(scraped.select("page_id", "subject", "number"), "page_id")
             .groupBy("term_id", "subject_id")
             .agg(F.count(F.lit(1)).alias("descriptions"),
                  F.count_distinct(F.struct("subject", "number")).alias("courses")))
    lost = (pages.join(rejected.groupBy("page_id").agg(F.count(F.lit(1)).alias("n")), "page_id")
            .groupBy("term_id", "subject_id").agg(F.sum("n").alias("rejected")))
    counted = pages.groupBy("term_id", "subject_id").agg(F.count(F.lit(1)).alias("pages"))
    zero = F.lit(0).cast("long")
    return (subjects_df.select("term_id", "pos", F.col("id").alias("subject_id"), "label")
            .join(counted, ["term_id", "subject_id"], "left")
            .join(found, ["term_id", "subject_id"], "left")
            .join(lost, ["term_id", "subject_id"], "left")
            .select("term_id", "pos", "subject_id", "label",
                    F.coalesce(F.col("pages"), zero).cast("long").alias("pages"),
                    F.coalesce(F.col("descriptions"), zero).cast("long").alias("descriptions"),
                    F.coalesce(F.col("courses"), zero).cast("long").alias("courses"),
                    F.coalesce(F.col("rejected"), zero).cast("long").alias("rejected")))
