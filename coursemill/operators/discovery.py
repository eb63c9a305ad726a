"""Term, feed and page discovery from the portal's navigation pages.

The portal holds a term list (a ``select`` with id ``term_input_id``), one
subject list per term (``select`` with id ``subj_id``) and enrollment landing
pages whose heading names a term and whose link points at that term's CSV
feed.  These steps turn them into the tables that decide which terms get a
catalog and which listing pages a run needs.

The portal is a handful of pages, so the frames derived from it (terms,
feeds, active terms) are small by construction; they are the only frames the
job broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.text import (
    CSV_LINK_PHRASE,
    ENROLLMENT_HEADING_PHRASE,
    term_label,
)
from coursemill.sources.pages import elements, good_pages, with_query_params

TERM_SELECT_ID = "term_input_id"
SUBJECT_SELECT_ID = "subj_id"

# Listing URL of the registration site, filled with a term id and a subject id
# (empty subject for a term's subject list).  Values are inserted as they are.
LISTING_URL_TEMPLATE = ("https://records.example.edu/ssb/catalog/course_list?term_in={term}"
                        "&one_subj={subject}&sel_crse_strt=&sel_crse_end=&sel_levl=")


def good_portal_pages(portal_fetches: DataFrame, with_html: bool = True) -> DataFrame:
    """Usable fetch of every portal URL, with its listing parameters."""
    cols = ("page_id", "fetched_at", "html") if with_html else ("page_id", "fetched_at")
    return with_query_params(good_pages(portal_fetches, cols, spread=with_html))


def portal_elements(good_portal: DataFrame) -> DataFrame:
    """Headings, links, options and the two selectors of every good portal page.

    Parsed once and shared by feed, term and subject discovery; the portal is
    a handful of navigation pages, so this table is small.
    """
    return elements(good_portal, tags=("h2", "a", "option"), ids=(TERM_SELECT_ID, SUBJECT_SELECT_ID),
                    keep=("page_id", "url", "fetched_at", "term_in", "one_subj"))


# ---------------------------------------------------------------- feeds ----

def landing_feeds(good_portal: DataFrame, portal_els: DataFrame) -> DataFrame:
    """Term label and CSV link of every enrollment landing page.

    Landing pages are good portal pages whose url ends in ``.html``.  The
    label comes from the last ``h2`` whose text contains the enrollment
    heading phrase; the link is the raw href of the last ``a`` whose text
    contains the comma-delimited link phrase.  Each is chosen independently
    and is '' when nothing matches.
    """
    landing = good_portal.filter(F.col("url").endswith(".html")).select("page_id", "url", "fetched_at")
    is_heading = (F.col("tag") == "h2") & F.col("text").contains(ENROLLMENT_HEADING_PHRASE)
    is_link = (F.col("tag") == "a") & F.col("text").contains(CSV_LINK_PHRASE)
    picked = (portal_els.filter(F.col("url").endswith(".html") & (is_heading | is_link))
              .groupBy("page_id")
              .agg(F.max_by(F.when(is_heading, F.col("text")), F.when(is_heading, F.col("pos")))
                   .alias("heading"),
                   F.max_by(F.when(is_link, F.coalesce(F.col("href"), F.lit(""))),
                            F.when(is_link, F.col("pos"))).alias("link")))
    return (landing.join(picked, "page_id", "left")
            .select("page_id", "url", "fetched_at",
                    F.coalesce(term_label("heading"), F.lit("")).alias("label"),
                    F.coalesce(F.col("link"), F.lit("")).alias("feed_url")))


def heading_labels(portal_els: DataFrame) -> DataFrame:
    """Every distinct ``h2`` text of the portal with the term label derived from it."""
    return (portal_els.filter(F.col("tag") == "h2").select("text").distinct()
            .select("text", term_label("text").alias("label")))


def feed_per_label(feeds: DataFrame) -> DataFrame:
    """One feed per label: the most recently fetched landing page wins."""
    best = F.max_by(F.struct("feed_url", "page_id"), F.struct("fetched_at", "page_id"))
    return (feeds.groupBy("label").agg(best.alias("b"))
            .select("label", F.col("b.feed_url").alias("feed_url"), F.col("b.page_id").alias("page_id")))


# ---------------------------------------------------------------- terms ----

def _options_in_container(els: DataFrame, container_id: str, page_cols: list[str]) -> DataFrame:
    """Options inside the first element with the given id, per page."""
    per_page = Window.partitionBy("page_id")
    return (els.withColumn("container",
                           F.min(F.when(F.col("elem_id") == container_id, F.col("pos"))).over(per_page))
            .filter(F.col("container").isNotNull())
            .filter((F.col("tag") == "option") & F.array_contains("ancestors", F.col("container")))
            .select(*page_cols, F.col("pos").alias("option_pos"),
                    F.col("value").alias("id"), F.col("text").alias("label")))


def terms(portal_els: DataFrame) -> DataFrame:
    """Registration terms in page order from the latest term-list page.

    Options whose value is exactly ``None`` (the placeholder) are dropped; an
    empty value stays.  Labels are not trimmed.  Columns: pos (1-based), id,
    label.
    """
    options = _options_in_container(portal_els, TERM_SELECT_ID, ["page_id", "fetched_at"])
    # The term page is the latest good page with the term selector, also if the
    # selector is empty: one global pick over a handful of portal pages.
    latest = portal_els.filter(F.col("elem_id") == TERM_SELECT_ID).agg(F.max(F.struct("fetched_at", "page_id")).alias("k")) \
        .select(F.col("k.page_id").alias("page_id"))
    kept = (options.join(F.broadcast(latest), "page_id")
            .filter(~F.col("id").eqNullSafe("None")))
    order = Window.partitionBy("page_id").orderBy("option_pos")
    return kept.select(F.row_number().over(order).cast("int").alias("pos"), "id", "label")


def latest_term(terms_df: DataFrame) -> DataFrame:
    """The first listed term, which the site treats as the latest one.

    Fails when executed over an empty term list rather than returning no row.
    """
    first = terms_df.agg(F.min_by(F.struct("id", "label"), "pos").alias("t"),
                         F.count(F.lit(1)).alias("n"))
    failure = F.raise_error(F.lit("the term page lists no terms"))
    return first.select(
        F.when(F.col("n") > 0, F.col("t.id")).otherwise(failure.cast("string")).alias("id"),
        F.col("t.label").alias("label"))


def active_terms(terms_df: DataFrame, feeds_per_label: DataFrame) -> DataFrame:
    """Terms whose untrimmed label equals a current feed's label exactly."""
    return (terms_df.join(F.broadcast(feeds_per_label), "label")
            .select(F.col("id").alias("term_id"), "label", "feed_url"))


def unmatched_feeds(feeds_per_label: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Feeds whose label matches no listed term, with the reason."""
    return (feeds_per_label.join(F.broadcast(terms_df.select("label")), "label", "left_anti")
            .select("label", "feed_url", "page_id",
                    F.when(F.col("label") == "", "no_label").otherwise("no_term").alias("reason")))


# ------------------------------------------------------------- subjects ----

def subjects(portal_els: DataFrame, active: DataFrame) -> DataFrame:
    """Subject list of each active term, in page order, none dropped.

    A term's subject page is its good portal page with ``term_in`` equal to
    the term id, an empty ``one_subj`` and an element with id ``subj_id``;
    should several qualify, the latest fetch wins.
    """
    term_ids = active.select(F.col("term_id").alias("term_in")).distinct()
    candidates = (portal_els.filter(F.col("one_subj") == "")
                  .join(F.broadcast(term_ids), "term_in", "left_semi"))
    options = _options_in_container(candidates, SUBJECT_SELECT_ID, ["page_id", "fetched_at", "term_in"])
    # One row per active term; an empty selector on the latest page means no subjects.
    latest = (candidates.filter(F.col("elem_id") == SUBJECT_SELECT_ID).groupBy("term_in")
              .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    chosen = options.join(F.broadcast(latest), ["term_in", "page_id"])
    order = Window.partitionBy("term_in").orderBy("option_pos")
    return chosen.select(F.col("term_in").alias("term_id"),
                         F.row_number().over(order).cast("int").alias("pos"), "id", "label")


# --------------------------------------------------------- page requests ----

def listing_url(term: str | F.Column, subject: str | F.Column) -> F.Column:
    """Fill the listing URL template with column values, without escaping."""
    head, rest = LISTING_URL_TEMPLATE.split("{term}")
    middle, tail = rest.split("{subject}")
    t = F.col(term) if isinstance(term, str) else term
    s = F.col(subject) if isinstance(subject, str) else subject
    return F.concat(F.lit(head), t, F.lit(middle), s, F.lit(tail))


def page_requests(active: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Pages a run needs: each active term's subject list and one listing per subject."""
    lists = active.select("term_id", F.lit(None).cast("string").alias("subject_id"),
                          F.lit("subject_list").alias("kind"),
                          listing_url("term_id", F.lit("")).alias("url"))
    listings = subjects_df.select("term_id", F.col("id").alias("subject_id"),
                                  F.lit("listing").alias("kind"),
                                  listing_url("term_id", "id").alias("url"))
    return lists.unionByName(listings)


def good_listing_pages(course_fetches: DataFrame) -> DataFrame:
    """Usable fetch of every course-listing URL (metadata only, no HTML)."""
    return with_query_params(good_pages(course_fetches, ("page_id", "fetched_at")))


def requested_pages(requests: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Pair every listing request with each good page serving it.

    A page serves a request when its ``term_in`` and ``one_subj`` equal the
    request's term and subject, whatever its number range.
    """
    wanted = requests.filter(F.col("kind") == "listing").select("term_id", "subject_id")
    pages = listing_pages.select(F.col("term_in").alias("term_id"),
                                 F.col("one_subj").alias("subject_id"), "page_id", "url")
    return wanted.join(pages, ["term_id", "subject_id"]).select("term_id", "subject_id", "page_id", "url")


def missing_pages(requests: DataFrame, served: DataFrame, course_fetches: DataFrame) -> DataFrame:
    """Listing requests that no good page serves, with their failed fetch count."""
    wanted = (requests.filter(F.col("kind") == "listing")
              .select("term_id", "subject_id", "url").distinct())
    missing = wanted.join(served.select("term_id", "subject_id").distinct(),
                          ["term_id", "subject_id"], "left_anti")
    failures = (with_query_params(course_fetches.select("page_id", "url", "http_status"))
                .filter(F.col("http_status") != 200)
                .groupBy(F.col("term_in").alias("term_id"), F.col("one_subj").alias("subject_id"))
                .agg(F.count_distinct("page_id").alias("failed_fetches")))
    return (missing.join(failures, ["term_id", "subject_id"], "left")
            .select("term_id", "subject_id", "url",
                    F.coalesce(F.col("failed_fetches"), F.lit(0)).cast("long").alias("failed_fetches")))


# ------------------------------------------------------------ page store ----

def latest_page_fetches(portal_fetches: DataFrame, course_fetches: DataFrame) -> DataFrame:
    """The usable fetch of every URL of both page tables, tagged with its source."""
    cols = ("page_id", "fetched_at", "html")
    portal = good_pages(portal_fetches, cols).select(F.lit("portal").alias("source"), "url", *cols)
    course = good_pages(course_fetches, cols).select(F.lit("course").alias("source"), "url", *cols)
    return portal.unionByName(course)


def listing_fetch_history(course_fetches: DataFrame) -> DataFrame:
    """Every fetch of each listing url in order of time, and whether it is the one used."""
    fetches = course_fetches.select("url", "page_id", "fetched_at", "http_status").distinct()
    of_url = Window.partitionBy("url")
    made = F.struct("fetched_at", "page_id")
    best = F.max(F.when(F.col("http_status") == 200, made)).over(of_url)
    return fetches.select("url", "page_id", "fetched_at", "http_status",
                          F.row_number().over(of_url.orderBy("fetched_at", "page_id")).cast("long").alias("attempt"),
                          made.eqNullSafe(best).alias("used"))


def page_elements(portal_fetches: DataFrame, course_fetches: DataFrame) -> DataFrame:
    """Element rows (select, option, h2, a, table, td) of every good page."""
    cols = ("page_id", "fetched_at", "html")
    pages = (good_pages(portal_fetches, cols).unionByName(good_pages(course_fetches, cols)))
    els = elements(pages, keep=("page_id",), spread=True)
    return els.select("page_id", "pos", "tag", "elem_id", "classes", "href", "value", "text", "first_text")
