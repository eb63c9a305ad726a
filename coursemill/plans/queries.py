"""Entry points of every query: ``fn(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the crawled tables as Parquet.  Queries
that write files or tables put them under ``output_dir(spark, base_dir, name)``, where
a later call replaces them, and return rows that stay readable after that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators import discovery, feed_versions
from coursemill.plans import jobs
from coursemill.plans.build import CatalogBuild
from coursemill.session import input_tag, output_root
from coursemill.sources import tables

Query = Callable[[SparkSession, str], DataFrame]
EARLIER_RUN = "2027-01-04 00:00:00+00:00"  # the run that comparisons start from


def output_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder of one writing query for one set of inputs."""
    return f"{output_root(spark)}/{input_tag(base_dir)}/{name}"


def _step(name: str, doc: str) -> Query:
    """The query that returns one step of the catalog build."""
    def query(spark: SparkSession, base_dir: str) -> DataFrame:
        return getattr(CatalogBuild.from_tables(spark, base_dir), name)
    query.__name__, query.__doc__ = name, doc
    return query


def _job(job: Callable[[CatalogBuild, str], DataFrame]) -> Query:
    """The query that runs a writing job on all inputs."""
    def query(spark: SparkSession, base_dir: str) -> DataFrame:
        return job(CatalogBuild.from_tables(spark, base_dir), output_dir(spark, base_dir, job.__name__))
    query.__name__, query.__doc__ = job.__name__, job.__doc__
    return query


# ------------------------------------------------------------ discovery ----
landing_feeds = _step("landing_feeds", "Term label and feed link of every enrollment landing page.")
term_label = _step("heading_labels", "Term label derived from every distinct portal heading text.")
feed_per_label = _step("feed_per_label", "One feed per term label, the latest landing page winning.")
terms = _step("terms", "Listed registration terms in page order.")
latest_term = _step("latest_term", "The first listed term.")
active_terms = _step("active_terms", "Terms with a current feed of the same label.")
unmatched_feeds = _step("unmatched_feeds", "Feeds whose label matches no listed term.")
subjects = _step("subjects", "Subject list of every active term.")
page_requests = _step("page_requests", "Subject-list and listing pages a run needs.")
requested_pages = _step("requested_pages", "Listing requests paired with the good pages serving them.")
missing_pages = _step("missing_pages", "Listing requests without a good page.")
term_coverage = _step("term_coverage", "Per listed term: feed, subjects, missing listings, rows and documents.")


def latest_page_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usable fetch of every crawled URL of both page tables."""
    return discovery.latest_page_fetches(tables.portal_pages(spark, base_dir), tables.course_pages(spark, base_dir))


def listing_fetch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetch of each listing url and whether it is the one used."""
    return discovery.listing_fetch_history(tables.course_pages(spark, base_dir))


def page_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element rows of every good page of both page tables."""
    return discovery.page_elements(tables.portal_pages(spark, base_dir), tables.course_pages(spark, base_dir))


# ------------------------------------------------------------- listings ----
listing_cells = _step("listing_cells", "Listing-table cells of every good course page, classified.")
title_parse = _step("title_parses", "Distinct title-cell texts split into subject, number and title.")
carry_title = _step("carry_title", "Course in force at every description cell.")
scraped_courses = _step("scraped_courses", "Courses and cleaned descriptions of every good course page.")
catalog_text_history = _step("catalog_text_history", "Every wording of a course entry with the spans in which it stood.")
rejected_titles = _step("rejected_titles", "Title cells failing the pattern and the descriptions lost behind them.")
subject_coverage = _step("subject_coverage", "Per listed subject: pages, descriptions, courses and rejected titles.")
description_fanout = _step("description_fanout", "Course keys with repeated or differing descriptions.")
ingest_course_descriptions = _job(jobs.ingest_course_descriptions)

# ---------------------------------------------------------------- feeds ----
repaired_lines = _step("repaired_lines", "Every feed line with stray quotes repaired.")
feed_headers = _step("feed_headers", "Header fields of every feed mapped to the canonical columns.")
malformed_enrollment_lines = _step("malformed_lines", "Feed lines that cannot be loaded, with the reason.")
enrollment_inferred = _step("enrollment_inferred", "The current feeds loaded with column types detected from the data.")
duplicate_feed_lines = _step("duplicate_feed_lines", "Redelivered rows, repeated lines and repeated headers per feed file.")
ingest_enrollment = _job(jobs.ingest_enrollment)
export_repaired_csv = _job(jobs.export_repaired_csv)


def feed_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each active term's feed is current, stale, empty or missing."""
    build = CatalogBuild.from_tables(spark, base_dir)
    return feed_versions.feed_freshness(build.active_terms, tables.feed_fetches(spark, base_dir), build.parsed_lines)


def seat_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sections that changed between the last two good downloads of each feed."""
    build = CatalogBuild.from_tables(spark, base_dir)
    return feed_versions.seat_changes(build.active_terms, tables.earlier_feed_lines(spark, base_dir), build.lines)


# ------------------------------------------------------------ normalize ----
time_default = _step("time_defaults", "Every distinct raw meeting time with the time of day it becomes.")
day_codes = _step("day_codes", "Every distinct raw days text with its day codes.")
day_explode = _step("day_explode", "Enrollment rows expanded to one row per day code.")
courses = _step("courses", "Distinct courses of the loaded feeds.")
sections = _step("sections", "Distinct sections of the loaded feeds.")
section_blocks = _step("section_blocks", "Sections paired with their one-day meeting blocks.")
blocks_by_day = _step("blocks_by_day", "Block arrays per section and day.")
section_schedules = _step("section_schedules", "One schedule object per section.")
course_enrich = _step("course_enrich", "Courses paired with their descriptions.")
catalog = _step("catalog", "One catalog document per course and description.")
sections_by_course = _step("sections_by_course", "Section objects of every catalog document, flat.")
catalog_meetings_flat = _step("catalog_meetings_flat", "The catalog flattened to one row per meeting block.")

# ------------------------------------------------- schedules and quality ----
instructor_schedule = _step("instructor_schedule", "Every instructor's weekly blocks, marking those that overlap.")
free_rooms = _step("free_rooms", "When each room is free on the days it is used.")
course_clashes = _step("course_clashes", "Courses of one subject that nobody can take in the same term.")
offering_history = _step("offering_history", "Terms, titles and section count of every course number.")
enrollment_profile = _step("enrollment_profile", "Per term: loaded rows and the quirks that change the catalog.")
null_key_courses = _step("null_key_courses", "Courses with a NULL key and the sections they lose.")
conflicting_sections = _step("conflicting_sections", "(crn, sec) pairs that became several sections.")
orphan_sections = _step("orphan_sections", "Sections without meeting blocks.")
section_capacity = _step("section_capacity", "Seats offered and taken per term and subject.")
title_variants = _step("title_variants", "Course numbers listed under several titles.")
unlisted_feed_subjects = _step("unlisted_feed_subjects", "Feed subjects missing from their term's subject list.")

# ----------------------------------------------------------------- jobs ----
export_terms_json = _job(jobs.export_terms_json)
export_subjects_json = _job(jobs.export_subjects_json)
export_catalog_json = _job(jobs.export_catalog_json)
export_catalog_partitioned = _job(jobs.export_catalog_partitioned)
publish_catalog = _job(jobs.publish_catalog)
build_catalog_tables = _job(jobs.build_catalog_tables)


def refresh_catalog_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh every listed term's partitions (those of inactive ones are removed)."""
    build = CatalogBuild.from_tables(spark, base_dir)
    listed = sorted({r.id for r in build.terms.select("id").collect() if r.id is not None})
    return jobs.refresh_catalog_terms(build, output_dir(spark, base_dir, "refresh_catalog_terms"), listed)


def catalog_diff(spark: SparkSession, base_dir: str, before: str = EARLIER_RUN, after: str | None = None) -> DataFrame:
    """Courses whose documents differ between the runs at two times (ISO text; None: now)."""
    earlier, later = CatalogBuild.two_runs(spark, base_dir, before, after)
    return earlier.changes_to(later)


def republish_catalog(spark: SparkSession, base_dir: str, before: str = EARLIER_RUN, after: str | None = None) -> DataFrame:
    """Publish the run at one time, then the run at a later one over its files; report what changed."""
    folder = output_dir(spark, base_dir, "republish_catalog")
    first, second = CatalogBuild.two_runs(spark, base_dir, before, after)
    jobs.publish_catalog(first, folder)
    fetches = tables.feed_fetches(spark, base_dir).filter(feed_versions.fetched_by(after))
    return jobs.republish_catalog(first, second, fetches, folder)
