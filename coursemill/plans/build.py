"""The catalog job as one lazily built DataFrame graph.

``CatalogBuild`` wires the operators together for one set of inputs.  Each
attribute is built on first use and then reused, so a query (or a job
writing several outputs) pulls exactly the part of the graph it needs and
shares sub-plans within one plan.  Steps that many others read are written to
a staging folder of the build when they are first asked for; the rest is lazy.

Inputs can come from a base folder of Parquet tables (``from_tables``) or
from DataFrames (streaming batches, tests).
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators import catalog_diff, discovery, feed_versions, feeds, listings, nest, normalize, quality, schedules, text_history
from coursemill.session import work_root
from coursemill.sinks.files import remove_own_folder
from coursemill.sources import tables


class CatalogBuild:
    def __init__(self, portal_fetches: DataFrame, course_fetches: DataFrame, lines: DataFrame):
        self.portal_fetches = portal_fetches
        self.course_fetches = course_fetches
        self.lines = lines
        self._kept: list[str] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a frame that several steps read into a folder of this build alone, and read it back.

        Nothing stays in Spark's cache, so a later build always sees the inputs as they are then, and a
        result that was returned earlier keeps the rows it was built from.
        """
        spark = df.sparkSession
        path = f"{work_root(spark)}/builds/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._kept.append(path)
        return spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete what this build staged; only for jobs that have written all they return."""
        for path in self._kept:
            remove_own_folder(self.lines.sparkSession, path)
        self._kept.clear()

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str) -> "CatalogBuild":
        return cls(tables.portal_pages(spark, base_dir), tables.course_pages(spark, base_dir),
                   tables.enrollment_lines(spark, base_dir))

    @classmethod
    def as_of(cls, spark: SparkSession, base_dir: str, until: str | None) -> "CatalogBuild":
        """The run as it was at a given time (ISO text): only pages and feed downloads made by then."""
        made = feed_versions.fetched_by(until)
        lines = feed_versions.lines_as_of(tables.feed_fetches(spark, base_dir), tables.enrollment_lines(spark, base_dir),
                                          tables.earlier_feed_lines(spark, base_dir), until)
        return cls(tables.portal_pages(spark, base_dir).filter(made), tables.course_pages(spark, base_dir).filter(made), lines)

    @classmethod
    def two_runs(cls, spark: SparkSession, base_dir: str, before: str | None, after: str | None) -> list["CatalogBuild"]:
        """The runs at two times; a listing page that serves both is parsed once."""
        runs = [cls.as_of(spark, base_dir, until) for until in (before, after)]
        served = runs[0].requested_pages.unionByName(runs[1].requested_pages)
        pages = listings.served_pages_html(tables.course_pages(spark, base_dir), served)
        scraped = runs[0]._keep(listings.scraped_courses(listings.listing_cells(pages)))
        for run in runs:
            run.use(course_descriptions=listings.course_descriptions(scraped, run.requested_pages))
        return runs

    def changes_to(self, later: "CatalogBuild") -> DataFrame:
        """Courses whose documents differ between this run and a later one.

        Sections are built only from enrollment rows that can make a difference, since successive
        downloads of a feed are mostly alike.
        """
        changed = self._keep(catalog_diff.changed_rows(self.enrollment, later.enrollment))
        facts = []
        for run, its_rows in ((self, "old"), (later, "new")):
            keyed = normalize.keyed_enrollment(changed.filter(its_rows).drop("old", "new"))
            sections = normalize.sections_with_rows(keyed)
            schedules = normalize.section_schedules(sections, normalize.day_groups(normalize.blocks(keyed)))
            enriched = nest.course_enrich(normalize.courses(run.enrollment), run.course_descriptions)
            facts.append(catalog_diff.catalog_facts(enriched, normalize.courses(sections), schedules))
        return catalog_diff.catalog_diff(*facts)

    def use(self, **frames: DataFrame) -> "CatalogBuild":
        """Replace named steps with given frames (e.g. tables already written).

        Everything built afterwards from those steps reads the given frames.
        """
        for name, df in frames.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise AttributeError(f"unknown build step: {name}")
            self.__dict__[name] = df
        return self

    def restrict_terms(self, term_ids: list[str]) -> "CatalogBuild":
        """Build only the given terms: every active-term driven step follows."""
        from pyspark.sql import functions as F
        return self.use(active_terms=self.active_terms.filter(F.col("term_id").isin(list(term_ids))))

    # ------------------------------------------------------ discovery ----
    @cached_property
    def good_portal(self) -> DataFrame:
        return discovery.good_portal_pages(self.portal_fetches)

    @cached_property
    def portal_elements(self) -> DataFrame:
        """Parsed once per build and kept: every discovery step reads it."""
        return self._keep(discovery.portal_elements(self.good_portal))

    @cached_property
    def landing_feeds(self) -> DataFrame:
        return discovery.landing_feeds(self.good_portal, self.portal_elements)

    @cached_property
    def heading_labels(self) -> DataFrame:
        return discovery.heading_labels(self.portal_elements)

    @cached_property
    def feed_per_label(self) -> DataFrame:
        return self._keep(discovery.feed_per_label(self.landing_feeds))

    @cached_property
    def terms(self) -> DataFrame:
        return self._keep(discovery.terms(self.portal_elements))

    @cached_property
    def latest_term(self) -> DataFrame:
        return discovery.latest_term(self.terms)

    @cached_property
    def active_terms(self) -> DataFrame:
        return self._keep(discovery.active_terms(self.terms, self.feed_per_label))

    @cached_property
    def unmatched_feeds(self) -> DataFrame:
        return discovery.unmatched_feeds(self.feed_per_label, self.terms)

    @cached_property
    def subjects(self) -> DataFrame:
        return self._keep(discovery.subjects(self.portal_elements, self.active_terms))

    @cached_property
    def page_requests(self) -> DataFrame:
        return self._keep(discovery.page_requests(self.active_terms, self.subjects))

    @cached_property
    def listing_pages_meta(self) -> DataFrame:
        return discovery.good_listing_pages(self.course_fetches)

    @cached_property
    def requested_pages(self) -> DataFrame:
        return discovery.requested_pages(self.page_requests, self.listing_pages_meta)

    @cached_property
    def missing_pages(self) -> DataFrame:
        return discovery.missing_pages(self.page_requests, self.requested_pages, self.course_fetches)

    # ------------------------------------------------------- listings ----
    @cached_property
    def listing_pages(self) -> DataFrame:
        """Every good listing page with HTML."""
        return listings.good_listing_pages_html(self.course_fetches)

    @cached_property
    def listing_cells(self) -> DataFrame:
        return listings.listing_cells(self.listing_pages)

    @cached_property
    def title_parses(self) -> DataFrame:
        return listings.title_parses(self.listing_cells)

    @cached_property
    def carry_title(self) -> DataFrame:
        return listings.carry_title(self.listing_cells)

    @cached_property
    def scraped_courses(self) -> DataFrame:
        return listings.scraped_courses(self.listing_cells)

    @cached_property
    def rejected_titles(self) -> DataFrame:
        return listings.rejected_titles(self.listing_cells)

    @cached_property
    def catalog_text_history(self) -> DataFrame:
        versions = self._keep(text_history.page_versions(self.course_fetches))
        return text_history.text_history(text_history.version_entries(self.course_fetches, versions), versions)

    @cached_property
    def requested_cells(self) -> DataFrame:
        """Cells of the listing pages a request pairs with: only those are parsed."""
        pages = listings.requested_listing_pages_html(self.course_fetches, self.page_requests)
        return listings.listing_cells(pages)

    @cached_property
    def course_descriptions(self) -> DataFrame:
        scraped = listings.scraped_courses(self.requested_cells)
        return listings.course_descriptions(scraped, self.requested_pages)

    @cached_property
    def description_fanout(self) -> DataFrame:
        return listings.description_fanout(self.course_descriptions)

    @cached_property
    def subject_coverage(self) -> DataFrame:
        scraped = listings.scraped_courses(self.requested_cells)
        rejected = listings.rejected_titles(self.requested_cells)
        return listings.subject_coverage(self.subjects, self.requested_pages, scraped, rejected)

    # ---------------------------------------------------------- feeds ----
    @cached_property
    def repaired_lines(self) -> DataFrame:
        return feeds.repaired_lines(self.lines)

    @cached_property
    def feed_headers(self) -> DataFrame:
        return feeds.feed_headers(self.lines)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        """Every data line of the current feeds, parsed once and staged.

        Loaded rows and quarantined lines, courses, sections, blocks and the
        profiles all read it; staging it keeps the parse from running once
        per consumer (their differing column needs would otherwise give each
        its own exchange).
        """
        return self._keep(feeds.parse_feed_lines(self.lines, self.active_terms))

    @cached_property
    def enrollment(self) -> DataFrame:
        return feeds.enrollment(self.parsed_lines)

    @cached_property
    def malformed_lines(self) -> DataFrame:
        return feeds.malformed_lines(self.parsed_lines)

    @cached_property
    def enrollment_inferred(self) -> DataFrame:
        """The split fields are staged, as they are read for their types and again for their values."""
        return feeds.enrollment_inferred(self._keep(feeds.text_fields(self.lines, self.active_terms)))

    @cached_property
    def duplicate_feed_lines(self) -> DataFrame:
        return feeds.duplicate_feed_lines(self.lines)

    # ------------------------------------------------------ normalize ----
    @cached_property
    def time_defaults(self) -> DataFrame:
        return normalize.time_defaults(self.enrollment)

    @cached_property
    def day_codes(self) -> DataFrame:
        return normalize.day_code_lists(self.enrollment)

    @cached_property
    def day_explode(self) -> DataFrame:
        return normalize.day_explode(self.enrollment)

    @cached_property
    def keyed_enrollment(self) -> DataFrame:
        """Loaded rows shuffled once on the section pair key."""
        return normalize.keyed_enrollment(self.enrollment)

    @cached_property
    def sections_with_rows(self) -> DataFrame:
        return normalize.sections_with_rows(self.keyed_enrollment)

    @cached_property
    def sections(self) -> DataFrame:
        return self.sections_with_rows.drop("rows", "spread")

    @cached_property
    def courses(self) -> DataFrame:
        return normalize.courses(self.sections_with_rows)

    @cached_property
    def blocks(self) -> DataFrame:
        return normalize.blocks(self.keyed_enrollment)

    @cached_property
    def section_blocks(self) -> DataFrame:
        return normalize.section_blocks(self.sections_with_rows, self.blocks)

    @cached_property
    def day_groups(self) -> DataFrame:
        return normalize.day_groups(self.blocks)

    @cached_property
    def blocks_by_day(self) -> DataFrame:
        return normalize.blocks_by_day(self.sections_with_rows, self.day_groups)

    @cached_property
    def section_schedules(self) -> DataFrame:
        return normalize.section_schedules(self.sections_with_rows, self.day_groups)

    # ----------------------------------------------------------- nest ----
    @cached_property
    def course_enrich(self) -> DataFrame:
        return nest.course_enrich(self.courses, self.course_descriptions)

    @cached_property
    def catalog(self) -> DataFrame:
        return nest.catalog(self.course_enrich, self.section_schedules)

    @cached_property
    def catalog_facts(self) -> DataFrame:
        """Descriptions and sections of every course, to compare runs with."""
        return self._keep(catalog_diff.catalog_facts(self.course_enrich, self.courses, self.section_schedules))

    @cached_property
    def sections_by_course(self) -> DataFrame:
        return nest.sections_by_course(self.course_enrich, self.section_schedules)

    @cached_property
    def catalog_meetings_flat(self) -> DataFrame:
        return nest.catalog_meetings_flat(self.course_enrich, self.section_schedules)

    # ------------------------------------------------------ schedules ----
    @cached_property
    def instructor_schedule(self) -> DataFrame:
        return schedules.instructor_schedule(self.day_explode)

    @cached_property
    def free_rooms(self) -> DataFrame:
        return schedules.free_rooms(self.day_explode)

    @cached_property
    def course_clashes(self) -> DataFrame:
        meetings = normalize.day_explode(self.enrollment, extra=["subject", "number"])
        return schedules.course_clashes(self._keep(schedules.course_weeks(meetings)))

    @cached_property
    def offering_history(self) -> DataFrame:
        return schedules.offering_history(self.enrollment)

    # -------------------------------------------------------- quality ----
    @cached_property
    def null_key_courses(self) -> DataFrame:
        return quality.null_key_courses(self.courses, self.sections)

    @cached_property
    def conflicting_sections(self) -> DataFrame:
        return quality.conflicting_sections(self.sections)

    @cached_property
    def orphan_sections(self) -> DataFrame:
        return quality.orphan_sections(self.sections_with_rows.drop("spread"), self.section_blocks)

    @cached_property
    def section_capacity(self) -> DataFrame:
        return quality.section_capacity(self.sections)

    @cached_property
    def title_variants(self) -> DataFrame:
        return quality.title_variants(self.courses)

    @cached_property
    def unlisted_feed_subjects(self) -> DataFrame:
        return quality.unlisted_feed_subjects(self.enrollment, self.subjects)

    @cached_property
    def enrollment_profile(self) -> DataFrame:
        return quality.enrollment_profile(self.enrollment, self.malformed_lines, self.active_terms)

    @cached_property
    def term_coverage(self) -> DataFrame:
        return quality.term_coverage(self.terms, self.active_terms, self.subjects, self.missing_pages,
                                     self.enrollment, nest.documents_keys(self.course_enrich))
