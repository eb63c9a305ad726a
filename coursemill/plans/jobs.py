"""Whole jobs: ingest, table builds and refreshes, file exports and publishing.

Each job takes a ``CatalogBuild`` (its inputs) and an output folder, writes
its outputs, and returns a small DataFrame describing what it wrote.  The
fact tables (enrollment, course descriptions) are written first and read
back before anything is derived from them: the written table is the staging
point that cuts lineage (a lost executor recomputes from it, not from the
raw crawl) and keeps the feed parse from running once per output.

Output layout under ``out_dir``::

    terms.json, subjects_<term>.json, catalog_<term>.json   published files
    csv/<term>.csv                                            repaired feeds
    tables/<name>/term_id=<term>/                             catalog tables
    quarantine/malformed_lines/term_id=<term>/                rejected lines
    reports/missing_pages/                                    missing listings
    catalog_jsonl/term_id=<term>/, catalog_parquet/term_id=<term>/
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators import feed_versions, feeds
from coursemill.plans.build import CatalogBuild
from coursemill.sinks.files import publish_json_arrays, publish_text_files
from coursemill.sinks.tables import (
    empty_term_partitions,
    partition_counts,
    read_table,
    write_term_partitions,
)

TABLES = ["enrollment", "course_desc", "course", "section", "section_block", "catalog_section", "catalog"]


def _join(out_dir: str, *parts: str) -> str:
    return "/".join([out_dir.rstrip("/"), *parts])


def _read_back(spark: SparkSession, path: str, like: DataFrame, terms: list[str]) -> DataFrame:
    """The given terms of a written table, with the columns of ``like``."""
    return (read_table(spark, path, like.schema).filter(F.col("term_id").isin(terms))
            .select(*like.columns))


def _active_ids(build: CatalogBuild) -> list[str]:
    # The active terms come from the portal's few pages: a handful of ids.
    return sorted({r.term_id for r in build.active_terms.select("term_id").distinct().collect()})


def replace_term_partitions(spark: SparkSession, df: DataFrame, path: str, terms: list[str],
                     empty_terms: list[str]) -> None:
    """Replace the partitions of ``terms`` with ``df``; empty the ``empty_terms``."""
    write_term_partitions(df.filter(F.col("term_id").isin(terms)), path)
    written = {r.term_id for r in partition_counts(spark, path).filter(F.col("term_id").isin(terms))
               .select("term_id").collect()} if terms else set()
    missing = [t for t in terms if t not in written]
    empty_term_partitions(spark, path, df, sorted(set(missing) | set(empty_terms)))


# ---------------------------------------------------------------- ingest ----

def ingest_enrollment(build: CatalogBuild, out_dir: str) -> DataFrame:
    """Load the current feeds: repaired files, quarantine and enrollment table.

    Writes ``csv/<term>.csv`` (repaired feed files), the quarantined lines
    and the enrollment table (both partitioned by term), and returns the
    rows loaded, which stay readable when a later run replaces the table.
    """
    spark = build.lines.sparkSession
    terms = _active_ids(build)
    export_repaired_csv(build, out_dir)
    replace_term_partitions(spark, build.malformed_lines, _join(out_dir, "quarantine", "malformed_lines"), terms, [])
    path = _join(out_dir, "tables", "enrollment")
    replace_term_partitions(spark, build.enrollment, path, terms, [])
    return build.enrollment


def ingest_course_descriptions(build: CatalogBuild, out_dir: str) -> DataFrame:
    """Load descriptions of every active term; report missing listings.

    Writes ``reports/missing_pages`` and the course description table
    (partitioned by term) and returns its rows, staged apart from the table.
    """
    spark = build.lines.sparkSession
    terms = _active_ids(build)
    build.missing_pages.write.mode("overwrite").parquet(_join(out_dir, "reports", "missing_pages"))
    build.use(course_descriptions=build._keep(build.course_descriptions))
    replace_term_partitions(spark, build.course_descriptions, _join(out_dir, "tables", "course_desc"), terms, [])
    return build.course_descriptions


# ----------------------------------------------------------------- files ----

def _read_files(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    if not names:
        return spark.createDataFrame([], "file_name string, content string")
    paths = [_join(out_dir, n) for n in names]
    return (spark.read.text(paths, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")))


def _term_file(prefix: str, suffix: str = ".json") -> F.Column:
    return F.concat(F.lit(prefix), F.col("term_id"), F.lit(suffix))


def _terms_arrays(build: CatalogBuild):
    """terms.json: every listed term as {id, label}, in page order."""
    spark = build.lines.sparkSession
    elements = build.terms.select(F.lit("terms.json").alias("file_name"), "pos",
                                  F.to_json(F.struct("id", "label"), {"ignoreNullFields": "false"}).alias("element"))
    files = spark.createDataFrame([("terms.json", None)], "file_name string, term_id string")
    return elements, files, ["pos"]


def _subjects_arrays(build: CatalogBuild):
    """subjects_<term>.json per active term: {id, label} in page order."""
    files = build.active_terms.select(_term_file("subjects_").alias("file_name"), "term_id").distinct()
    elements = build.subjects.select(_term_file("subjects_").alias("file_name"), "pos",
                                     F.to_json(F.struct("id", "label"), {"ignoreNullFields": "false"}).alias("element"))
    return elements, files, ["pos"]


def _catalog_arrays(build: CatalogBuild):
    """catalog_<term>.json per active term: {"course": document} per catalog row."""
    files = build.active_terms.select(_term_file("catalog_").alias("file_name"), "term_id").distinct()
    elements = build.catalog.select(_term_file("catalog_").alias("file_name"), "course_id", "description",
                                    F.concat(F.lit('{"course":'), F.col("course_json"), F.lit("}"))
                                    .alias("element"))
    return elements, files, ["course_id", "description"]


def _publish(build: CatalogBuild, out_dir: str, arrays) -> tuple[list[str], DataFrame]:
    """Publish one kind of JSON array file; describe each file (one row per file).

    The elements are staged, as they are both written and counted.
    """
    elements, files, order = arrays
    elements = build._keep(elements)
    names = publish_json_arrays(elements, files, out_dir, order)
    counts = elements.groupBy("file_name").agg(F.count(F.lit(1)).alias("elements"))
    described = (files.join(counts, "file_name", "left")
                 .select("file_name", "term_id", F.coalesce(F.col("elements"), F.lit(0)).cast("long")
                         .alias("elements")))
    return names, elements.sparkSession.createDataFrame(described.collect(), described.schema)


def _with_content(build: CatalogBuild, out_dir: str, names: list[str], described: DataFrame) -> DataFrame:
    """The published files with their text, from a copy that a later run does not replace."""
    return described.join(build._keep(_read_files(described.sparkSession, out_dir, names)), "file_name")


def export_terms_json(build: CatalogBuild, out_dir: str) -> DataFrame:
    """Write terms.json: every listed term as {id, label}, in page order."""
    names, described = _publish(build, out_dir, _terms_arrays(build))
    return _with_content(build, out_dir, names, described).select("file_name", "content")


def export_subjects_json(build: CatalogBuild, out_dir: str) -> DataFrame:
    """Write subjects_<term>.json per active term: {id, label} in page order."""
    names, described = _publish(build, out_dir, _subjects_arrays(build))
    return _with_content(build, out_dir, names, described).select("term_id", "file_name", "content")


def export_catalog_json(build: CatalogBuild, out_dir: str) -> DataFrame:
    """Write catalog_<term>.json per active term: an array of {"course": document}."""
    names, described = _publish(build, out_dir, _catalog_arrays(build))
    return _with_content(build, out_dir, names, described).select("term_id", "file_name", "content")


def export_repaired_csv(build: CatalogBuild, out_dir: str) -> DataFrame:
    """Write csv/<term>.csv per current feed: repaired lines, header first, LF ends."""
    files = build.active_terms.select("term_id", F.col("feed_url").alias("url")).distinct()
    # One row per active feed, from the portal's few pages: broadcast, so no file's lines meet in one task,
    # and other feeds are left out before repeated rows are removed.
    current = feeds.repaired_lines(build.lines.join(F.broadcast(files.select("url")), "url", "left_semi"))
    lines = current.join(F.broadcast(files), "url").select(
        "term_id", "url", _term_file("", ".csv").alias("file_name"), "line_no", "line")
    publish_text_files(lines, _join(out_dir, "csv"), "file_name", ["line_no"], "line")
    stats = lines.groupBy("term_id", "url", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    return (files.withColumn("file_name", _term_file("", ".csv"))
            .join(stats, ["term_id", "url", "file_name"], "left")
            .select("term_id", "url", "file_name",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes")))


def publish_catalog(build: CatalogBuild, out_dir: str) -> DataFrame:
    """The whole job: discover, ingest, build and publish every active term.

    Malformed lines and missing listings are written as reports, not fatal.
    Returns one row per published file with its kind, term and number of
    top-level array elements (counted from the rows written, never by
    reading a published file back whole).
    """
    enrollment = ingest_enrollment(build, out_dir)
    descriptions = ingest_course_descriptions(build, out_dir)
    build.use(enrollment=enrollment, course_descriptions=descriptions)
    return _publish_all(build, out_dir)


def _publish_all(build: CatalogBuild, out_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Publish terms.json and the other files of the given terms, or of all active ones; describe them."""
    reports = []
    for kind, (elements, files, order) in (("terms", _terms_arrays(build)), ("subjects", _subjects_arrays(build)),
                                           ("catalog", _catalog_arrays(build))):
        if terms is not None and kind != "terms":
            files = files.filter(F.col("term_id").isin(terms))
            elements = elements.join(F.broadcast(files.select("file_name")), "file_name", "left_semi")
        _, described = _publish(build, out_dir, (elements, files, order))
        reports.append(described.select("file_name", F.lit(kind).alias("kind"), "term_id", "elements"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def republish_catalog(before: CatalogBuild, after: CatalogBuild, fetches: DataFrame, out_dir: str) -> DataFrame:
    """Publish the run ``after`` over the files of the run ``before`` and report what changed.

    ``fetches`` is the feeds' download log up to the later run.  A term is replaced if it is active in that run and the
    latest download of its feed succeeded; every other term keeps the files it has, because a catalog built
    from an old or missing download would undo what readers already see.  ``terms.json`` is always replaced.
    Returns one row per term that is active in either run: its outcome and how many courses were added,
    removed and changed, counted for kept terms too.  After a stop, a rerun gives the same files and rows.
    """
    changes = after._keep(before.changes_to(after).select("term_id", "change"))
    # Terms and feeds come from the portal's few pages: a handful of rows.
    fresh = F.broadcast(feed_versions.latest_downloads(fetches).filter("last_status = 200").select(F.col("url").alias("feed_url")))
    replaced = sorted({r.term_id for r in after.active_terms.join(fresh, "feed_url", "left_semi").collect()})
    active = before.active_terms.select("term_id").union(after.active_terms.select("term_id")).distinct()
    outcome = F.when(F.col("term_id").isin(replaced), "replaced").otherwise("kept")
    counts = [F.count(F.when(F.col("change") == c, 1)).alias(c) for c in ("added", "removed", "changed")]
    report = (active.join(changes, "term_id", "left").groupBy("term_id").agg(*counts)
              .select("term_id", outcome.alias("outcome"), "added", "removed", "changed"))
    rows = report.collect()
    _publish_all(after, out_dir, replaced)
    return changes.sparkSession.createDataFrame(rows, report.schema)


# ---------------------------------------------------------------- tables ----

def _table_frames(build: CatalogBuild) -> dict[str, DataFrame]:
    return {
        "course": build.courses,
        "section": build.sections,
        "section_block": build.section_blocks,
        "catalog_section": build.section_schedules,
        "catalog": build.catalog,
    }


def _counts(spark: SparkSession, out_dir: str, names: list[str], terms: list[str]) -> DataFrame:
    frames = []
    grid = spark.createDataFrame([(n, t) for n in names for t in terms], "table_name string, term_id string")
    for name in names:
        frames.append(partition_counts(spark, _join(out_dir, "tables", name))
                      .select(F.lit(name).alias("table_name"), "term_id", "rows"))
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    return (grid.join(counts, ["table_name", "term_id"], "left")
            .select("table_name", "term_id", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def refresh_catalog_terms(build: CatalogBuild, out_dir: str, term_ids: list[str]) -> DataFrame:
    """Rebuild the given terms' partitions of every catalog table.

    Given terms that are active are rebuilt from the current inputs; given
    terms that are no longer active have their partitions emptied; other
    terms' partitions are left as they are.  Rerunning gives the same tables.
    """
    spark = build.lines.sparkSession
    wanted = sorted(set(term_ids))
    build.restrict_terms(wanted)
    active = _active_ids(build)
    gone = [t for t in wanted if t not in active]
    path = _join(out_dir, "tables", "enrollment")
    replace_term_partitions(spark, build.enrollment, path, active, gone)
    enrollment = _read_back(spark, path, build.enrollment, active)
    path = _join(out_dir, "tables", "course_desc")
    replace_term_partitions(spark, build.course_descriptions, path, active, gone)
    descriptions = _read_back(spark, path, build.course_descriptions, active)
    build.use(enrollment=enrollment, course_descriptions=descriptions)
    # The five tables below share the sections and the day groups: stage
    # both, so they are built once and outlive a lost executor.
    for step in ("sections_with_rows", "day_groups"):
        build.use(**{step: build._keep(getattr(build, step))})
    for name, df in _table_frames(build).items():
        replace_term_partitions(spark, df, _join(out_dir, "tables", name), active, gone)
    build.release()
    counts = _counts(spark, out_dir, TABLES, wanted)
    return spark.createDataFrame(counts.collect(), counts.schema)  # one row per table and term


def build_catalog_tables(build: CatalogBuild, out_dir: str) -> DataFrame:
    """Write the seven catalog tables for every active term, partitioned by term."""
    return refresh_catalog_terms(build, out_dir, _active_ids(build))


def export_catalog_partitioned(build: CatalogBuild, out_dir: str) -> DataFrame:
    """Publish the catalog as JSON Lines and Parquet folders partitioned by term."""
    spark = build.lines.sparkSession
    catalog = build.catalog
    lines = catalog.select("term_id", F.concat(F.lit('{"course":'), F.col("course_json"), F.lit("}"))
                           .alias("value"))
    write_term_partitions(lines, _join(out_dir, "catalog_jsonl"), fmt="text")
    write_term_partitions(catalog, _join(out_dir, "catalog_parquet"))
    terms = _active_ids(build)
    back = read_table(spark, _join(out_dir, "catalog_jsonl"), "course string, term_id string", fmt="json")
    return build._keep(back.filter(F.col("term_id").isin(terms))
                       .select("term_id", F.col("course").alias("course_json")))
