"""Physical plans: pruned scans, no Python outside the HTML parse, no cartesian products."""

from __future__ import annotations

import re

from coursemill.operators import feeds
from coursemill.plans.build import CatalogBuild


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_columns(scan: str) -> list[str]:
    return re.findall(r"(\w+)#\d+", scan.split("[", 1)[1].split("]")[0])


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan parquet" in line and f"/{table}.parquet" in line]


def test_metadata_steps_never_read_html(spark, small_dir):
    b = CatalogBuild.from_tables(spark, small_dir)
    plan = _plan(b.missing_pages)
    scans = _scans(plan, "course_pages")
    assert scans and all("html" not in _scan_columns(s) for s in scans)


def test_feed_scan_reads_only_line_columns(spark, small_dir):
    plan = _plan(CatalogBuild.from_tables(spark, small_dir).duplicate_feed_lines)
    for scan in _scans(plan, "enrollment_lines"):
        assert sorted(_scan_columns(scan)) == ["line", "line_no", "url"]


def test_good_fetch_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(CatalogBuild.from_tables(spark, small_dir).requested_pages)
    assert any("PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)" in s or
               "EqualTo(http_status,200)" in s for s in _scans(plan, "course_pages"))


def test_normalization_stays_on_the_jvm(spark, small_dir):
    b = CatalogBuild.from_tables(spark, small_dir)
    for df in (b.section_schedules, b.catalog, b.enrollment_profile):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sections_and_blocks_share_one_shuffle(spark, small_dir):
    plan = _plan(CatalogBuild.from_tables(spark, small_dir).day_groups)
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning(" in line]
    keyed = [line for line in exchanges if "crn#" in line or "section_id#" in line or "day#" in line]
    assert keyed and all(re.search(r"hashpartitioning\(term_id#\d+, crn#\d+L?, sec#\d+, spread#\d+", line)
                         for line in keyed)


def test_blocks_are_grouped_before_they_meet_the_sections(spark, small_dir):
    schedules = CatalogBuild.from_tables(spark, small_dir).section_schedules
    keys = re.findall(r"Aggregate \[(.*?)\]", schedules._jdf.queryExecution().optimizedPlan().toString())
    assert keys and not any("section_id#" in k or "course_id#" in k for k in keys)
    exchanges = [line for line in _plan(schedules).split("\n") if "Exchange hashpartitioning(" in line]
    assert exchanges and all(re.search(r"hashpartitioning\(term_id#\d+, crn#\d+L?, sec#\d+, spread#\d+", line) for line in exchanges)


def test_times_are_read_once_per_enrollment_row(spark, small_dir):
    plan = CatalogBuild.from_tables(spark, small_dir).day_explode._jdf.queryExecution().optimizedPlan().toString()
    repeated, _, once = plan.partition("Generate ")
    assert "RLIKE" in once and "RLIKE" not in repeated


def test_flat_meetings_need_no_whole_documents(spark, small_dir):
    flat = CatalogBuild.from_tables(spark, small_dir).catalog_meetings_flat
    assert "array_repeat" not in flat._jdf.queryExecution().analyzed().toString()


def test_picking_feed_headers_shuffles_no_lines(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        assert "SortMergeJoin" not in _plan(CatalogBuild.from_tables(spark, small_dir).feed_headers)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_feed_lines_are_judged_once_and_loaded_ones_keep_no_text(spark, small_dir):
    b = CatalogBuild.from_tables(spark, small_dir)
    parsed = feeds.parse_feed_lines(b.lines, b.active_terms)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("field_count") == 1
    assert parsed.filter("reason IS NULL AND line IS NOT NULL").isEmpty()
    assert parsed.filter("reason IS NOT NULL AND line IS NULL").isEmpty()
