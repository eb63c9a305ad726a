"""Results follow the inputs of their own call, and stay readable after later jobs."""

from __future__ import annotations

import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from coursemill.operators.discovery import subjects, terms
from coursemill.plans import queries


@pytest.fixture
def changing(small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(small_dir):  # file by file, as the tables may lie in a read-only folder
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(folder, name))
    return folder


def test_new_feed_lines_show_in_the_same_session(spark, changing):
    before = queries.courses(spark, changing).count()
    path = f"{changing}/enrollment_lines.parquet"
    spark.read.parquet(path).filter("line_no < 100").coalesce(1).write.parquet(path + ".new")
    part = next(n for n in os.listdir(path + ".new") if n.startswith("part-"))
    os.replace(f"{path}.new/{part}", path)
    after = queries.courses(spark, changing).count()
    assert 0 < after < before
    report = {(r.table_name, r.term_id): r.rows for r in queries.refresh_catalog_terms(spark, changing).collect()}
    assert sum(n for (name, _), n in report.items() if name == "course") == after


WRITING = ["ingest_enrollment", "ingest_course_descriptions", "export_terms_json", "export_subjects_json", "export_catalog_json",
           "export_catalog_partitioned", "export_repaired_csv", "publish_catalog", "build_catalog_tables", "refresh_catalog_terms"]


@pytest.mark.parametrize("name", WRITING)
def test_second_call_replaces_the_output_and_keeps_the_first_result(spark, small_dir, name):
    folder = queries.output_dir(spark, small_dir, name).removeprefix("file:")
    data_files = lambda: sorted(re.sub(r"-[0-9a-f]{8}-[0-9a-f-]+", "", os.path.relpath(os.path.join(d, f), folder))
                                for d, _, names in os.walk(folder) for f in names if not f.startswith((".", "_")))
    first = getattr(queries, name)(spark, small_dir)
    written = data_files()
    second = getattr(queries, name)(spark, small_dir)
    assert data_files() == written and written
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_partitions_of_inactive_terms_are_removed(spark, small_dir):
    folder = queries.output_dir(spark, small_dir, "refresh_catalog_terms").removeprefix("file:")
    counts = queries.refresh_catalog_terms(spark, small_dir).collect()
    present = {r.term_id for r in counts if r.table_name == "enrollment" and r.rows}
    assert {n for n in os.listdir(f"{folder}/tables/enrollment") if n.startswith("term_id")} == {f"term_id={t}" for t in present}
    assert len({r.term_id for r in counts}) > len(present)


def test_latest_term_page_counts_even_when_empty(spark):
    # made-up elements of two term pages, the later one without options
    rows = [(1, 1, 5, "select", "term_input_id", None, "", []), (1, 1, 6, "option", None, "202601", "Spring", [5]),
            (2, 2, 5, "select", "term_input_id", None, "", [])]
    els = spark.createDataFrame(rows, "page_id long, at long, pos int, tag string, elem_id string, value string, text string, ancestors array<int>")
    els = els.withColumn("fetched_at", F.timestamp_seconds("at"))
    assert terms(els).count() == 0 and terms(els.filter("page_id = 1")).count() == 1


def test_latest_subject_page_counts_even_when_empty(spark):
    # made-up elements of two subject pages of one term, the later one without options
    rows = [(1, 1, 5, "select", "subj_id", None, "", []), (1, 1, 6, "option", None, "CS", "Computing", [5]),
            (2, 2, 5, "select", "subj_id", None, "", [])]
    els = spark.createDataFrame(rows, "page_id long, at long, pos int, tag string, elem_id string, value string, text string, ancestors array<int>")
    els = els.withColumns({"fetched_at": F.timestamp_seconds("at"), "term_in": F.lit("202601"), "one_subj": F.lit("")})
    active = spark.createDataFrame([("202601",)], "term_id string")
    assert subjects(els, active).count() == 0 and [r.id for r in subjects(els.filter("page_id = 1"), active).collect()] == ["CS"]
