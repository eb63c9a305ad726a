"""Normalization and nesting: a worked example and a brute-force comparison."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from coursemill.plans.build import CatalogBuild
from tests import brute_force as bf

COLS = ("term_id string, url string, line_no bigint, subject string, number string, title string, crn bigint, "
        "sec string, max_enrollment int, current_enrollment int, start_raw string, end_raw string, days string, "
        "building string, room string, instructor string")

# The worked example: made-up enrollment rows of one term (one per CSV line).
EXAMPLE = [
    ("CS", "2100", "Data Structures", 10001, "A", 40, 35, "08:30", "09:20", "M W", "HALL", "101", "Doe, A"),
    ("CS", "2100", "Data Structures", 10001, "A", 40, 35, "08:30", "09:20", "M W", "HALL", "101", "Doe, A"),
    ("CS", "2100", "Data Structures", 10001, "A", 40, 35, "13:00", "14:00", "W", "LAB", "7", "Roe, B"),
    ("CS", "2100", "Data Structures", 10002, "B", 40, 12, "TBA", "TBA", "  ", None, None, "Staff"),
    ("CS", "3990", "The Big One", 10003, "A", 10, 4, "10:00", "11:00", "F", "HALL", "102", "Doe, A"),
    ("ASCI", "1000", None, 10004, "A", 20, 20, "09:00", "10:00", "T", "BARN", "1", "Poe, C"),
    ("ABIO", "1500", "Cells", 10005, None, 15, 3, "09:00", "10:00", "R", "LAB", "8", "Poe, C"),
]
DESCRIPTIONS = [("", "", "Before any title."), ("CS", "2100", "Lists and trees."), ("CS", "3990", "Topics."),
                ("CS", "3990", "Topics."), ("ABIO", "1500", "One."), ("ABIO", "1500", "Two.")]


def _example(spark, extra=()):
    rows = [("202601", "u", i + 1, *r) for i, r in enumerate(list(EXAMPLE) + list(extra))]
    enrollment = spark.createDataFrame(rows, COLS)
    descs = spark.createDataFrame([("202601", *d) for d in DESCRIPTIONS],
                                  "term_id string, subject string, number string, description string")
    empty_fetch = spark.createDataFrame([], "page_id bigint, url string, fetched_at timestamp, http_status int, html string")
    empty_lines = spark.createDataFrame([], "url string, line_no bigint, line string")
    return CatalogBuild(empty_fetch, empty_fetch, empty_lines).use(enrollment=enrollment, course_descriptions=descs)


def test_worked_example_counts(spark):
    b = _example(spark)
    assert b.courses.count() == 4
    assert b.sections.count() == 5
    assert b.section_blocks.count() == 6
    assert b.section_schedules.count() == 5
    assert b.catalog.count() == 5


def test_worked_example_documents(spark):
    b = _example(spark)
    docs = [json.loads(r.course_json) for r in b.catalog.collect()]
    asci = [d for d in docs if d["subject"] == "ASCI"][0]
    assert asci["title"] is None and asci["description"] == ""
    assert asci["sections"] == [{"id": None, "crn": None, "sec": None, "days": []}]
    topics = [d for d in docs if d["number"] == "3990"][0]
    assert len(topics["sections"]) == 2 and topics["sections"][0] == topics["sections"][1]
    abio = sorted((d for d in docs if d["subject"] == "ABIO"), key=lambda d: d["description"])
    assert [d["description"] for d in abio] == ["One.", "Two."] and abio[0]["id"] == abio[1]["id"]
    orphan = abio[0]["sections"][0]["days"]
    assert orphan == [{"day": None, "blocks": [dict.fromkeys(
        ["crn", "sec", "building", "room", "instructor", "start_time", "end_time"])]}]
    cs = [d for d in docs if d["number"] == "2100"][0]
    days = {s["crn"]: s["days"] for s in cs["sections"]}
    assert [d["day"] for d in days[10001]] == ["M", "W"] and len(days[10001][1]["blocks"]) == 2
    assert days[10002] == [{"day": "X", "blocks": [{"crn": 10002, "sec": "B", "building": None, "room": None,
                                                      "instructor": "Staff", "start_time": "00:00:00",
                                                      "end_time": "00:00:00"}]}]
    assert list(json.loads(b.catalog.first().course_json)) == ["id", "subject", "number", "title",
                                                               "description", "sections"]


def test_conflicting_counts_give_each_section_all_blocks(spark):
    extra = [("CS", "2100", "Data Structures", 10002, "B", 40, 13, "TBA", "TBA", "  ", None, None, "Staff")]
    b = _example(spark, extra)
    assert b.sections.count() == 6
    assert b.section_blocks.count() == 7
    conflicts = b.conflicting_sections.collect()
    assert [(r.crn, r.sections, [tuple(c) for c in r.counts], r.course_keys) for r in conflicts] == [
        (10002, 2, [(40, 12), (40, 13)], 1)]


def test_reports_on_example(spark):
    b = _example(spark)
    assert [(r.subject, r.lost_sections) for r in b.null_key_courses.collect()] == [("ASCI", 1)]
    assert [(r.crn, r.lost_rows) for r in b.orphan_sections.collect()] == [(10005, 1)]
    fan = {(r.subject, r.number): (r.rows, r.distinct_descriptions) for r in b.description_fanout.collect()}
    assert fan == {("CS", "3990"): (2, 1), ("ABIO", "1500"): (2, 2)}
    flat = b.sections_by_course.filter(F.col("course_id").isNotNull()).collect()
    copies = {(r.description, r.crn): r.copies for r in flat}
    assert copies[("Topics.", 10003)] == 2 and copies[("", None)] == 1


def test_ids_are_stable_and_linked(spark):
    b = _example(spark)
    courses = {(r.subject, r.number, r.title): r.id for r in b.courses.collect()}
    for s in b.sections.collect():
        key = (s.subject, s.number, s.title)
        assert s.course_id == (courses[key] if None not in key else None)
    again = {(r.subject, r.number, r.title): r.id for r in _example(spark).courses.collect()}
    assert again == courses


def test_catalog_matches_brute_force_on_odd_tables(spark, odd_dir):
    b = CatalogBuild.from_tables(spark, odd_dir)
    rows = [r.asDict() for r in b.enrollment.collect()]
    descs = [r.asDict() for r in b.course_descriptions.collect()]
    expected = bf.catalog_documents(rows, descs)
    got = bf.spark_documents(b.catalog.collect())
    assert got == expected
    flat = b.catalog_meetings_flat.count()
    blocks = sum(len(day["blocks"]) for r in b.catalog.collect() for s in json.loads(r.course_json)["sections"]
                 for day in s["days"])
    assert flat == blocks


def test_block_arrays_sort_nulls_first(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, "x", "a"), (1, None, "a")], "g int, f1 string, f2 string")
    got = df.groupBy("g").agg(F.sort_array(F.collect_list(F.struct("f1", "f2"))).alias("a")).first().a
    assert [tuple(x) for x in got] == [(None, "a"), (None, "b"), ("x", "a")]


def test_profile_and_variants_on_odd_tables(spark, odd_dir):
    b = CatalogBuild.from_tables(spark, odd_dir)
    rows = [r.asDict() for r in b.enrollment.collect()]
    prof = {r.term_id: r for r in b.enrollment_profile.collect()}
    for term, p in prof.items():
        mine = [r for r in rows if r["term_id"] == term]
        assert p.rows == len(mine)
        assert p.courses == len({(r["subject"], r["number"], r["title"]) for r in mine})
        assert p.crns == len({r["crn"] for r in mine if r["crn"] is not None})
        assert p.blank_day_rows == sum(1 for r in mine if not (r["days"] or "").replace(" ", ""))
        assert p.midnight_start_rows == sum(1 for r in mine if bf.clock(r["start_raw"]) == "00:00:00")
    for v in b.title_variants.collect():
        assert v.courses == len(v.titles) > 1


def test_section_capacity_matches_python(spark, odd_dir):
    b = CatalogBuild.from_tables(spark, odd_dir)
    rows = [r.asDict() for r in b.enrollment.collect()]
    sections = {(r["term_id"], r["subject"], r["number"], r["title"], r["crn"], r["sec"],
                 r["max_enrollment"], r["current_enrollment"]) for r in rows}
    expected = {}
    for term, subj, _, _, _, _, mx, cur in sections:
        e = expected.setdefault((term, subj), [0, 0, 0, 0, False, False])
        e[0] += 1
        if mx is not None:
            e[1] += mx
            e[4] = True
        if cur is not None:
            e[2] += cur
            e[5] = True
        if mx is not None and cur is not None and cur >= mx:
            e[3] += 1
    got = {(r.term_id, r.subject): (r.sections, r.seats, r.enrolled, r.full_sections)
           for r in b.section_capacity.collect()}
    assert got == {k: (v[0], v[1] if v[4] else None, v[2] if v[5] else None, v[3]) for k, v in expected.items()}
