"""Successive feed downloads and runs: freshness, seat changes, catalog differences and republishing."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coursemill.operators.catalog_diff import catalog_diff, changed_rows
from coursemill.operators.feed_versions import feed_freshness, lines_as_of, seat_changes
from coursemill.plans import jobs, queries
from coursemill.plans.build import CatalogBuild
from coursemill.sinks import files
from coursemill.sources import tables
from tests import brute_force as bf
from tests.test_catalog import COLS

LINE = "url string, line_no long, line string"
HEADER = "Comp Numb,Sec,Max Enrollment,Current Enrollment"


def _fetches(spark, rows):
    """Downloads given as (fetch_id, url, seconds, status)."""
    return (spark.createDataFrame(rows, "fetch_id long, url string, at long, http_status int")
            .select("fetch_id", "url", F.timestamp_seconds("at").alias("fetched_at"), "http_status"))


def test_feed_states(spark):
    active = spark.createDataFrame([(t, f"Term {t}", u) for t, u in zip("12345", "abcde")], "term_id string, label string, feed_url string")
    fetches = _fetches(spark, [(1, "a", 1, 500), (2, "a", 5, 200), (3, "b", 1, 200), (5, "b", 7, 503), (4, "b", 7, 404), (6, "c", 2, 200), (7, "d", 3, 404), (8, "d", 4, 500)])
    lines = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b")], "term_id string, url string")
    got = {r.term_id: (r.last_status, r.last_good_at and r.last_good_at.second, r.failures, r.lines, r.state)
           for r in feed_freshness(active, fetches, lines).collect()}
    assert got == {"1": (200, 5, 0, 2, "current"), "2": (503, 1, 2, 1, "stale"), "3": (200, 2, 0, 0, "empty"),
                   "4": (500, None, 2, 0, "missing"), "5": (None, None, 0, 0, "missing")}


def test_every_kind_of_seat_change(spark):
    before = ["1,A,10,10", "2,A,10,9", "3,A,10,5", "4,A,10,5", "5,A,10,5", ",A,1,1", "7,A,,3", "8,A,5,5", "8,A,5,4"]
    after = ["1,A,10,9", "2,A,10,11", "3,A,12,5", "4,A,10,5", "6,A,10,5", ",A,2,1", "7,A,,3", "8,A,5,4", "8,A,5,5", "9,A,x,1"]
    lines = lambda url, rows: [(url, n, line) for n, line in enumerate([HEADER, *rows])]
    active = spark.createDataFrame([("t", "T", "a"), ("s", "S", "b")], "term_id string, label string, feed_url string")
    found = seat_changes(active, spark.createDataFrame(lines("a", before), LINE), spark.createDataFrame(lines("a", after) + lines("b", after), LINE))
    got = {(r.term_id, r.crn): (r.max_before, r.current_before, r.max_after, r.current_after, r.change) for r in found.collect()}
    assert got == {("t", 1): (10, 10, 10, 9, "opened"), ("t", 2): (10, 9, 10, 11, "filled"), ("t", 3): (10, 5, 12, 5, "counts"),
                   ("t", 5): (10, 5, None, None, "removed"), ("t", 6): (None, None, 10, 5, "added"), ("t", 8): (5, 4, 5, 5, "filled")}


def test_lines_of_each_time(spark):
    fetches = _fetches(spark, [(1, "a", 10, 200), (2, "a", 20, 200), (3, "a", 30, 200), (4, "a", 40, 500), (5, "b", 20, 200), (6, "c", 9, 404)])
    lines = spark.createDataFrame([("a", 1, "new"), ("b", 1, "b"), ("c", 1, "c")], LINE)
    earlier = spark.createDataFrame([("a", 1, "old"), ("b", 1, "never")], LINE)
    at = lambda until: sorted(r.line for r in lines_as_of(fetches, lines, earlier, until).collect())
    assert at(None) == ["b", "new"]
    assert [at(f"1970-01-01 00:00:{s}+00:00") for s in (15, 20, 29, 35)] == [[], ["b", "old"], ["b", "old"], ["b", "new"]]


def _run(spark, rows, descriptions):
    pages = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp, http_status int, html string")
    enrollment = spark.createDataFrame([("202601", "u", n, *r) for n, r in enumerate(rows)], COLS)
    described = spark.createDataFrame([("202601", *d) for d in descriptions], "term_id string, subject string, number string, description string")
    return CatalogBuild(pages, pages, spark.createDataFrame([], LINE)).use(enrollment=enrollment, course_descriptions=described).catalog_facts


def test_order_repeats_and_counts_are_no_difference(spark):
    row = lambda number, crn, seats=5, room="1", title="Logic": ("CS", number, title, crn, "A", 9, seats, "08:00", "09:00", "M W", "HALL", room, "Doe, A")
    before = [row("1", 1), row("1", 2), row("2", 3), row("3", 4), row("4", 5), row("5", 6, title=None)]
    after = [row("1", 2), row("1", 1), row("1", 1, seats=6), row("2", 3, room="2"), row("3", 4), row("6", 7), row("5", 6, title=None)]
    texts = [("CS", "1", "One."), ("CS", "3", "Three."), ("CS", "5", "Five.")]
    found = catalog_diff(_run(spark, before, texts), _run(spark, after, [("CS", "1", "One."), ("CS", "1", "One."), ("CS", "3", "Drei."), ("CS", "3", "Three."), ("CS", "5", "Five.")]))
    got = {r.number: tuple(r)[4:] for r in found.collect()}
    assert got == {"2": ("changed", False, True, 1, 1), "3": ("changed", True, False, 1, 2),
                   "4": ("removed", True, True, 1, 0), "6": ("added", True, True, 0, 1)}


def test_only_rows_that_can_make_a_difference_are_built_again(spark):
    row = lambda number, crn, seats=5, room="1", title="Logic": ("CS", number, title, crn, "A", 9, seats, "08:00", "09:00", "M W", "HALL", room, "Doe, A")
    before = [row("1", 1), row("2", 2), row("3", 3), row("3", 3, room="2"), row("4", None), row("4", None, seats=7), row("5", None), row("6", 6, title=None)]
    after = [row("1", 1, seats=6), row("2", 2, room="9"), row("3", 3), row("4", None), row("6", 6, title=None), row("7", None)]
    pages = spark.createDataFrame([], "page_id long, url string, fetched_at timestamp, http_status int, html string")
    described = spark.createDataFrame([("202601", "CS", "1", "One.")], "term_id string, subject string, number string, description string")
    runs = [CatalogBuild(pages, pages, spark.createDataFrame([], LINE)).use(
        enrollment=spark.createDataFrame([("202601", "u", n, *r) for n, r in enumerate(rows)], COLS), course_descriptions=described) for rows in (before, after)]
    changed = changed_rows(runs[0].enrollment, runs[1].enrollment).filter("crn is not null").collect()
    assert {(r.number, r.room, r.old, r.new) for r in changed} == {("2", "1", True, False), ("2", "9", False, True), ("3", "1", True, True), ("3", "2", True, False)}
    got = {tuple(r) for r in runs[0].changes_to(runs[1]).collect()}
    assert got == {tuple(r) for r in catalog_diff(runs[0].catalog_facts, runs[1].catalog_facts).collect()}
    assert {(r[2], r[4]) for r in got} == {("2", "changed"), ("3", "changed"), ("5", "removed"), ("7", "added")}


def test_catalog_diff_against_whole_documents(spark, odd_dir):
    runs = []
    for until in (queries.EARLIER_RUN, None):
        build = CatalogBuild.as_of(spark, odd_dir, until)
        documents = bf.catalog_documents([r.asDict() for r in build.enrollment.collect()], [r.asDict() for r in build.course_descriptions.collect()])
        texts, sections = defaultdict(set), defaultdict(set)
        for *course, text, listed in documents:
            texts[tuple(course)].add(text)
            sections[tuple(course)] |= set(listed)
        runs.append((texts, sections))
    (old, old_sections), (new, new_sections) = runs
    want = set()
    for course in old.keys() | new.keys():
        a, b = old.get(course, set()), new.get(course, set())
        change = "added" if not a else "removed" if not b else "changed"
        differs = (a != b, old_sections.get(course, set()) != new_sections.get(course, set()))
        if any(differs):
            want.add((*course, change, *(differs if change == "changed" else (True, True)), len(a), len(b)))
    got = queries.catalog_diff(spark, odd_dir).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def _published(folder):
    return {name: open(os.path.join(folder, name)).read() for name in os.listdir(folder) if name.endswith(".json")}


def test_republishing_survives_a_stop(spark, small_dir, monkeypatch):
    """Stopped after two files, every file is a whole old or new one; a rerun gives what an unbroken run gives."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before, after = (CatalogBuild.as_of(spark, small_dir, until) for until in (queries.EARLIER_RUN, None))
    jobs.publish_catalog(before, out)
    old = _published(out)
    fetches = tables.feed_fetches(spark, small_dir)
    moves = []

    def stop_after_two(*args):
        if len(moves) == 2:
            raise RuntimeError("stopped")
        moves.append(args[-1])
        return replace(*args)

    replace = files.replace_file
    monkeypatch.setattr(files, "replace_file", stop_after_two)
    with pytest.raises(RuntimeError):
        jobs.republish_catalog(before, after, fetches, out)
    monkeypatch.setattr(files, "replace_file", replace)
    halfway = _published(out)
    report = {r.term_id: r for r in jobs.republish_catalog(before, after, fetches, out).collect()}
    new = _published(out)
    assert all(text in (old[name], new[name]) and json.loads(text) is not None for name, text in halfway.items()) and len(moves) == 2
    assert {r.outcome for r in report.values()} == {"replaced", "kept"} and not [n for n in os.listdir(out) if n.startswith("_staging")]
    fresh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.publish_catalog(after, fresh)
    for name, text in _published(fresh).items():
        term = name.removesuffix(".json").partition("_")[2]
        kept = term in report and report[term].outcome == "kept"
        assert new.get(name) == (old.get(name) if kept else text)
    differences = catalog_diff(before.catalog_facts, after.catalog_facts).groupBy("term_id", "change").count().collect()
    assert {(r.term_id, r.change): r["count"] for r in differences} == {(t, c): r[c] for t, r in report.items() for c in ("added", "removed", "changed") if r[c]}
