"""Feed loading: Spark against DuckDB SQL and a row-by-row Python loader."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from coursemill.operators import feeds, feeds_sql
from coursemill.plans.build import CatalogBuild
from tests import brute_force as bf


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW enrollment_lines AS SELECT * FROM read_parquet('{data_dir}/enrollment_lines.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", [
    ("repaired_lines", feeds_sql.REPAIRED_LINES_SQL),
    ("feed_headers", feeds_sql.FEED_HEADERS_SQL),
    ("duplicate_feed_lines", feeds_sql.DUPLICATE_FEED_LINES_SQL),
])
def test_feed_queries_match_sql(spark, data_dir, scale, name, sql):
    base = os.path.join(data_dir, scale)
    got = sorted(tuple(r) for r in getattr(CatalogBuild.from_tables(spark, base), name).collect())
    expected = sorted(tuple(r) for r in _duck(base, sql))
    assert got == expected


def _active_files(build):
    return {r.feed_url: r.term_id for r in build.active_terms.collect()}


def test_ingest_matches_python_loader(spark, odd_dir):
    build = CatalogBuild.from_tables(spark, odd_dir)
    lines = [tuple(r) for r in build.lines.collect()]
    loaded, bad = bf.load_feeds(lines, _active_files(build))
    got = sorted(tuple(r) for r in build.enrollment.collect())
    expected = sorted(tuple(r[c] for c in feeds.ENROLLMENT_COLUMNS) for r in loaded)
    assert got == expected
    got_bad = sorted(tuple(r) for r in build.malformed_lines.collect())
    assert got_bad == sorted(bad)
    assert {r[4] for r in bad} >= {"quote", "field_count"}


def test_malformed_reasons_on_made_up_feed(spark):
    # A made-up feed with one line per kind of damage.
    url = "https://d/counts_1.csv"
    rows = [
        (url, 1, "Subj,#,Title,Comp Numb,Sec,Max Enrollment,Current Enrollment,Days\r"),
        (url, 2, 'CS,2100,"Data, Structures",10001,A,40,35,"M W"\r'),
        (url, 3, 'CS,2100,"He said "no", ok",10002,A,40,35,"M"'),
        (url, 4, "CS,2100,Short,10003,A"),
        (url, 5, "CS,2100,Bad,1e3,A,40,35,M"),
        (url, 6, ""),
        (url, 8, "Subj,#,Title,Comp Numb,Sec,Max Enrollment,Current Enrollment,Days"),
        (url, 9, 'CS,2100,"",10004,,40,,"  "'),
        (url, 9, 'CS,2100,"",10004,,40,,"  "'),
    ]
    lines = spark.createDataFrame(rows, "url string, line_no bigint, line string")
    active = spark.createDataFrame([("202601", "L", url)], "term_id string, label string, feed_url string")
    parsed = feeds.parse_feed_lines(lines, active)
    got = {r.line_no: r.reason for r in parsed.collect()}
    assert got == {2: None, 3: "quote", 4: "field_count", 5: "integer", 9: None}
    loaded = {r.line_no: r for r in feeds.enrollment(parsed).collect()}
    assert loaded[2].title == "Data, Structures" and loaded[2].crn == 10001 and loaded[2].days == "M W"
    assert loaded[9].title is None and loaded[9].sec is None and loaded[9].current_enrollment is None
    assert loaded[9].days == "  " and loaded[9].start_raw is None


def test_header_arriving_late_line_numbers(spark):
    # Lines in any order: the header is the smallest line number, not the first row.
    url = "https://d/counts_2.csv"
    rows = [(url, 5, "CS,1,T,7,A"), (url, 2, "Subj,#,Title,Comp Numb,Sec"), (url, 9, "CS,2,U,8,B")]
    lines = spark.createDataFrame(rows, "url string, line_no bigint, line string")
    active = spark.createDataFrame([("t", "L", url)], "term_id string, label string, feed_url string")
    got = sorted((r.line_no, r.crn) for r in feeds.enrollment(feeds.parse_feed_lines(lines, active)).collect())
    assert got == [(5, 7), (9, 8)]


def test_enrollment_inferred_detects_types(spark, small_dir):
    df = CatalogBuild.from_tables(spark, small_dir).enrollment_inferred
    types = dict(df.dtypes)
    assert types["crn"] == "bigint" and types["title"] == "string"
    assert df.count() > 0
