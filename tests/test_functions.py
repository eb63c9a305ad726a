"""Column functions, checked on small rows built here (including odd ones)."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from coursemill.functions import text as X


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_parse_cases(spark):
    texts = ["CS 2100-A - B", "CS 021 - Old", "ABCDE 1000 - X", " CS 2100 - Lead", "CS 2100 - Trail\n",
             "cs 2100 - lower", "ABCD\t1234 -\tTabbed  ", "CS 2100 - ", "MX 1618 - Topics: A\rB"]
    got = _eval(spark, texts, X.parse_title)
    as_tuples = [(r.subject, r.number, r.title) for r in got]
    assert as_tuples == [
        ("CS", "2100", "A - B"),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        ("ABCD", "1234", "Tabbed  "),
        ("CS", "2100", " "),
        ("MX", "1618", "Topics: A\rB"),
    ]


def test_repair_quotes_cases(spark):
    cases = {
        '1,"The "Big" One",x': '1,"The Big One",x',
        '1,"say "hi"",x': '1,"say hi",x',
        '1,"",x': '1,"",x',
        '1,"a""b",x': '1,"a"b",x',
        '1,"a"b"c",x': '1,"ab"c",x',
        '1,"He said "no", ok",x': '1,"He said no", ok",x',
        'a,"b"\r': 'a,"b"',
        '': '',
        '"edge"': '"edge"',
    }
    got = _eval(spark, list(cases), X.repair_quotes)
    assert got == list(cases.values())


def test_repair_matches_python_single_pass(spark):
    rows = ['x"y"z"w', '""""', 'a"b,c"d', '"a","b"c"', 'é"ü"ß']
    expected = [re.sub(r'([^,])"([^,])', r"\1\2", r) for r in rows]
    assert _eval(spark, rows, X.repair_quotes) == expected


def test_term_label(spark):
    got = _eval(spark, ["Current Enrollment Counts Spring 2027 ", "Current Enrollment Counts X",
                        "Archived Current Enrollment Counts Fall", "current enrollment counts Fall",
                        "Current Enrollment Counts  Fall 2026\n"], X.term_label)
    assert got == ["Spring 2027", "Current Enrollment Counts X", "Archived Current Enrollment Counts Fall",
                   "current enrollment counts Fall", "Fall 2026"]


def test_clean_description(spark):
    got = _eval(spark, ["\n  Lists and\ntrees.  ", "a\n\nb", "  ", "keep\rCR\n"], X.clean_description)
    assert got == ["Lists and trees.", "a  b", "", "keep\rCR"]


def test_time_of_day(spark):
    raws = ["8:30", "13:05:09", "08:30", " 9:40 ", "TBA", "25:00", None, "24:00", "24:00:00", "8:30 AM",
            "23:59:59", "0:00", "7:5", "12:60"]
    assert _eval(spark, raws, X.time_of_day) == [
        "08:30:00", "13:05:09", "08:30:00", "09:40:00", "00:00:00", "00:00:00", "00:00:00", "24:00:00",
        "24:00:00", "00:00:00", "23:59:59", "00:00:00", "00:00:00", "00:00:00"]


def test_day_codes(spark):
    raws = ["M W F", " T R ", "TBA", "MM", "   ", None, "", "mw\tx"]
    assert _eval(spark, raws, X.day_codes) == [
        ["M", "W", "F"], ["T", "R"], ["T", "B", "A"], ["M", "M"], ["X"], ["X"], ["X"], ["m", "w", "\t", "x"]]


def test_uuid_shape_and_null_sensitivity(spark):
    df = spark.createDataFrame([("a", None), ("a", "null"), ("a", None)], "x string, y string")
    ids = [r[0] for r in df.select(X.uuid_from("k", "x", "y")).collect()]
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i) for i in ids)
    assert ids[0] == ids[2] and ids[0] != ids[1]


def test_url_param(spark):
    urls = ["https://h/p?term_in=202601&one_subj=&x=1", "https://h/p?one_subj=CS&term_in=", "https://h/p"]
    assert _eval(spark, urls, lambda c: X.url_param(c, "term_in")) == ["202601", "", None]
    assert _eval(spark, urls, lambda c: X.url_param(c, "one_subj")) == ["", "CS", None]


def test_csv_parsing(spark):
    lines = ['a,"b,c",,""', 'a,"b""c"', 'a,"b"c"', 'a,b"c', '"x"', 'a,', '"open']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    fields = X.csv_fields("line")
    got = df.select(X.csv_fields_cover(fields, "line").alias("ok"), X.csv_values(fields).alias("v"),
                    X.csv_is_well_quoted("line").alias("ok2")).collect()
    assert [r.ok for r in got] == [True, True, False, False, True, True, False]
    assert [r.ok2 for r in got] == [r.ok for r in got]
    assert got[0].v == ["a", "b,c", None, None]
    assert got[1].v == ["a", 'b"c']
    assert got[4].v == ["x"]
    assert got[5].v == ["a", None]
