"""Jobs that write: published files, term-partitioned tables and refreshes."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from coursemill.plans import jobs
from coursemill.plans.build import CatalogBuild
from coursemill.sinks.files import publish_json_arrays


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_publish_writes_complete_json_arrays(spark, small_dir):
    out = _out()
    report = {r.file_name: r for r in jobs.publish_catalog(CatalogBuild.from_tables(spark, small_dir), out).collect()}
    b = CatalogBuild.from_tables(spark, small_dir)
    terms = json.load(open(os.path.join(out, "terms.json")))
    assert terms == [{"id": r.id, "label": r.label} for r in b.terms.orderBy("pos").collect()]
    active = [r.term_id for r in b.active_terms.collect()]
    for term in active:
        subjects = json.load(open(os.path.join(out, f"subjects_{term}.json")))
        assert subjects == [{"id": r.id, "label": r.label}
                            for r in b.subjects.filter(F.col("term_id") == term).orderBy("pos").collect()]
        catalog = json.load(open(os.path.join(out, f"catalog_{term}.json")))
        docs = sorted(json.dumps(d["course"], sort_keys=True) for d in catalog)
        want = sorted(json.dumps(json.loads(r.course_json), sort_keys=True)
                      for r in b.catalog.filter(F.col("term_id") == term).collect())
        assert docs == want
        assert report[f"catalog_{term}.json"].elements == len(want)
    assert report["terms.json"].kind == "terms" and report["terms.json"].term_id is None
    # Nothing but the published files, the csv folder and the tables/reports remain.
    assert not [n for n in os.listdir(out) if n.startswith("_staging")]
    visible = [n for n in os.listdir(os.path.join(out, "csv")) if not n.startswith(".")]
    assert sorted(visible) == sorted(f"{t}.csv" for t in active)


def test_republish_replaces_files(spark, small_dir):
    out = _out()
    b = CatalogBuild.from_tables(spark, small_dir)
    first = jobs.export_terms_json(b, out).collect()[0].content
    with open(os.path.join(out, "terms.json"), "w") as f:
        f.write("stale")
    second = jobs.export_terms_json(CatalogBuild.from_tables(spark, small_dir), out).collect()[0].content
    assert first == second == open(os.path.join(out, "terms.json")).read()


def test_repaired_csv_files(spark, small_dir):
    out = _out()
    b = CatalogBuild.from_tables(spark, small_dir)
    described = {r.file_name: r for r in jobs.export_repaired_csv(b, out).collect()}
    for name, info in described.items():
        data = open(os.path.join(out, "csv", name), "rb").read()
        assert len(data) == info.bytes and data.count(b"\n") == info.lines and data.endswith(b"\n")
        rows = [r.line for r in b.repaired_lines.filter(F.col("url") == info.url).orderBy("line_no").collect()]
        assert data.decode("utf-8").split("\n")[:-1] == rows


def test_tables_build_and_refresh(spark, small_dir):
    out = _out()
    built = {(r.table_name, r.term_id): r.rows
             for r in jobs.build_catalog_tables(CatalogBuild.from_tables(spark, small_dir), out).collect()}
    b = CatalogBuild.from_tables(spark, small_dir)
    active = sorted(r.term_id for r in b.active_terms.collect())
    assert {t for _, t in built} == set(active) and len(built) == 7 * len(active)
    per_term = {r.term_id: r["count"] for r in b.catalog.groupBy("term_id").count().collect()}
    assert all(built[("catalog", t)] == per_term.get(t, 0) for t in active)
    back = spark.read.schema(b.catalog.schema).parquet(os.path.join(out, "tables", "catalog"))
    assert dict(back.dtypes)["term_id"] == "string"
    before = sorted(tuple(r) for r in back.collect())
    # Refresh one active term and one term that is not active: the other terms stay.
    keep, redo = active[0], active[-1]
    refreshed = {(r.table_name, r.term_id): r.rows for r in
                 jobs.refresh_catalog_terms(CatalogBuild.from_tables(spark, small_dir), out, [redo, "999999"]).collect()}
    assert refreshed[("catalog", "999999")] == 0 and refreshed[("catalog", redo)] == built[("catalog", redo)]
    after = sorted(tuple(r) for r in spark.read.schema(b.catalog.schema).parquet(os.path.join(out, "tables", "catalog")).collect())
    assert after == before
    again = {(r.table_name, r.term_id): r.rows
             for r in jobs.build_catalog_tables(CatalogBuild.from_tables(spark, small_dir), out).collect()}
    assert again == built
    assert keep in active


def test_partitioned_catalog_round_trip(spark, small_dir):
    out = _out()
    b = CatalogBuild.from_tables(spark, small_dir)
    back = jobs.export_catalog_partitioned(b, out)
    got = sorted((r.term_id, json.dumps(json.loads(r.course_json), sort_keys=True)) for r in back.collect())
    want = sorted((r.term_id, json.dumps(json.loads(r.course_json), sort_keys=True)) for r in b.catalog.collect())
    assert got == want


def test_large_files_are_written_in_parts_and_joined_in_order(spark):
    out = _out()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        elements = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n")).select(
            F.when(F.col("n") < 4990, "large.json").otherwise("small.json").alias("file_name"), "n", F.to_json(F.struct("n")).alias("element"))
        names = spark.createDataFrame([("large.json",), ("small.json",), ("empty.json",)], "file_name string")
        assert publish_json_arrays(elements, names, out, ["n"]) == ["empty.json", "large.json", "small.json"]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    read = lambda name: [e["n"] for e in json.load(open(os.path.join(out, name)))]
    assert read("large.json") == list(range(4990)) and read("small.json") == list(range(4990, 5000)) and read("empty.json") == []
    assert not [n for n in os.listdir(out) if n.startswith("_staging")]
