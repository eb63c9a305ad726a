"""Readers for the crawled input tables.

Every input is a Parquet table under one base folder:

* ``portal_pages``     -- navigation pages (term list, subject lists,
                          enrollment landing pages), one row per fetch;
* ``course_pages``     -- course-listing pages, one row per fetch;
* ``enrollment_lines`` -- raw enrollment feed files, one row per text line;
* ``earlier_feed_lines`` -- the same files one good download earlier;
* ``feed_fetches``     -- the download log of the feed files.

Readers select only the columns a step needs, so the Parquet scan prunes the
rest (the ``html`` column in particular is only read where pages are parsed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FETCH_COLUMNS = ("page_id", "url", "fetched_at", "http_status", "html")
LINE_COLUMNS = ("url", "line_no", "line")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def portal_pages(spark: SparkSession, base_dir: str, columns=FETCH_COLUMNS) -> DataFrame:
    return read_table(spark, base_dir, "portal_pages", columns)


def course_pages(spark: SparkSession, base_dir: str, columns=FETCH_COLUMNS) -> DataFrame:
    return read_table(spark, base_dir, "course_pages", columns)


def enrollment_lines(spark: SparkSession, base_dir: str, columns=LINE_COLUMNS) -> DataFrame:
    return read_table(spark, base_dir, "enrollment_lines", columns)


def earlier_feed_lines(spark: SparkSession, base_dir: str, columns=LINE_COLUMNS) -> DataFrame:
    return read_table(spark, base_dir, "earlier_feed_lines", columns)


def feed_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_fetches", ("fetch_id", "url", "fetched_at", "http_status"))
