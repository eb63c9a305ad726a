"""Nesting courses, descriptions and section schedules into catalog documents.

One document per course and description: {id, subject, number, title,
description, sections}, each section being {id, crn, sec, days} with days as
in the section schedules.  A course matched by k identical description rows
lists each of its sections k times; k different descriptions give k
documents sharing the course id; a course with no section (or a NULL key)
shows one placeholder section.

Sections are grouped per course *before* meeting the descriptions, so the
k-fold repetition is an array operation on one row instead of a k-fold join
fan-out, and the only joins are one row per course on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_KEY = ["term_id", "course_id", "subject", "number", "title", "description"]

BLOCK_TYPE = T.StructType([
    T.StructField("crn", T.LongType()), T.StructField("sec", T.StringType()),
    T.StructField("building", T.StringType()), T.StructField("room", T.StringType()),
    T.StructField("instructor", T.StringType()), T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])
DAY_TYPE = T.StructType([T.StructField("day", T.StringType()),
                         T.StructField("blocks", T.ArrayType(BLOCK_TYPE))])
SECTION_TYPE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("crn", T.LongType()),
    T.StructField("sec", T.StringType()), T.StructField("days", T.ArrayType(DAY_TYPE)),
])
JSON_OPTIONS = {"ignoreNullFields": "false"}


def course_enrich(courses_df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Courses paired with every description of the same term, subject and number.

    Plain equality: a NULL subject or number matches nothing.  Unmatched
    courses get the description ''.  k matching rows give k output rows.
    """
    descs = descriptions.select("term_id", "subject", "number", F.col("description").alias("d"))
    return (courses_df.join(descs, ["term_id", "subject", "number"], "left")
            .select("term_id", F.col("id").alias("course_id"), "subject", "number", "title",
                    F.coalesce(F.col("d"), F.lit("")).alias("description")))


def documents_keys(enriched: DataFrame) -> DataFrame:
    """One row per catalog document with ``copies``, its number of enrich rows."""
    return enriched.groupBy(*DOC_KEY).agg(F.count(F.lit(1)).alias("copies"))


def sections_per_course(schedules: DataFrame) -> DataFrame:
    """Per course id: the sorted array of its section objects."""
    section = F.struct(F.col("section_id").alias("id"), "crn", "sec", "days")
    return (schedules.filter(F.col("course_id").isNotNull())
            .groupBy("term_id", "course_id")
            .agg(F.sort_array(F.collect_list(section)).alias("course_sections")))


def _placeholder() -> F.Column:
    return F.array(F.struct(F.lit(None).cast("string").alias("id"), F.lit(None).cast("bigint").alias("crn"),
                            F.lit(None).cast("string").alias("sec"),
                            F.array().cast(T.ArrayType(DAY_TYPE)).alias("days")))


def catalog_documents(enriched: DataFrame, schedules: DataFrame) -> DataFrame:
    """Catalog rows with the document as a struct column ``course``."""
    docs = documents_keys(enriched).join(sections_per_course(schedules), ["term_id", "course_id"], "left")
    repeated = F.flatten(F.array_repeat(F.col("course_sections"), F.col("copies").cast("int")))
    sections = F.when(F.col("course_sections").isNull(), _placeholder()).otherwise(repeated)
    course = F.struct(F.col("course_id").alias("id"), "subject", "number", "title", "description",
                      sections.alias("sections"))
    return docs.select("term_id", "course_id", "subject", "number", "title", "description",
                       course.alias("course"))


def catalog(enriched: DataFrame, schedules: DataFrame) -> DataFrame:
    """One catalog row per document: term_id, course_id, description, course_json."""
    return catalog_documents(enriched, schedules).select(
        "term_id", "course_id", "description",
        F.to_json("course", JSON_OPTIONS).alias("course_json"))


def sections_by_course(enriched: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per document, one row per distinct section object with its repeat count."""
    flat = schedules.filter(F.col("course_id").isNotNull()).select("term_id", "course_id", "section_id",
                                                                    "crn", "sec")
    return (documents_keys(enriched).join(flat, ["term_id", "course_id"], "left")
            .select("term_id", "course_id", "description", "section_id", "crn", "sec",
                    F.when(F.col("section_id").isNull(), F.lit(1)).otherwise(F.col("copies"))
                    .cast("long").alias("copies")))


def catalog_meetings_flat(enriched: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per meeting block of every section and day of every document.

    The placeholder section (no days) yields no row.  Sections meet the documents one by one, so no document is
    built, and a block is repeated only in the end, once per copy of its document.
    """
    sections = (schedules.filter(F.col("course_id").isNotNull())
                .select("term_id", "course_id", "section_id", "days"))
    documents = documents_keys(enriched)
    days = documents.join(sections, ["term_id", "course_id"]).select("*", F.explode("days").alias("d")).drop("days")
    blocks = days.select("*", F.explode("d.blocks").alias("b"))
    copies = blocks.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copies.select(*DOC_KEY, "section_id", F.col("d.day").alias("day"),
                         *[F.col("b." + f).alias(f) for f in BLOCK_TYPE.fieldNames()])
