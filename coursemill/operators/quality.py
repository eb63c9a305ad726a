"""Data-quality reports: where the catalog silently loses, repeats or splits data.

Each report explains a quirk of the source data that changes the published
catalog (NULL keys, conflicting counts, lost meetings, differing titles,
unlisted subjects) so that a partial catalog is visible rather than silent.
All are aggregations over the normalized tables; groupings with NULL keys
use null-safe equality where the reports say NULLs are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import time_of_day
from coursemill.operators.normalize import COURSE_KEY, SECTION_KEY


def _zero() -> F.Column:
    return F.lit(0).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how).drop(*[right[k] for k in keys])


def null_key_courses(courses_df: DataFrame, sections_df: DataFrame) -> DataFrame:
    """Courses with a NULL subject, number or title and the sections they lose."""
    null_key = F.col("subject").isNull() | F.col("number").isNull() | F.col("title").isNull()
    lost = (sections_df.filter(null_key).groupBy(*COURSE_KEY)
            .agg(F.count(F.lit(1)).alias("lost_sections")))
    courses_null = courses_df.filter(null_key).select("term_id", F.col("id").alias("course_id"),
                                                      "subject", "number", "title")
    return (_null_safe_join(courses_null, lost, COURSE_KEY, "left")
            .select("term_id", "course_id", "subject", "number", "title",
                    F.coalesce(F.col("lost_sections"), _zero()).cast("long").alias("lost_sections")))


def conflicting_sections(sections_df: DataFrame) -> DataFrame:
    """(crn, sec) pairs that became several sections."""
    counts = F.sort_array(F.collect_set(F.struct("max_enrollment", "current_enrollment")))
    keys = F.collect_set(F.struct("subject", "number", "title"))
    return (sections_df.filter(F.col("crn").isNotNull() & F.col("sec").isNotNull())
            .groupBy("term_id", "crn", "sec")
            .agg(F.count(F.lit(1)).alias("sections"), counts.alias("counts"), keys.alias("keys"))
            .filter(F.col("sections") > 1)
            .select("term_id", "crn", "sec", F.col("sections").cast("long").alias("sections"), "counts",
                    F.size("keys").cast("long").alias("course_keys")))


def orphan_sections(sections_rows: DataFrame, section_blocks_df: DataFrame) -> DataFrame:
    """Sections without any meeting block, with the enrollment rows behind them."""
    with_blocks = section_blocks_df.select("term_id", F.col("section_id").alias("id")).distinct()
    return (sections_rows.join(with_blocks, ["term_id", "id"], "left_anti")
            .select("term_id", F.col("id").alias("section_id"), "course_id", "crn", "sec",
                    F.col("rows").cast("long").alias("lost_rows")))


def title_variants(courses_df: DataFrame) -> DataFrame:
    """Course numbers listed under several titles in one term."""
    return (courses_df.filter(F.col("subject").isNotNull() & F.col("number").isNotNull())
            .groupBy("term_id", "subject", "number")
            .agg(F.sort_array(F.collect_list("title")).alias("t"),
                 F.count(F.lit(1)).alias("courses"),
                 F.max(F.col("title").isNull().cast("int")).alias("has_null"))
            .filter(F.col("courses") > 1)
            .select("term_id", "subject", "number",
                    F.when(F.col("has_null") == 1,
                           F.concat(F.array(F.lit(None).cast("string")), F.col("t")))
                    .otherwise(F.col("t")).alias("titles"),
                    F.col("courses").cast("long").alias("courses")))


def unlisted_feed_subjects(enrollment_df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Feed subjects missing from their term's subject list."""
    listed = subjects_df.select("term_id", F.col("id").alias("subject")).distinct()
    return (enrollment_df.filter(F.col("subject").isNotNull())
            .groupBy("term_id", "subject").agg(F.count(F.lit(1)).alias("rows"))
            .join(listed, ["term_id", "subject"], "left_anti")
            .select("term_id", "subject", F.col("rows").cast("long").alias("rows")))


def enrollment_profile(enrollment_df: DataFrame, malformed: DataFrame, active: DataFrame) -> DataFrame:
    """Per active term: rows loaded and the quirks that change the catalog.

    Row-level counts come from one pass over the section grain: enrollment
    rows are first pre-aggregated to distinct sections (keeping per-section
    row counts), and crn and course statistics are derived from that much
    smaller table.
    """
    blank_days = F.col("days").isNull() | (F.replace(F.col("days"), F.lit(" "), F.lit("")) == "")
    midnight = time_of_day("start_raw") == "00:00:00"
    grain = (enrollment_df.groupBy(*SECTION_KEY)
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(blank_days.cast("int")).alias("blank_day_rows"),
                  F.sum(midnight.cast("int")).alias("midnight_start_rows")))
    per_row = grain.groupBy("term_id").agg(
        F.sum("rows").alias("rows"), F.sum("blank_day_rows").alias("blank_day_rows"),
        F.sum("midnight_start_rows").alias("midnight_start_rows"))
    crn_stats = (grain.filter(F.col("crn").isNotNull())
                 .groupBy("term_id", "crn")
                 .agg(F.count(F.lit(1)).alias("variants"),
                      F.max(F.col("sec").isNull().cast("int")).alias("null_sec"))
                 .groupBy("term_id")
                 .agg(F.count(F.lit(1)).alias("crns"),
                      F.sum((F.col("variants") > 1).cast("int")).alias("conflicting_crns"),
                      F.sum("null_sec").alias("null_sec_crns")))
    course_stats = (grain.select(*COURSE_KEY).distinct().groupBy("term_id")
                    .agg(F.count(F.lit(1)).alias("courses"),
                         F.sum(F.col("title").isNull().cast("int")).alias("null_title_courses")))
    bad = malformed.groupBy("term_id").agg(F.count(F.lit(1)).alias("malformed"))
    terms_ = active.select("term_id").distinct()
    out = (terms_.join(per_row, "term_id", "left").join(bad, "term_id", "left")
           .join(course_stats, "term_id", "left").join(crn_stats, "term_id", "left"))
    cols = ["rows", "malformed", "courses", "null_title_courses", "crns", "conflicting_crns",
            "null_sec_crns", "blank_day_rows", "midnight_start_rows"]
    return out.select("term_id", *[F.coalesce(F.col(c), _zero()).cast("long").alias(c) for c in cols])


def term_coverage(terms_df: DataFrame, active: DataFrame, subjects_df: DataFrame, missing: DataFrame,
                  enrollment_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Per listed term: active or not, and how much of its catalog was built (``documents``: one row each)."""
    act = active.select(F.col("term_id").alias("id")).distinct().withColumn("active", F.lit(True))
    counts = [
        subjects_df.groupBy("term_id").agg(F.count(F.lit(1)).alias("subjects")),
        missing.groupBy("term_id").agg(F.count(F.lit(1)).alias("missing_listings")),
        enrollment_df.groupBy("term_id").agg(F.count(F.lit(1)).alias("enrollment_rows")),
        documents.groupBy("term_id").agg(F.count(F.lit(1)).alias("documents")),
    ]
    out = terms_df.join(act, "id", "left")
    for c in counts:
        out = out.join(c.withColumnRenamed("term_id", "id"), "id", "left")
    is_active = F.coalesce(F.col("active"), F.lit(False))
    names = ["subjects", "missing_listings", "enrollment_rows", "documents"]
    return out.select(F.col("id").alias("term_id"), "label", is_active.alias("active"),
                      *[F.when(is_active, F.coalesce(F.col(n), _zero())).otherwise(_zero()).cast("long").alias(n)
                        for n in names])


def section_capacity(sections_df: DataFrame) -> DataFrame:
    """Seats offered and taken per term and subject, over distinct sections.

    A section counts once however many meetings it has; sections without a
    subject are grouped under a NULL subject.  full_sections counts sections
    whose current enrollment reaches their maximum.
    """
    full = (F.col("current_enrollment") >= F.col("max_enrollment")).cast("int")
    return (sections_df.groupBy("term_id", "subject")
            .agg(F.count(F.lit(1)).alias("sections"),
                 F.sum("max_enrollment").alias("seats"),
                 F.sum("current_enrollment").alias("enrolled"),
                 F.sum(F.coalesce(full, F.lit(0))).alias("full_sections"))
            .select("term_id", "subject", F.col("sections").cast("long").alias("sections"),
                    F.col("seats").cast("long").alias("seats"), F.col("enrolled").cast("long").alias("enrolled"),
                    F.col("full_sections").cast("long").alias("full_sections")))
