"""Comparing the catalogs of two runs course by course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.nest import documents_keys
from coursemill.operators.normalize import COURSE_KEY, PAIR_KEY, keyed_enrollment


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct enrollment rows of two runs that can make their section objects differ; ``old`` and ``new`` say whose they are.

    A section object follows from all rows with its crn and section code, or, where one is missing, from those of
    its course too.  Where both runs have the same such rows, their objects are the same and the rows are left
    out.  Lines and enrollment counts do not show in section objects and are NULL here.
    """
    unseen = {"url": "string", "line_no": "long", "max_enrollment": "int", "current_enrollment": "int"}
    both = (before.withColumn("run", F.lit(1)).unionByName(after.withColumn("run", F.lit(2)))
            .withColumns({name: F.lit(None).cast(kind) for name, kind in unseen.items()}))
    keyed = keyed_enrollment(both)
    rows = keyed.groupBy(*[c for c in keyed.columns if c != "run"]).agg(
        F.max(F.col("run") == 1).alias("old"), F.max(F.col("run") == 2).alias("new"))
    differs = F.max(F.col("old") != F.col("new")).over(Window.partitionBy(*PAIR_KEY))
    return rows.withColumn("differs", differs).filter("differs").drop("differs", "spread")


def catalog_facts(enriched: DataFrame, courses: DataFrame, schedules: DataFrame) -> DataFrame:
    """What a catalog says about each course, one fact per row: its descriptions and its section objects.

    ``courses`` are those of the schedules.  Ids are left out.  A section's days and blocks are in a fixed order
    already, so equal sections are equal texts.
    """
    described = documents_keys(enriched).select(*COURSE_KEY, F.lit(True).alias("described"), F.col("description").alias("fact"))
    section = F.to_json(F.struct("crn", "sec", "days"), {"ignoreNullFields": "false"})
    scheduled = (schedules.filter(F.col("course_id").isNotNull())
                 .join(courses.withColumnRenamed("id", "course_id"), ["term_id", "course_id"])
                 .select(*COURSE_KEY, F.lit(False).alias("described"), section.alias("fact")))
    return described.unionByName(scheduled)


def catalog_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Courses whose documents differ between two runs, given as ``catalog_facts``.

    A course is its term, subject, number and exact title, NULLs being equal.  Order and repeats of sections do
    not matter, nor do enrollment counts alone.  ``change`` is added, removed or changed; the two flags say what
    differs.  Facts are compared one by one, so a course with very many sections is spread over tasks.
    """
    both = before.withColumn("run", F.lit(1)).unionByName(after.withColumn("run", F.lit(2)))
    facts = both.groupBy(*COURSE_KEY, "described", "fact").agg(F.max(F.col("run") == 1).alias("old"), F.max(F.col("run") == 2).alias("new"))
    differs = F.col("old") != F.col("new")
    documents = lambda run: F.count(F.when(F.col("described") & F.col(run), 1))
    courses = facts.groupBy(*COURSE_KEY).agg(
        F.max(F.col("described") & differs).alias("description_changed"), F.max(~F.col("described") & differs).alias("sections_changed"),
        documents("old").alias("documents_before"), documents("new").alias("documents_after"))
    change = F.when(F.col("documents_before") == 0, "added").when(F.col("documents_after") == 0, "removed").otherwise("changed")
    whole = F.col("change") != "changed"  # every course has at least one document
    return (courses.filter("description_changed OR sections_changed").withColumn("change", change)
            .select(*COURSE_KEY, "change", (whole | F.col("description_changed")).alias("description_changed"),
                    (whole | F.col("sections_changed")).alias("sections_changed"), "documents_before", "documents_after"))
