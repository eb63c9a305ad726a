"""Normalizing enrollment rows into courses, sections and meeting blocks.

Every key and grouping carries ``term_id``, so all terms are built in one
plan.  Ids are UUID-shaped digests of the entity kind and its full key, so
they repeat across runs and a section's course id can be computed from its
own columns instead of being looked up through a join.

Plan shape: the loaded rows are shuffled once, hash-partitioned on
(term_id, crn, sec, spread) by ``keyed_enrollment``.  Sections (a distinct),
blocks (explode + distinct), their join and the two nesting groupings all
keep those columns in their keys, so none of them shuffles again and the
feed parse upstream runs once for all of them.  ``spread`` is 0 for rows
with a crn and sec; rows missing either (they can never meet a block) get a
value derived from the rest of their section key, so a pile of such rows is
split over many tasks while each section still lands in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import day_codes, time_of_day, uuid_from
from coursemill.session import parallelism

COURSE_KEY = ["term_id", "subject", "number", "title"]
SECTION_KEY = COURSE_KEY + ["crn", "sec", "max_enrollment", "current_enrollment"]
PAIR_KEY = ["term_id", "crn", "sec", "spread"]
BLOCK_FIELDS = ["crn", "sec", "building", "room", "instructor", "start_time", "end_time"]
# How many ways rows without a crn or sec are spread.
NULL_KEY_SPREAD = 64


def course_id(*key: str) -> F.Column:
    return uuid_from("course", *key)


def keyed_enrollment(enrollment: DataFrame) -> DataFrame:
    """Enrollment rows hash-partitioned for the section and block steps."""
    missing = F.col("crn").isNull() | F.col("sec").isNull()
    spread = F.when(missing, F.pmod(F.xxhash64("subject", "number", "title", "max_enrollment",
                                                "current_enrollment"), F.lit(NULL_KEY_SPREAD)))
    keyed = enrollment.withColumn("spread", F.coalesce(spread, F.lit(0)).cast("int"))
    return keyed.repartition(parallelism(enrollment.sparkSession), *PAIR_KEY)


def sections_with_rows(keyed: DataFrame) -> DataFrame:
    """Sections plus ``rows``, the number of enrollment rows behind each.

    One section per distinct (course key, crn, sec, counts).  course_id is
    the course's id when subject, number and title are all present, else
    NULL, exactly what a plain-equality lookup of the course would give.
    Keeps ``spread`` for the steps that reuse the partitioning.
    """
    has_course = F.col("subject").isNotNull() & F.col("number").isNotNull() & F.col("title").isNotNull()
    return (keyed.groupBy("spread", *SECTION_KEY).agg(F.count(F.lit(1)).alias("rows"))
            .select("term_id", uuid_from("section", *SECTION_KEY).alias("id"),
                    F.when(has_course, course_id(*COURSE_KEY)).alias("course_id"),
                    "subject", "number", "title", "crn", "sec", "max_enrollment", "current_enrollment",
                    "rows", "spread"))


def sections(keyed: DataFrame) -> DataFrame:
    return sections_with_rows(keyed).drop("rows", "spread")


def courses(sections_rows: DataFrame) -> DataFrame:
    """One course per distinct (term_id, subject, number, title), NULLs included.

    Every enrollment row belongs to exactly one section, so the course keys
    are read off the (much smaller) section table.
    """
    return (sections_rows.select(*COURSE_KEY).distinct()
            .select("term_id", course_id(*COURSE_KEY).alias("id"), "subject", "number", "title"))


def time_defaults(enrollment: DataFrame) -> DataFrame:
    """Every distinct raw start or end time with the time of day it becomes."""
    raws = (enrollment.select(F.col("start_raw").alias("raw"))
            .unionByName(enrollment.select(F.col("end_raw").alias("raw"))).distinct())
    return raws.select("raw", time_of_day("raw").alias("time"))


def day_code_lists(enrollment: DataFrame) -> DataFrame:
    """Every distinct raw days text with its list of day codes."""
    return enrollment.select("days").distinct().select("days", day_codes("days").alias("codes"))


def day_explode(enrollment: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per enrollment row and day code, with defaulted times.

    Codes and times are worked out before the rows are repeated, so once per enrollment row.
    """
    extra = extra or []
    place = ["crn", "sec", "building", "room", "instructor"]
    once = enrollment.select(
        "term_id", "url", "line_no", day_codes("days").alias("codes"), *place,
        time_of_day("start_raw").alias("start_time"), time_of_day("end_raw").alias("end_time"), *extra)
    return (once.select("*", F.posexplode("codes").alias("p", "day"))
            .select("term_id", "url", "line_no", (F.col("p") + 1).cast("int").alias("position"), "day",
                    *place, "start_time", "end_time", *extra))


def blocks(keyed: DataFrame) -> DataFrame:
    """Distinct one-day meeting blocks of joinable (crn, sec) pairs.

    Blocks of a NULL crn or sec can never pair with a section under plain
    equality, so they are dropped before the distinct.
    """
    return (day_explode(keyed.filter(F.col("crn").isNotNull() & F.col("sec").isNotNull())
                        .withColumn("url", F.lit(None).cast("string"))
                        .withColumn("line_no", F.lit(None).cast("long")), extra=["spread"])
            .select("term_id", "crn", "sec", "spread", "building", "room", "instructor",
                    "start_time", "end_time", "day").distinct())


def section_blocks(sections_rows: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Every (section, block) pair with the same term, crn and sec."""
    return (sections_rows.select(*PAIR_KEY, F.col("id").alias("section_id"))
            .join(blocks_df, PAIR_KEY)
            .select("term_id", "section_id", "crn", "sec", "building", "room", "instructor",
                    "start_time", "end_time", "day"))


def day_groups(blocks_df: DataFrame) -> DataFrame:
    """Per (crn, sec) pair and day: the sorted array of that day's block objects.

    Blocks are grouped before they meet the sections, so sections of one pair
    share the work and no row is repeated to be grouped again.
    """
    return (blocks_df.groupBy(*PAIR_KEY, "day")
            .agg(F.sort_array(F.collect_list(F.struct(*BLOCK_FIELDS))).alias("blocks")))


def _no_blocks(groups: DataFrame) -> F.Column:
    """What a section without blocks shows: one all-NULL block."""
    block = groups.schema["blocks"].dataType.elementType
    return F.array(F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in block.fields]))


def blocks_by_day(sections_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Per (section, day): that day's blocks; one group with day NULL for a section without blocks."""
    return (sections_rows.select(*PAIR_KEY, F.col("id").alias("section_id")).join(groups, PAIR_KEY, "left")
            .select("term_id", "section_id", "day", F.coalesce("blocks", _no_blocks(groups)).alias("blocks")))


def section_schedules(sections_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """One schedule per section: its day groups sorted by day.

    The groupings and the join key on the pair columns the rows are already
    partitioned by, so no further shuffle is needed.
    """
    weeks = groups.groupBy(*PAIR_KEY).agg(F.sort_array(F.collect_list(F.struct("day", "blocks"))).alias("days"))
    no_days = F.array(F.struct(F.lit(None).cast("string").alias("day"), _no_blocks(groups).alias("blocks")))
    return (sections_rows.select(*PAIR_KEY, F.col("id").alias("section_id"), "course_id").join(weeks, PAIR_KEY, "left")
            .select("term_id", "section_id", "crn", "sec", "course_id", F.coalesce("days", no_days).alias("days")))
