"""Weekly schedules read off the loaded meeting rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = ["term_id", "instructor", "day", "start_time", "end_time", "crn", "sec", "building", "room"]
TIMES = BLOCK[:5]


def instructor_schedule(meetings: DataFrame) -> DataFrame:
    """Every instructor's distinct meeting blocks; ``overlaps`` marks those that share time with another.

    ``meetings`` are day-exploded enrollment rows.  The instructor is the text as loaded, so a list of names is
    one instructor and so is ``Staff``.  Blocks that only touch do not overlap.  A block without a day (``X``)
    or that does not end after it starts overlaps nothing.

    Blocks at equal times are merged and counted before the sweep, which therefore sees one row per distinct
    time of an instructor's day, however many sections ``Staff`` teaches then.
    """
    blocks = meetings.filter(F.col("instructor").isNotNull()).select(*BLOCK).distinct()
    timed = (F.col("day") != "X") & (F.col("end_time") > F.col("start_time"))
    times = blocks.filter(timed).groupBy(*TIMES).agg(F.count("*").alias("blocks"))
    by_start = Window.partitionBy("term_id", "instructor", "day").orderBy("start_time", "end_time")
    latest_end = F.max("end_time").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead("start_time").over(by_start)
    shared = (F.col("blocks") > 1) | (latest_end > F.col("start_time")) | (next_start < F.col("end_time"))
    swept = times.select(*TIMES, F.coalesce(shared, F.lit(False)).alias("overlaps"))
    return (blocks.filter(timed).join(swept, TIMES).select(*BLOCK, "overlaps")
            .unionByName(blocks.filter(~timed).withColumn("overlaps", F.lit(False))))


def free_rooms(meetings: DataFrame) -> DataFrame:
    """The spans between 00:00:00 and 24:00:00 in which a room is not in use, per term and day.

    Only days on which a room is used at all have rows.  Meetings without a room, a day or a length use none.
    """
    room_day = ["term_id", "building", "room", "day"]
    used = (meetings.filter(F.col("building").isNotNull() & F.col("room").isNotNull() & (F.col("day") != "X") & (F.col("end_time") > F.col("start_time")))
            .select(*room_day, "start_time", "end_time").distinct())
    ends = used.groupBy(*room_day).agg(F.lit("24:00:00").alias("start_time"), F.lit("24:00:00").alias("end_time"))
    so_far = Window.partitionBy(*room_day).orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, -1)
    free_from = F.coalesce(F.max("end_time").over(so_far), F.lit("00:00:00"))
    spans = used.unionByName(ends).select(*room_day, free_from.alias("free_from"), F.col("start_time").alias("free_to"))
    return spans.filter(F.col("free_from") < F.col("free_to"))


def offering_history(enrollment: DataFrame) -> DataFrame:
    """Per subject and number over all terms: the terms it was offered in, its titles and its number of sections.

    A section is a distinct crn and section code of a term; repeated lines, further meetings and changed
    counts add none, nor do rows without a crn.
    """
    section = F.when(F.col("crn").isNotNull(), F.struct("term_id", "crn", "sec"))
    return (enrollment.filter(F.col("subject").isNotNull() & F.col("number").isNotNull())
            .groupBy("subject", "number")
            .agg(F.sort_array(F.collect_set("term_id")).alias("terms"), F.sort_array(F.collect_set("title")).alias("titles"),
                 F.count_distinct(section).alias("sections")))


def course_weeks(meetings: DataFrame) -> DataFrame:
    """Per course (term, subject and number, whatever its titles): its number of sections and their distinct weeks.

    ``meetings`` are day-exploded enrollment rows with the course's subject and number.  A section is a distinct crn
    and section code; its week is the sorted set of its meetings that have a day and a length.  Sections that meet at
    the same times share one week, so a course holds as many weeks as its timetable differs.  A course
    with a section that never meets has no row: that section can always be taken.
    """
    course = ["term_id", "subject", "number"]
    meets = F.when((F.col("day") != "X") & (F.col("end_time") > F.col("start_time")), F.struct("day", "start_time", "end_time"))
    sections = (meetings.filter(F.col("subject").isNotNull() & F.col("number").isNotNull() & F.col("crn").isNotNull())
                .groupBy(*course, "crn", "sec").agg(F.sort_array(F.collect_set(meets)).alias("week")))
    return (sections.groupBy(*course)
            .agg(F.count("*").alias("sections"), F.collect_set("week").alias("weeks"), F.min(F.struct(F.size("week").alias("size"), "week")).alias("shortest"))
            .filter("shortest.size > 0").select(*course, "sections", "weeks", F.col("shortest.week").alias("shortest")))


def course_clashes(weeks: DataFrame) -> DataFrame:
    """Pairs of courses of one subject and term of which every section of one clashes with every section of the other.

    ``weeks`` are ``course_weeks``.  The shortest weeks of two such courses must clash too, so only courses whose
    shortest weeks meet in the same hour of a day are compared in full.  Meetings that only touch do not clash.
    """
    hours = F.sequence(F.substring("m.start_time", 1, 2).cast("int"), F.substring("m.end_time", 1, 2).cast("int"))
    busy = (weeks.select("term_id", "subject", "number", F.explode("shortest").alias("m"))
            .select("term_id", "subject", "number", "m", F.explode(hours).alias("hour")).select("*", F.col("m.day").alias("day")))
    other = busy.withColumnsRenamed({"number": "other_number", "m": "n"})
    near = (busy.join(other, ["term_id", "subject", "day", "hour"]).filter((F.col("number") < F.col("other_number")) & _clash(F.col("m"), F.col("n")))
            .select("term_id", "subject", "number", "other_number").distinct())
    others = weeks.select("term_id", "subject", F.col("number").alias("other_number"), F.col("sections").alias("other_sections"), F.col("weeks").alias("other_weeks"))
    always = F.forall("weeks", lambda a: F.forall("other_weeks", lambda b: F.exists(a, lambda m: F.exists(b, lambda n: _clash(m, n)))))
    return (near.join(weeks.drop("shortest"), ["term_id", "subject", "number"]).join(others, ["term_id", "subject", "other_number"])
            .filter(always).select("term_id", "subject", "number", "other_number", "sections", "other_sections"))


def _clash(m: Column, n: Column) -> Column:
    return (m["day"] == n["day"]) & (m["start_time"] < n["end_time"]) & (n["start_time"] < m["end_time"])
