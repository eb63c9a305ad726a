"""Schedules, rooms and offerings against plain computations on made-up meetings."""

from __future__ import annotations

import random

from coursemill.operators.discovery import listing_fetch_history
from coursemill.operators.schedules import course_clashes, course_weeks, free_rooms, instructor_schedule, offering_history

MEETING = "term_id string, instructor string, day string, start_time string, end_time string, crn long, sec string, building string, room string"


def _meetings(seed: int, rows: int):
    rng = random.Random(seed)
    clock = lambda: f"{rng.randint(8, 12):02d}:{rng.choice(['00', '30'])}:00"
    return [(rng.choice(["202601", "202609"]), rng.choice(["Staff", "Staff", "Doe, A", "doe, A", None]), rng.choice("MTX"), clock(),
             rng.choice([clock(), clock(), "24:00:00", "00:00:00"]), rng.choice([1, 2, 3, None]), rng.choice(["A", None]),
             rng.choice(["HALL", None]), rng.choice(["101", "0101", None])) for _ in range(rows)]


def test_overlaps_against_all_pairs(spark):
    rows = _meetings(1, 160)
    rows += rows[:20]
    blocks = sorted({r for r in rows if r[1] is not None}, key=repr)
    timed = lambda r: r[2] != "X" and r[4] > r[3]
    meets = lambda a, b: a != b and a[:3] == b[:3] and timed(a) and timed(b) and a[3] < b[4] and b[3] < a[4]
    want = [(*a, any(meets(a, b) for b in blocks)) for a in blocks]
    got = instructor_schedule(spark.createDataFrame(rows, MEETING)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {w[-1] for w in want} == {True, False}


def test_blocks_that_touch_do_not_overlap(spark):
    block = lambda start, end, crn: ("202601", "Doe, A", "M", start, end, crn, "A", "HALL", "1")
    rows = [block("08:00:00", "09:00:00", 1), block("09:00:00", "10:00:00", 2), block("11:00:00", "15:00:00", 3),
            block("11:30:00", "12:00:00", 4), block("12:00:00", "13:00:00", 5), block("16:00:00", "17:00:00", 6), block("16:00:00", "17:00:00", 7)]
    got = {r.crn: r.overlaps for r in instructor_schedule(spark.createDataFrame(rows, MEETING)).collect()}
    assert got == {1: False, 2: False, 3: True, 4: True, 5: True, 6: True, 7: True}


def test_free_and_used_times_fill_the_day(spark):
    rows = _meetings(2, 90) + [("202601", None, "W", "00:00:00", "24:00:00", 1, "A", "HALL", "9")]
    half_hours = lambda start, end: {h for h in range(48) if start <= f"{h // 2:02d}:{h % 2 * 3}0:00" < end}
    used: dict = {}
    for term, _, day, start, end, _, _, building, room in rows:
        if building and room and day != "X" and end > start:
            used.setdefault((term, building, room, day), set()).update(half_hours(start, end))
    free: dict = {}
    for r in free_rooms(spark.createDataFrame(rows, MEETING)).collect():
        span = half_hours(r.free_from, r.free_to)
        own = free.setdefault((r.term_id, r.building, r.room, r.day), set())
        assert span and not own & span and min(span) - 1 not in own and max(span) + 1 not in own
        own |= span
    assert free == {k: set(range(48)) - v for k, v in used.items() if len(v) < 48}


def test_offerings_by_hand(spark):
    rows = [("202609", "CS", "100", "Logic", 1, "A"), ("202609", "CS", "100", "Logic", 1, "A"), ("202601", "CS", "100", None, 1, None),
            ("202601", "CS", "100", "Élan", 1, None), ("202601", "CS", "100", "Zen", None, "B"), ("202601", "CS", "0100", None, None, None),
            ("202601", None, "100", "Lost", 5, "A")]
    got = offering_history(spark.createDataFrame(rows, "term_id string, subject string, number string, title string, crn long, sec string"))
    assert sorted(map(tuple, got.collect())) == [("CS", "0100", ["202601"], [], 0), ("CS", "100", ["202601", "202609"], ["Logic", "Zen", "Élan"], 2)]


def test_fetch_history_by_hand(spark):
    rows = [("a", 1, 10, 200), ("a", 2, 20, 200), ("a", 3, 20, 200), ("a", 3, 20, 200), ("a", 4, 30, 500), ("b", 5, 10, 404)]
    fetches = spark.createDataFrame(rows, "url string, page_id long, at long, http_status int").selectExpr("*", "timestamp_seconds(at) AS fetched_at")
    got = {r.page_id: (r.attempt, r.used) for r in listing_fetch_history(fetches).collect()}
    assert got == {1: (1, False), 2: (2, False), 3: (3, True), 4: (4, False), 5: (1, False)}


def test_course_clashes_against_all_pairs(spark):
    rng = random.Random(4)
    clock = lambda: f"{rng.randint(8, 10):02d}:{rng.choice(['00', '30', '50'])}:00"
    rows = []
    for term, subject, number in [(t, s, n) for t in ("1", "2") for s in ("CS", "cs", None) for n in ("10", "010", "20", "30", "9", None)]:
        for section in range(rng.randint(1, 2)):
            rows += [(term, subject, number, rng.choice([section, section, 7, None]), rng.choice(["A", None]), rng.choice("MMMMMMTTX"),
                      clock(), rng.choice(["11:00:00", "11:00:00", "11:00:00", clock()])) for _ in range(rng.randint(1, 4))]
    rows += rows[:9]
    courses: dict = {}
    for term, subject, number, crn, sec, *meeting in rows:
        if None not in (subject, number, crn):
            week = courses.setdefault((term, subject, number), {}).setdefault((crn, sec), set())
            week |= {tuple(meeting)} if meeting[0] != "X" and meeting[2] > meeting[1] else set()
    meets = lambda a, b: any(m[0] == n[0] and m[1] < n[2] and n[1] < m[2] for m in a for n in b)
    want = [(*a, b[2], len(courses[a]), len(courses[b])) for a in courses for b in courses if a[:2] == b[:2] and a[2] < b[2]
            and all(meets(x, y) for x in courses[a].values() for y in courses[b].values())]
    columns = "term_id string, subject string, number string, crn long, sec string, day string, start_time string, end_time string"
    assert len(want) > 3
    assert sorted(map(tuple, course_clashes(course_weeks(spark.createDataFrame(rows, columns))).collect())) == sorted(want)
