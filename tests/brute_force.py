"""Straightforward pure-Python versions of the feed load and the catalog.

They follow the written rules one row at a time, with no shared code with
the Spark implementation, and serve as the expected results on small data.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict

CANONICAL = {"subj": "subject", "#": "number", "title": "title", "comp numb": "crn", "sec": "sec",
             "max enrollment": "max_enrollment", "current enrollment": "current_enrollment",
             "start time": "start_raw", "end time": "end_raw", "days": "days", "bldg": "building",
             "room": "room", "instructor": "instructor"}
COLUMNS = list(CANONICAL.values())
INT_LIMITS = {"crn": 2**63, "max_enrollment": 2**31, "current_enrollment": 2**31}
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in (0x1c, 0x1d, 0x1e, 0x1f))


def repair(line: str) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    return re.sub(r'([^,])"([^,])', r"\1\2", line)


def split_strict(s: str):
    """Fields of a strictly quoted CSV record, or None when the quoting is broken."""
    fields, i = [], 0
    while True:
        if i < len(s) and s[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= len(s):
                    return None
                if s[j] == '"':
                    if j + 1 < len(s) and s[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(s[j])
                j += 1
            fields.append(("q", "".join(buf)))
            if j == len(s):
                return fields
            if s[j] != ",":
                return None
            i = j + 1
        else:
            j = s.find(",", i)
            seg = s[i:] if j < 0 else s[i:j]
            if '"' in seg:
                return None
            fields.append(("u", seg))
            if j < 0:
                return fields
            i = j + 1


def split_header(s: str) -> list[str]:
    parts = split_strict(s)
    if parts is None:
        parts = [("u", p) for p in s.split(",")]
    return [v for _, v in parts]


def load_feeds(lines, files: dict[str, str]):
    """(loaded rows, malformed rows) for feed lines given url -> term id."""
    uniq = {}
    for url, line_no, line in lines:
        uniq[(url, line_no)] = line
    by_url = defaultdict(list)
    for (url, n), line in uniq.items():
        by_url[url].append((n, line))
    loaded, bad = [], []
    for url, items in by_url.items():
        if url not in files:
            continue
        term = files[url]
        items.sort()
        header_no, header_raw = items[0]
        header = repair(header_raw)
        names = split_header(header)
        pos = {}
        for i, name in enumerate(names):
            col = CANONICAL.get(name.strip(WS).lower())
            if col and col not in pos:
                pos[col] = i
        for n, raw in items[1:]:
            line = repair(raw)
            if line == "" or line == header:
                continue
            fields = split_strict(line)
            if fields is None:
                bad.append((term, url, n, line, "quote"))
                continue
            if len(fields) != len(names):
                bad.append((term, url, n, line, "field_count"))
                continue
            row = {}
            for col in COLUMNS:
                v = fields[pos[col]][1] if col in pos else None
                row[col] = None if v in (None, "") else v
            broken = False
            for col, limit in INT_LIMITS.items():
                v = row[col]
                if v is None:
                    continue
                if not re.fullmatch(r"[+-]?[0-9]+", v) or not (-limit <= int(v) < limit):
                    broken = True
                else:
                    row[col] = int(v)
            if broken:
                bad.append((term, url, n, line, "integer"))
                continue
            loaded.append(dict(term_id=term, url=url, line_no=n, **row))
    return loaded, bad


def clock(raw):
    if raw is None:
        return "00:00:00"
    v = raw.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?", v)
    if m and int(m.group(1)) <= 23 and int(m.group(2)) <= 59 and (m.group(3) is None or int(m.group(3)) <= 59):
        return f"{int(m.group(1)):02d}:{m.group(2)}:{m.group(3) or '00'}"
    if v in ("24:00", "24:00:00"):
        return "24:00:00"
    return "00:00:00"


def codes(days):
    v = (days or "").replace(" ", "")
    return list(v) if v else ["X"]


def _key(v):
    return (v is not None, v if v is not None else "")


def _sort_key(block):
    return tuple(_key(v) for v in block)


def catalog_documents(rows, descriptions):
    """Catalog documents as comparable values: (term, subject, number, title, description, sections).

    Sections are a sorted tuple of (crn, sec, days) with days and blocks in
    a canonical order; ids are left out (their values are open).
    """
    courses = {(r["term_id"], r["subject"], r["number"], r["title"]) for r in rows}
    sections = {(r["term_id"], r["subject"], r["number"], r["title"], r["crn"], r["sec"],
                 r["max_enrollment"], r["current_enrollment"]) for r in rows}
    blocks = defaultdict(set)
    for r in rows:
        if r["crn"] is None or r["sec"] is None:
            continue
        for d in codes(r["days"]):
            blocks[(r["term_id"], r["crn"], r["sec"])].add(
                (r["crn"], r["sec"], r["building"], r["room"], r["instructor"], clock(r["start_raw"]),
                 clock(r["end_raw"]), d))
    schedule = {}
    for s in sections:
        term, subj, num, title, crn, sec = s[:6]
        found = blocks.get((term, crn, sec)) if crn is not None and sec is not None else None
        if not found:
            days = ((None, ((None,) * 7,)),)
        else:
            per_day = defaultdict(list)
            for b in found:
                per_day[b[7]].append(b[:7])
            days = tuple(sorted(((d, tuple(sorted(bs, key=_sort_key))) for d, bs in per_day.items()),
                                key=lambda x: _key(x[0])))
        schedule[s] = (crn, sec, days)
    by_course = defaultdict(list)
    for s, sched in schedule.items():
        if None in s[1:4]:
            continue
        by_course[s[:4]].append(sched)
    desc_rows = defaultdict(list)
    for d in descriptions:
        desc_rows[(d["term_id"], d["subject"], d["number"])].append(d["description"])
    docs = Counter()
    for c in courses:
        term, subj, num, title = c
        matched = desc_rows.get((term, subj, num), []) if subj is not None and num is not None else []
        groups = Counter(matched) if matched else Counter({"": 1})
        for desc, k in groups.items():
            secs = by_course.get(c)
            if secs:
                listed = tuple(sorted(secs * k, key=repr))
            else:
                listed = ((None, None, ()),)
            docs[(term, subj, num, title, desc, listed)] += 1
    return docs


def spark_documents(catalog_rows):
    """The same comparable form, read from Spark's course_json."""
    docs = Counter()
    for r in catalog_rows:
        d = json.loads(r.course_json)
        secs = []
        for s in d["sections"]:
            days = tuple((day["day"], tuple(tuple(b[f] for f in ("crn", "sec", "building", "room", "instructor",
                                                                   "start_time", "end_time"))
                                             for b in day["blocks"])) for day in s["days"])
            secs.append((s["crn"], s["sec"], days))
        docs[(r.term_id, d["subject"], d["number"], d["title"], d["description"], tuple(sorted(secs, key=repr)))] += 1
    return docs


def md5_uuid(*parts) -> str:
    h = hashlib.md5(json.dumps(list(parts)).encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
