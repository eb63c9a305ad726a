"""The dated history of course entries on made-up listing pages."""

from __future__ import annotations

import datetime as dt
import random

from coursemill.operators.text_history import page_versions, text_history, version_entries

START = dt.datetime(2026, 12, 28)
FETCH = "page_id long, url string, fetched_at timestamp, http_status int, html string"


def _page(*courses):
    cells = "".join(f'<tr><td class="nttitle">CS {number} - Topic</td></tr><tr><td class="ntdefault">{text}</td></tr>' for number, text in courses)
    return f'<table class="datadisplaytable">{cells}</table>'


def _history(spark, rows):
    fetches = spark.createDataFrame(rows, FETCH)
    versions = page_versions(fetches)
    return text_history(version_entries(fetches, versions), versions).collect()


def test_at_any_time_the_history_gives_the_entries_then_in_force(spark):
    rng = random.Random(3)
    kinds = [(("1000", "Old."),), (("1000", "New."), ("2000", "Old.")), (("1000", "Old."), ("1000", "Old."), ("1000", "New.")), ()]
    urls = [f"https://records.example.edu/list?term_in=202601&one_subj=CS&sel_crse_strt={i}" for i in range(3)]
    rows, held = [], {}
    for page_id in range(60):
        url, hour, status, kind = rng.choice(urls), rng.randrange(25), rng.choice([200, 200, 200, 500]), rng.choice([*kinds, None])
        rows.append((page_id, url, START + dt.timedelta(hours=hour), status, None if kind is None else _page(*kind)))
        if status == 200:
            held[url, hour] = set(kind or ())  # a later page id replaces an earlier one of the same time
    found = [((r.number, r.description), r.valid_from, r.valid_to) for r in _history(spark, rows + rows[:10])]
    for hour in range(-1, 26):
        now = START + dt.timedelta(hours=hour)
        standing = [entry for entry, since, until in found if since <= now and (until is None or until > now)]
        latest = [max((h for u, h in held if u == url and h <= hour), default=None) for url in urls]
        assert sorted(standing) == sorted(set().union(*[held[url, h] for url, h in zip(urls, latest) if h is not None]))
    for entry, since, until in found:  # spans are as long as they can be
        assert not any(e == entry and s == until for e, s, _ in found)


def test_wording_that_left_and_came_back_has_two_rows(spark):
    url = "https://records.example.edu/list?term_in=202601&one_subj=CS"
    at = [START + dt.timedelta(days=d) for d in range(6)]
    old, new = _page(("1000", "Old.")), _page(("1000", "New."))
    rows = [(1, url, at[0], 200, old), (2, url, at[1], 200, old), (3, url, at[2], 404, None), (4, url, at[3], 200, new), (5, url, at[4], 200, old)]
    found = sorted((r.valid_from, r.valid_to or at[5], r.term_id, r.subject, r.title, r.description) for r in _history(spark, rows))
    assert found == [(at[0], at[3], "202601", "CS", "Topic", "Old."), (at[3], at[4], "202601", "CS", "Topic", "New."),
                     (at[4], at[5], "202601", "CS", "Topic", "Old.")]
    assert _history(spark, []) == []
