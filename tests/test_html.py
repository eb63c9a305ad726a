"""The HTML tree builder and the page extraction steps on made-up pages."""

from __future__ import annotations

import gc
from html.parser import HTMLParser

import datetime as dt

from pyspark.sql import functions as F

from coursemill.functions.html_tree import Element, TreeBuilder, element_rows, parse_document, read_attributes
from coursemill.operators import discovery, listings

TAGS = frozenset("select option h2 a table td".split())


def _rows(html, ids=frozenset()):
    return list(element_rows(html, TAGS, ids))


def test_implied_elements_shift_positions():
    # html=0, head=1 (implied), body=2, h2=3
    rows = _rows("<html><body><h2>x</h2></body></html>")
    assert rows[0][:3] == (3, "h2", None)
    # tbody is implied between table and tr: table=3, tbody=4, tr=5, td=6
    rows = _rows("<table><tr><td>a</td></tr></table>")
    assert [(r[0], r[1]) for r in rows] == [(3, "table"), (6, "td")]
    assert rows[1][8] == [3]


def test_first_text_and_text_content():
    rows = _rows('<table class="datadisplaytable"><tr><td class="ntdefault">\nLists and\ntrees.<br>3 credits</td>'
                 '<td><b>Bold.</b> tail</td><td> <!-- c -->x</td><td><!-- c -->y</td><td></td></tr></table>')
    tds = [r for r in rows if r[1] == "td"]
    assert [r[6] for r in tds] == ["\nLists and\ntrees.3 credits", "Bold. tail", " x", "y", ""]
    assert [r[7] for r in tds] == ["\nLists and\ntrees.", "Bold.", " ", "", ""]
    assert tds[0][3] == ["ntdefault"]


def test_script_text_is_not_markup_and_entities_decode():
    html = ('<head><script>var s = "</td><td>";</script></head><body>'
            '<select id="s"><option value="a&amp;b">Cells &amp; Life</option><option value=x>Études</select>')
    rows = _rows(html, frozenset({"s"}))
    opts = [r for r in rows if r[1] == "option"]
    assert [(r[5], r[6]) for r in opts] == [("a&b", "Cells & Life"), ("x", "Études")]
    assert all(r[8] == [rows[0][0]] for r in opts)
    assert not [r for r in rows if r[1] == "td"]


def test_unclosed_options_and_cells_close_implicitly():
    rows = _rows("<select><option value=1>One<option value=2>Two</select>"
                 "<table><tr><td>a<td>b<tr><td>c</table>")
    assert [(r[1], r[6]) for r in rows if r[1] in ("option", "td")] == [
        ("option", "One"), ("option", "Two"), ("td", "a"), ("td", "b"), ("td", "c")]


def test_foster_parenting_moves_stray_text_out_of_tables():
    rows = _rows("<table>stray<tr><td>in</td></tr></table>")
    table = [r for r in rows if r[1] == "table"][0]
    assert table[6] == "in"


def test_crlf_is_normalized():
    rows = _rows("<table><tr><td>a\r\nb\rc</td></tr></table>")
    assert rows[-1][6] == "a\nb\nc"


def _fetches(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, url string, fetched_at timestamp, http_status int, html string")


T0 = dt.datetime(2026, 12, 28, 1, 0)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


LIST_URL = "https://records.example.edu/ssb/catalog/course_list?term_in={t}&one_subj={s}&sel_crse_strt=&sel_crse_end=&sel_levl="


def test_terms_latest_page_and_placeholder(spark):
    # Made-up portal pages: a failed fetch, an older and a newer good term list.
    old = '<select id="term_input_id"><option value="None">None</option><option value="1">Old</option></select>'
    new = ('<select id="term_input_id"><option value="None">None</option><option value="202601"> Spring 2026 '
           '</option><option value="">Empty id</option><option value="202506">Summer &amp; 2025</option></select>'
           '<select id="other"><option value="9">Other</option></select>')
    url = LIST_URL.format(t="", s="")
    fetches = _fetches(spark, [(1, url, _at(0), 200, old), (2, url, _at(2), 200, new),
                               (3, url, _at(3), 503, "down"), (2, url, _at(2), 200, new)])
    els = discovery.portal_elements(discovery.good_portal_pages(fetches))
    got = [tuple(r) for r in discovery.terms(els).orderBy("pos").collect()]
    assert got == [(1, "202601", " Spring 2026 "), (2, "", "Empty id"), (3, "202506", "Summer & 2025")]
    assert discovery.latest_term(discovery.terms(els)).collect()[0].id == "202601"


def test_latest_term_fails_without_terms(spark):
    import pytest
    empty = spark.createDataFrame([], "pos int, id string, label string")
    with pytest.raises(Exception):
        discovery.latest_term(empty).collect()


def test_landing_feeds_pick_last_matches(spark):
    pages = [
        (10, "https://d.example.edu/a.html", _at(1), 200,
         "<h2>Current Enrollment Counts Spring 2026 </h2><h2>Archived Enrollment Counts</h2>"
         '<a href="/old.csv">Click here to view in comma-delimited format</a>'
         '<a href="https://x/new.csv">Click here to view in comma-delimited format</a>'),
        (11, "https://d.example.edu/b.html", _at(2), 200, "<h2>Nothing here</h2>"),
        (12, "https://d.example.edu/c.html", _at(3), 404, ""),
        (13, "https://d.example.edu/d.html", _at(4), 200,
         "<h2>Current Enrollment Counts Spring 2026</h2><a>Click here to view in comma-delimited format</a>"),
    ]
    good = discovery.good_portal_pages(_fetches(spark, pages))
    feeds = discovery.landing_feeds(good, discovery.portal_elements(good))
    got = {r.page_id: (r.label, r.feed_url) for r in feeds.collect()}
    assert got == {10: ("Spring 2026", "https://x/new.csv"), 11: ("", ""), 13: ("Spring 2026", "")}
    per_label = {r.label: (r.feed_url, r.page_id) for r in discovery.feed_per_label(feeds).collect()}
    assert per_label == {"Spring 2026": ("", 13), "": ("", 11)}


def test_listing_example(spark):
    # The listing page of the worked example, made up for the test.
    html = """<table class="datadisplaytable">
<tr><td class="ntdefault">Before any title.</td></tr>
<tr><td class="nttitle"><a href="#">CS 2100 - Data Structures</a></td></tr>
<tr><td class="ntdefault">
Lists and
trees.<br>3 credits</td></tr>
<tr><td class="nttitle">CS 021 - Old Number</td></tr>
<tr><td class="ntdefault">Dropped.</td></tr>
<tr><td class="nttitle">CS 3990 - Special Topics</td></tr>
<tr><td class="ntdefault">Topics.</td></tr>
<tr><td class="ntdefault"><b>Topics.</b> Ignored tail.</td></tr>
</table><table class="plaintable"><tr><td class="ntdefault">Return</td></tr></table>"""
    pages = _fetches(spark, [(7, LIST_URL.format(t="202601", s="CS"), _at(0), 200, html)])
    cells = listings.listing_cells(listings.good_listing_pages_html(pages))
    scraped = [(r.subject, r.number, r.description) for r in listings.scraped_courses(cells).orderBy("pos").collect()]
    assert scraped == [("", "", "Before any title."), ("CS", "2100", "Lists and trees."),
                       ("CS", "3990", "Topics."), ("CS", "3990", "Topics.")]
    rejected = [(r.text, r.dropped_bodies) for r in listings.rejected_titles(cells).collect()]
    assert rejected == [("CS 021 - Old Number", 1)]
    carried = [(r.pos, r.valid) for r in listings.carry_title(cells).orderBy("pos").collect()]
    assert carried == [(1, True), (3, True), (5, False), (7, True), (8, True)]
    assert {r.term_id for r in cells.collect()} == {"202601"}


def test_nested_listing_tables_visit_cells_twice(spark):
    html = ('<table class="datadisplaytable"><tr><td class="nttitle">CS 1000 - A</td><td>'
            '<table class="datadisplaytable"><tr><td class="ntdefault">Inner</td></tr></table>'
            '</td></tr></table>')
    pages = _fetches(spark, [(8, LIST_URL.format(t="202601", s="CS"), _at(0), 200, html)])
    cells = listings.listing_cells(listings.good_listing_pages_html(pages))
    kinds = [(r.pos, r.kind, r.text) for r in cells.orderBy("pos").collect()]
    assert [k[1] for k in kinds] == ["title", None, "body", "body"]
    assert kinds[2][2] == kinds[3][2] == "Inner"


def _portal_with_subjects(spark, subject_options):
    # Made-up portal: a term list, one landing page and one subject list.
    term_list = ('<select id="term_input_id"><option value="None">None</option>'
                 '<option value="202601">Spring 2026</option><option value="202509">Fall 2025</option></select>')
    landing = ("<h2>Current Enrollment Counts Spring 2026</h2>"
               '<a href="https://d/counts_202601.csv">Click here to view in comma-delimited format</a>')
    subjects = f'<select id="subj_id">{subject_options}</select>'
    return _fetches(spark, [
        (1, LIST_URL.format(t="", s=""), _at(0), 200, term_list),
        (2, "https://d.example.edu/spring.html", _at(1), 200, landing),
        (3, LIST_URL.format(t="202601", s=""), _at(2), 200, subjects),
        (4, LIST_URL.format(t="202509", s=""), _at(2), 200, '<select id="subj_id"><option value="ZZ">Z</option></select>'),
    ])


def test_requests_pages_and_missing_listings(spark):
    from coursemill.plans.build import CatalogBuild
    portal = _portal_with_subjects(spark, '<option value="CS">Computing</option><option value="CS">Again</option>'
                                          '<option value="MX">Math</option><option value="ART">Art</option>')
    split = LIST_URL.format(t="202601", s="CS").replace("sel_crse_strt=&sel_crse_end=",
                                                         "sel_crse_strt=1000&sel_crse_end=1999")
    course = _fetches(spark, [
        (10, LIST_URL.format(t="202601", s="CS"), _at(3), 200, "<table></table>"),
        (11, split, _at(3), 200, "<table></table>"),
        (12, LIST_URL.format(t="202601", s="MX"), _at(3), 429, ""),
        (12, LIST_URL.format(t="202601", s="MX"), _at(3), 429, ""),
        (13, LIST_URL.format(t="202601", s="MX"), _at(4), 503, "err"),
    ])
    lines = spark.createDataFrame([], "url string, line_no bigint, line string")
    b = CatalogBuild(portal, course, lines)
    assert [(r.term_id, r.pos, r.id) for r in b.subjects.orderBy("pos").collect()] == [
        ("202601", 1, "CS"), ("202601", 2, "CS"), ("202601", 3, "MX"), ("202601", 4, "ART")]
    kinds = sorted((r.kind, r.subject_id) for r in b.page_requests.collect())
    assert kinds == [("listing", "ART"), ("listing", "CS"), ("listing", "CS"), ("listing", "MX"),
                     ("subject_list", None)]
    served = sorted((r.subject_id, r.page_id) for r in b.requested_pages.collect())
    assert served == [("CS", 10), ("CS", 10), ("CS", 11), ("CS", 11)]
    missing = sorted((r.subject_id, r.failed_fetches) for r in b.missing_pages.collect())
    assert missing == [("ART", 0), ("MX", 2)]
    coverage = {(r.pos, r.subject_id): r.pages for r in b.subject_coverage.collect()}
    assert coverage == {(1, "CS"): 2, (2, "CS"): 2, (3, "MX"): 0, (4, "ART"): 0}
    assert [(r.label, r.reason) for r in b.unmatched_feeds.collect()] == []
    terms_cov = {r.term_id: (r.active, r.subjects, r.missing_listings) for r in b.term_coverage.collect()}
    assert terms_cov == {"202601": (True, 4, 2), "202509": (False, 0, 0)}


class StandardTokens(HTMLParser):
    """Drives the tree builder with the tokens of Python's own HTML tokenizer."""

    def __init__(self, text):
        super().__init__(convert_charrefs=True)
        self.builder = TreeBuilder()
        for name in ("decl", "startendtag", "starttag", "endtag", "data", "comment", "pi"):
            setattr(self, f"handle_{name}", getattr(self.builder, f"handle_{name}"))
        self.unknown_decl = self.builder.unknown_decl
        self.feed(text)

    def tree(self):
        self.close()
        self.builder._ensure_body()
        return self.builder.document


def _outline(node):
    found, stack = [], [node]
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            found.append(at)
        elif isinstance(at, Element):
            found.append((at.tag, at.attrs, len(at.children)))
            stack += reversed(at.children)
    return found


def test_elements_match_the_standard_tokenizer(odd_dir, small_dir):
    import duckdb
    snippets = [
        "<p>a < b &amp; c &copy d</p><br/><div/>text",
        "<!DOCTYPE html><html><!-- c --><body><![CDATA[x]]><?pi?><!bogus>t</body></html>",
        '<a href=x title="q\'uote" data-x=\'y\' disabled>L</a><A HREF="Y">U</A>',
        "<script>if (a < b) { document.write('</td>'); }</script><style>p{}</style><td>x",
        "<table><tr><td>1<td>2</tr></table></p></br><select><option>a<option>b</select>",
        "<option value='1'>unterminated <b",
    ]
    con = duckdb.connect()
    pages = [h for d in (odd_dir, small_dir) for t in ("portal_pages", "course_pages", "pages")
             for (h,) in con.execute(f"select html from '{d}/{t}.parquet'").fetchall()]
    for html in snippets + pages:
        own = parse_document(html)
        text = html.replace("\r\n", "\n").replace("\r", "\n") if html else ""
        assert _outline(own) == _outline(StandardTokens(text).tree())


def test_open_link_before_a_table_keeps_the_table():
    html = '<a name="top"><table><tr><td class="t"><a href="x">CS 1000 - A</a><td class="d">text</table>'
    cells = [r for r in element_rows(html, frozenset({"td"}))]
    assert [(r[3], r[6]) for r in cells] == [(["t"], "CS 1000 - A"), (["d"], "text")]


def test_attribute_references_follow_the_standard():
    raw = """href="?a=1&copy=2&section=3&amp;b=&lt;" title='&copy; &copy' x=&#65; y"""
    assert read_attributes(raw) == [("href", "?a=1&copy=2&section=3&b=<"), ("title", "\u00a9 \u00a9"), ("x", "A"), ("y", "")]


def test_select_keeps_only_options():
    rows = _rows('<select id="s"><b>x</b><option value="1">a<div>b</div></option>'
                 '<optgroup><option value="2">c</optgroup><input></select>', frozenset({"s"}))
    assert [(r[0], r[1], r[6]) for r in rows] == [
        (3, "select", "xabc"), (4, "option", "ab"), (6, "option", "c")]


def test_a_parsed_page_is_freed_at_once():
    """Trees with links back would wait for the garbage collector, several large pages at a time."""
    gc.collect()
    gc.disable()
    try:
        assert len(list(element_rows("<table>" + "<tr><td>a<b>c</b>" * 50, frozenset(["td"])))) == 50
        assert not [x for x in gc.get_objects() if isinstance(x, Element)]
    finally:
        gc.enable()
