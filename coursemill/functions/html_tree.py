"""Turn one HTML document into element rows.

A compact tree builder that follows the parts of the WHATWG
tree-construction rules crawled portal and listing pages depend on.  Tokens
come from one compiled regular expression over the document.  Tree rules:

* ``html``, ``head`` and ``body`` are always created, implied when missing;
* ``tbody`` is implied for rows placed directly in a table, ``tr`` for cells
  placed directly in a table section;
* a new ``td``/``th`` closes the open cell, a new ``tr`` the open row, a new
  ``option`` the open option, block elements close an open ``p``, ``li``
  closes ``li``; inside a ``select`` only options, groups and scripts make
  elements (other tags are dropped, their text kept);
* void elements never take children; end tags with no open element are
  ignored, and an end tag never closes across a structural element;
* script and style bodies are text, never elements;
* text and stray elements inside table structure are moved in front of the
  table (foster parenting);
* CR LF and lone CR become LF before parsing, as the standard requires.

It is a per-document helper run inside Spark tasks; the DataFrame plumbing is
in ``coursemill.sources.pages``.
"""

from __future__ import annotations

import re
from functools import partial
from html import unescape
from html.entities import html5

VOID_TAGS = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param "
    "source track wbr".split())
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes script style template title".split())
RAW_TEXT_TAGS = frozenset("script style".split())
TEXT_ONLY_TAGS = frozenset("script style title textarea xmp iframe noembed noframes".split())
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre listing "
    "section summary ul li dd dt plaintext xmp".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_CONTEXT = frozenset("table tbody thead tfoot tr".split())
TABLE_SECTIONS = frozenset("tbody thead tfoot".split())
TABLE_PARTS = frozenset("caption colgroup col tbody thead tfoot tr td th table".split())
NOT_FOSTERED = TABLE_PARTS | frozenset("script style template form".split())
# Elements an unrelated end tag may not close across.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button "
    "caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
    "footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img "
    "input keygen li link listing main marquee menu meta nav noembed noframes noscript "
    "object ol p param plaintext pre script section select source style summary table "
    "tbody td template textarea tfoot th thead title tr track ul wbr xmp".split())
SCOPE_LIMITS = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE_LIMITS = SCOPE_LIMITS | {"button"}
LIST_SCOPE_LIMITS = SCOPE_LIMITS | {"ol", "ul"}
TABLE_SCOPE_LIMITS = frozenset("html table template".split())
CELLS = frozenset("td th caption".split())

_ASCII_WS = re.compile(r"[\t\n\f\r ]+")
_LEADING_WS = re.compile(r"\A[\t\n\f\r ]*")

# One pass over the markup: comments, CDATA, declarations, processing
# instructions, end tags and start tags (with their raw attribute text).
# Anything else, including a "<" that starts none of these, is text.
_TOKEN = re.compile(r"""
    <!--(?P<comment>.*?)(?:-->|\Z)
  | <!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)
  | <!(?P<decl>[^>]*)>
  | <\?(?P<pi>[^>]*)>
  | </(?P<end>[a-zA-Z][^\t\n\f\r />]*)[^>]*>
  | <(?P<start>[a-zA-Z][^\t\n\f\r />]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>
""", re.S | re.X)
# An attribute by the HTML standard: a name, and after "=" a quoted or bare value.
_ATTRIBUTE = re.compile(r"""(?P<name>[^\s/>][^\s/>=]*)(?:\s*=\s*(?:"(?P<double>[^"]*)"|'(?P<single>[^']*)'|(?P<bare>[^\s>]+)))?""", re.A)
# In attributes a named character without ";" stays text if "=", a letter or a digit follows.
_REFERENCE = re.compile(r"&(?:#\w+;?|(?P<name>[a-zA-Z][a-zA-Z0-9]*+;?)(?P<equals>=?))")
_RAW_END = {tag: re.compile(r"</%s(?=[\t\n\r\f />])" % tag, re.I) for tag in RAW_TEXT_TAGS}


def _decoded(match: re.Match) -> str:
    name = match["name"]
    if name is None:
        return unescape(match[0])
    return html5[name] + match["equals"] if name in html5 and (name[-1] == ";" or not match["equals"]) else match[0]


def read_attributes(raw: str) -> list[tuple[str, str]]:
    """Names (lower case) and decoded values of a start tag's attribute text."""
    return [(m["name"].lower(), _REFERENCE.sub(_decoded, m["double"] or m["single"] or m["bare"] or ""))
            for m in _ATTRIBUTE.finditer(raw)]


def _merge_attributes(pairs) -> dict[str, str]:
    """Attribute dict from (name, value) pairs: the first of a repeated name wins."""
    merged: dict[str, str] = {}
    for name, value in pairs:
        if name not in merged:
            merged[name] = "" if value is None else value
    return merged


class Element:
    __slots__ = ("tag", "_attrs", "children", "parent")

    def __init__(self, tag: str, attrs=None):
        self.tag = tag
        # A dict, or a zero-argument callable producing the (name, value)
        # pairs: attributes are only parsed for elements that are read.
        self._attrs = attrs if attrs is not None else {}
        self.children: list = []
        self.parent: Element | None = None

    @property
    def attrs(self) -> dict[str, str]:
        if not isinstance(self._attrs, dict):
            self._attrs = _merge_attributes(self._attrs())
        return self._attrs

    def append(self, node) -> None:
        if isinstance(node, str):
            if self.children and isinstance(self.children[-1], str):
                self.children[-1] += node
            else:
                self.children.append(node)
            return
        node.parent = self
        self.children.append(node)

    def insert_before(self, node, ref) -> None:
        idx = self.children.index(ref)
        if isinstance(node, str):
            if idx > 0 and isinstance(self.children[idx - 1], str):
                self.children[idx - 1] += node
            else:
                self.children.insert(idx, node)
            return
        node.parent = self
        self.children.insert(idx, node)


class Comment:
    __slots__ = ("data", "parent")

    def __init__(self, data: str):
        self.data = data


class TreeBuilder:
    def __init__(self):
        self.document = Element("#document")
        self.html: Element | None = None
        self.head: Element | None = None
        self.body: Element | None = None
        self.stack: list[Element] = []
        self.mode = "before_html"
        self.quirks = True
        self.skip_newline = False

    # ----- helpers -------------------------------------------------------
    @property
    def current(self) -> Element:
        return self.stack[-1] if self.stack else self.document

    def _ensure_html(self, attrs=None) -> None:
        if self.html is None:
            self.html = Element("html", attrs)
            self.document.append(self.html)
            self.stack = [self.html]
            self.mode = "before_head"

    def _ensure_head(self) -> None:
        self._ensure_html()
        if self.mode == "before_head":
            self.head = Element("head")
            self.html.append(self.head)
            self.stack.append(self.head)
            self.mode = "in_head"

    def _leave_head(self) -> None:
        self._ensure_head()
        if self.mode == "in_head":
            while self.stack and self.stack[-1] is not self.html:
                if self.stack.pop() is self.head:
                    break
            self.mode = "after_head"

    def _ensure_body(self, attrs=None) -> None:
        self._leave_head()
        if self.mode == "after_head":
            self.body = Element("body", attrs)
            self.html.append(self.body)
            self.stack.append(self.body)
            self.mode = "in_body"

    def _in_scope(self, tag: str, limits) -> bool:
        for node in reversed(self.stack):
            if node.tag == tag:
                return True
            if node.tag in limits:
                return False
        return False

    def _pop_until(self, tags) -> None:
        while self.stack:
            node = self.stack[-1]
            if node.tag in ("html", "body") and node.tag not in tags:
                return
            self.stack.pop()
            if node.tag in tags:
                return

    def _pop_to_context(self, tags) -> None:
        while self.stack and self.stack[-1].tag not in tags and self.stack[-1].tag != "html":
            self.stack.pop()

    def _table_context(self) -> str:
        """Nearest table-structure element on the stack, or ``body`` when none."""
        for node in reversed(self.stack):
            if node.tag in ("td", "th", "tr", "tbody", "thead", "tfoot", "table", "caption"):
                return node.tag
            if node.tag in ("html", "template"):
                break
        return "body"

    def _foster_target(self):
        for node in reversed(self.stack):
            if node.tag == "table":
                if node.parent is not None:
                    return node.parent, node
                break
        return None, None

    def _insert(self, node) -> None:
        parent = self.current
        if parent.tag in TABLE_CONTEXT:
            is_ws_text = isinstance(node, str) and not node.strip("\t\n\f\r ")
            fostered = (isinstance(node, str) and not is_ws_text) or (
                isinstance(node, Element) and node.tag not in NOT_FOSTERED)
            if fostered:
                target, ref = self._foster_target()
                if target is not None:
                    target.insert_before(node, ref)
                    return
        parent.append(node)

    def _open(self, tag: str, attrs: dict) -> Element:
        el = Element(tag, attrs)
        self._insert(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)
        return el

    # ----- tokenizer callbacks ---------------------------------------------
    def handle_decl(self, decl: str) -> None:
        if decl.lower().startswith("doctype") and self.html is None:
            self.quirks = decl.strip().lower() != "doctype html"

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag in RAW_TEXT_TAGS and self.stack and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_starttag(self, tag, attrs) -> None:
        merged = attrs if callable(attrs) else _merge_attributes(attrs)
        self.skip_newline = False
        if tag == "html":
            if self.html is None:
                self._ensure_html(merged)
            return
        self._ensure_html()
        if self.mode == "before_head":
            if tag == "head":
                self._ensure_head()
                return
            self._ensure_head()
        if self.mode == "in_head":
            if tag in HEAD_TAGS:
                self._open(tag, merged)
                return
            if tag == "head":
                return
            self._leave_head()
        if self.mode == "after_head":
            if tag == "body":
                self._ensure_body(merged)
                return
            if tag in HEAD_TAGS:
                el = Element(tag, merged)
                self.head.append(el)
                if tag not in VOID_TAGS:
                    self.stack.append(el)
                return
            self._ensure_body()
        self._body_start(tag, merged)

    def _in_select(self) -> bool:
        for node in reversed(self.stack):
            if node.tag == "select":
                return True
            if node.tag in ("td", "th", "table", "html", "template"):
                return False
        return False

    def _select_start(self, tag: str, attrs) -> None:
        """Start tags inside a select: only options, groups and scripts count."""
        if tag in ("option", "optgroup", "hr"):
            if self.current.tag == "option":
                self.stack.pop()
            if tag != "option" and self.current.tag == "optgroup":
                self.stack.pop()
            self._open(tag, attrs)
        elif tag == "select":
            self._pop_until({"select"})
        elif tag in ("input", "keygen", "textarea"):
            self._pop_until({"select"})
            self._body_start(tag, attrs)
        elif tag in ("script", "template", "style"):
            self._open(tag, attrs)

    def _select_end(self, tag: str) -> None:
        if tag == "option" and self.current.tag == "option":
            self.stack.pop()
        elif tag == "optgroup":
            if (self.current.tag == "option" and len(self.stack) > 1
                    and self.stack[-2].tag == "optgroup"):
                self.stack.pop()
            if self.current.tag == "optgroup":
                self.stack.pop()
        elif tag == "select":
            self._pop_until({"select"})

    def _body_start(self, tag: str, attrs: dict) -> None:
        if tag in ("body", "head", "html"):
            return
        if self._in_select():
            self._select_start(tag, attrs)
            return
        if tag in CLOSES_P or (tag == "table" and not self.quirks):
            if self._in_scope("p", BUTTON_SCOPE_LIMITS):
                self._pop_until({"p"})
        if tag in HEADINGS and self.current.tag in HEADINGS:
            self.stack.pop()
        if tag == "li" and self._in_scope("li", LIST_SCOPE_LIMITS):
            self._pop_until({"li"})
        if tag in ("dd", "dt"):
            for node in reversed(self.stack):
                if node.tag in ("dd", "dt"):
                    self._pop_until({node.tag})
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
        if tag in ("option", "optgroup") and self.current.tag == "option":
            self.stack.pop()
        if tag == "optgroup" and self.current.tag == "optgroup":
            self.stack.pop()
        if tag == "a" and self._in_scope("a", CELLS):  # a link left open outside a cell does not end the cell
            self._pop_until({"a"})
        if tag in TABLE_PARTS:
            context = self._table_context()
            if context in ("td", "th") and tag != "table":
                # A new row part ends the open cell first.
                self._pop_until({context})
                context = self._table_context()
            if context == "body":
                if tag != "table":
                    return  # row parts outside any table are ignored
            elif context in ("td", "th"):
                pass  # a table inside a cell nests
            elif tag == "table":
                self._pop_until({"table"})
            elif tag in TABLE_SECTIONS or tag in ("caption", "colgroup"):
                self._pop_to_context({"table"})
            elif tag == "col":
                self._pop_to_context({"table", "colgroup"})
                if self.current.tag == "table":
                    self._open("colgroup", {})
            elif tag == "tr":
                self._pop_to_context({"table", "tbody", "thead", "tfoot"})
                if self.current.tag == "table":
                    self._open("tbody", {})
            elif tag in ("td", "th"):
                self._pop_to_context({"table", "tbody", "thead", "tfoot", "tr"})
                if self.current.tag == "table":
                    self._open("tbody", {})
                if self.current.tag in TABLE_SECTIONS:
                    self._open("tr", {})
        self._open(tag, attrs)
        if tag in ("pre", "listing", "textarea"):
            self.skip_newline = True

    def handle_endtag(self, tag) -> None:
        self.skip_newline = False
        if self.stack and self.stack[-1].tag in TEXT_ONLY_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()
            return
        if self.mode == "before_html":
            if tag not in ("head", "body", "html", "br"):
                return
            self._ensure_html()
        if self.mode == "before_head":
            if tag not in ("head", "body", "html", "br"):
                return
            self._ensure_head()
        if self.mode == "in_head":
            if tag == "head":
                self._leave_head()
                return
            if tag not in ("body", "html", "br"):
                return
            self._leave_head()
        if self.mode == "after_head":
            if tag not in ("body", "html", "br"):
                return
            self._ensure_body()
        if tag in ("body", "html"):
            return
        if self._in_select():
            self._select_end(tag)
            return
        if tag == "br":
            self._body_start("br", {})
            return
        if tag == "p" and not self._in_scope("p", BUTTON_SCOPE_LIMITS):
            self._open("p", {})
            self.stack.pop()
            return
        if tag in ("td", "th", "tr", "table", "tbody", "thead", "tfoot", "caption", "colgroup"):
            if self._in_scope(tag, TABLE_SCOPE_LIMITS):
                self._pop_until({tag})
            return
        for node in reversed(self.stack):
            if node.tag == tag:
                self._pop_until({tag})
                return
            if node.tag in SPECIAL:
                return

    def handle_data(self, data: str) -> None:
        if not data:
            return
        if self.skip_newline:
            self.skip_newline = False
            if data.startswith("\n"):
                data = data[1:]
                if not data:
                    return
        if self.stack and self.stack[-1].tag in TEXT_ONLY_TAGS:
            self.stack[-1].append(data)
            return
        if self.mode in ("before_html", "before_head"):
            data = _LEADING_WS.sub("", data, count=1)
            if not data:
                return
            self._ensure_head()
        if self.mode == "in_head":
            lead = _LEADING_WS.match(data).group(0)
            if lead:
                self.head.append(lead)
                data = data[len(lead):]
            if not data:
                return
            self._leave_head()
        if self.mode == "after_head":
            lead = _LEADING_WS.match(data).group(0)
            if lead:
                self.html.append(lead)
                data = data[len(lead):]
            if not data:
                return
            self._ensure_body()
        self._insert(data)

    def handle_comment(self, data: str) -> None:
        node = Comment(data)
        if self.html is None:
            self.document.append(node)
        else:
            self.current.append(node)

    def handle_pi(self, data: str) -> None:
        self.handle_comment(data)

    def unknown_decl(self, data: str) -> None:
        self.handle_comment(data)

    # ----- tokenizer ---------------------------------------------------------
    def feed_document(self, text: str) -> Element:
        """Tokenize a whole document and build its tree."""
        pos, n = 0, len(text)
        while pos < n:
            m = _TOKEN.search(text, pos)
            if m is None:
                self.handle_data(unescape(text[pos:]))
                break
            if m.start() > pos:
                self.handle_data(unescape(text[pos:m.start()]))
            kind = m.lastgroup
            if kind == "comment":
                self.handle_comment(m.group("comment"))
            elif kind == "cdata":
                self.unknown_decl("CDATA[" + m.group("cdata"))
            elif kind == "decl":
                decl = m.group("decl")
                if decl[:7].lower() == "doctype":
                    self.handle_decl(decl)
                else:
                    self.handle_comment(decl)
            elif kind == "pi":
                self.handle_pi(m.group("pi"))
            elif kind == "end":
                self.handle_endtag(m.group("end").lower())
            else:
                tag = m.group("start").lower()
                raw = m.group("attrs")
                attrs = partial(read_attributes, raw) if raw else []
                if raw.endswith("/"):
                    self.handle_startendtag(tag, attrs)
                else:
                    self.handle_starttag(tag, attrs)
                    if tag in RAW_TEXT_TAGS:
                        end = _RAW_END[tag].search(text, m.end())
                        stop = end.start() if end else n
                        if stop > m.end():
                            self.handle_data(text[m.end():stop])
                        if end is None:
                            pos = n
                            continue
                        close = text.find(">", end.end())
                        self.handle_endtag(tag)
                        pos = n if close < 0 else close + 1
                        continue
            pos = m.end()
        self._ensure_body()
        return self.document


def parse_document(html: str | None) -> Element:
    """Build the element tree of one document."""
    return TreeBuilder().feed_document((html or "").replace("\r\n", "\n").replace("\r", "\n"))


def text_content(node) -> str:
    """Concatenation of all descendant text nodes, in document order."""
    if isinstance(node, str):
        return node
    if isinstance(node, Comment):
        return ""
    parts: list[str] = []
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                parts.append(child)
            elif isinstance(child, Element):
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return "".join(parts)


def first_child_text(el: Element) -> str:
    """Text of the first child node: a text node's data or an element's text."""
    if not el.children:
        return ""
    return text_content(el.children[0])


def element_rows(html: str | None, tags: frozenset[str], ids: frozenset[str] = frozenset(),
                 text_tags: frozenset[str] | None = None):
    """Yield one tuple per element whose tag is in ``tags`` or whose id is in ``ids``.

    Tuple: (pos, tag, elem_id, classes, href, value, text, first_text, ancestors)
    where pos is the 0-based preorder index among all elements and ancestors
    lists the positions of enclosing elements that are themselves yielded.
    When ``text_tags`` is given, texts are only built for those tags and are
    '' for the others (a listing table's text is its whole page).
    """
    root = parse_document(html)
    pos = -1
    stack: list[tuple[Element, tuple[int, ...]]] = [(c, ()) for c in reversed(root.children)
                                                      if isinstance(c, Element)]
    while stack:
        el, ancestors = stack.pop()
        el.parent = None  # without links back, the tree is freed as soon as the last row is out
        pos += 1
        elem_id = el.attrs.get("id")
        wanted = el.tag in tags or (elem_id is not None and elem_id in ids)
        inner = ancestors + (pos,) if wanted else ancestors
        if wanted:
            cls = el.attrs.get("class")
            classes = [c for c in _ASCII_WS.split(cls) if c] if cls else []
            with_text = text_tags is None or el.tag in text_tags
            yield (pos, el.tag, elem_id, classes, el.attrs.get("href"), el.attrs.get("value"),
                   text_content(el) if with_text else "",
                   first_child_text(el) if with_text else "", list(ancestors))
        for child in reversed(el.children):
            if isinstance(child, Element):
                stack.append((child, inner))
