"""Crawled pages: choosing the usable fetch of each URL and parsing HTML.

``good_pages`` keeps, per URL, the latest successful fetch.  ``elements``
turns page HTML into one row per element of interest, in document order,
with the attributes and texts the extraction steps need.  Parsing is the
only Python on the page path; it runs in ``mapInArrow`` over batches of pages,
one document at a time, after the pages have been spread over the cluster.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursemill.functions import html_tree
from coursemill.functions.text import url_param
from coursemill.session import parallelism

# Executors may not have this package installed: ship the parser by value.
cloudpickle.register_pickle_by_value(html_tree)

ELEMENT_FIELDS = [
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("tag", T.StringType(), False),
    T.StructField("elem_id", T.StringType(), True),
    T.StructField("classes", T.ArrayType(T.StringType(), False), False),
    T.StructField("href", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("text", T.StringType(), False),
    T.StructField("first_text", T.StringType(), False),
    T.StructField("ancestors", T.ArrayType(T.IntegerType(), False), False),
]

ELEMENT_TYPES = [pa.int32(), pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 4, pa.list_(pa.int32())]

# Element kinds the extraction steps look at.
PAGE_ELEMENT_TAGS = ("select", "option", "h2", "a", "table", "td")
# Element rows, and characters of their texts, handed back to Spark at a time.
OUTPUT_ROWS = 4096
OUTPUT_CHARS = 1 << 22


def good_pages(fetches: DataFrame, columns: tuple[str, ...] = ("page_id", "fetched_at"),
               spread: bool = False) -> DataFrame:
    """Latest successful fetch per URL.

    Per url, the row with http_status 200 and the latest fetched_at wins,
    ties going to the larger page_id; rows delivered twice are identical and
    collapse.  A URL without a successful fetch has no row.  Returns ``url``
    plus the requested columns of the winning fetch.

    One aggregation keyed by url.  Without ``spread`` the planner shuffles
    on url after a partial aggregation and may coalesce small outputs.  With
    ``spread`` (used before parsing HTML) the fetches are hash-partitioned by
    url into a fixed number of tasks, at least the cluster's core count, and
    the aggregation reuses that partitioning, so the Python parse that
    follows is never squeezed into a handful of tasks.
    """
    wanted = [c for c in columns if c != "url"]
    best = F.max_by(F.struct(*wanted), F.struct("fetched_at", "page_id")).alias("best")
    ok = fetches.filter(F.col("http_status") == 200)
    if spread:
        ok = ok.repartition(parallelism(fetches.sparkSession), "url")
    return (ok.groupBy("url").agg(best)
            .select("url", *[F.col("best." + c).alias(c) for c in wanted]))


def with_query_params(pages: DataFrame) -> DataFrame:
    """Add the listing parameters ``term_in`` and ``one_subj`` parsed from the url."""
    return (pages.withColumn("term_in", url_param("url", "term_in"))
            .withColumn("one_subj", url_param("url", "one_subj")))


def elements(pages: DataFrame, tags=PAGE_ELEMENT_TAGS, ids=(), keep=("page_id",),
             spread: bool = False, text_tags=None) -> DataFrame:
    """One row per element of the given tags (or ids) of every page.

    ``pages`` needs ``html`` and the ``keep`` columns, which are copied onto
    every element row.  Columns added: pos (0-based preorder index among all
    elements), tag, elem_id, classes, href, value, text (text content),
    first_text (text of the first child node) and ancestors (positions of
    enclosing elements that are also returned).

    Pass pages from ``good_pages(..., spread=True)`` (or set ``spread``) so
    the parse runs in at least as many tasks as the cluster has cores.
    ``text_tags`` limits text building to those tags ('' elsewhere).
    """
    tag_set = frozenset(tags)
    text_set = None if text_tags is None else frozenset(text_tags)
    id_set = frozenset(ids)
    keep = list(keep)
    in_schema = pages.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + ELEMENT_FIELDS)
    names = [f.name for f in out_schema.fields]
    row_builder, types = html_tree.element_rows, ELEMENT_TYPES

    def parse_batches(batches):
        # Spark hands over many pages at once.  Only one is a Python string and a tree at a time, and its rows
        # leave in small pieces, so memory does not grow with the number of pages beyond their own bytes.
        for batch in batches:
            keys, html = batch.select(keep), batch.column(batch.schema.get_field_index("html"))
            owners, rows, size = [], [], 0

            def piece():
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                return pa.RecordBatch.from_arrays([*keys.take(pa.array(owners)).columns, *columns], names)

            for page in range(batch.num_rows):
                for element in row_builder(html[page].as_py(), tag_set, id_set, text_set):
                    owners.append(page)
                    rows.append(element)
                    size += len(element[6]) + len(element[7])
                    if len(rows) >= OUTPUT_ROWS or size >= OUTPUT_CHARS:
                        yield piece()
                        owners, rows, size = [], [], 0
            if rows:
                yield piece()

    source = pages.select(*keep, "html")
    if spread:
        source = source.repartition(parallelism(pages.sparkSession), keep[0])
    return source.mapInArrow(parse_batches, out_schema)
