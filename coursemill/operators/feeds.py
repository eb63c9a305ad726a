"""Loading the raw enrollment feeds.

A feed file is one ``url`` of the line table.  Its header is the line with
the smallest ``line_no``; rows delivered twice are identical and collapse.
Loading a file means: repair stray quotes line by line (header included),
map the header's fields to the thirteen canonical columns, then parse every
other non-blank line as a strict CSV record.  Lines that break the quoting
rule, have the wrong field count or hold a non-integer where an integer
belongs are quarantined with a reason instead of being dropped silently.

Scale notes: the only wide shuffle is the de-duplication on
(url, line_no), which spreads even a file holding a third of all lines.  The
per-file header layout is one row per active feed file (bounded by the
portal's landing pages) and is broadcast to the parse, so a hot file never
funnels into one task.  All parsing is regular-expression work on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.session import parallelism

from coursemill.functions.text import (
    csv_fields,
    csv_fields_cover,
    csv_fields_lenient,
    csv_unquote,
    csv_values,
    is_integer_text,
    repair_quotes,
    strip_trailing_cr,
    time_of_day,
    unicode_trim,
)

# Header text of each canonical enrollment column, as the feeds name them
# (matched case-insensitively after trimming).
CANONICAL_COLUMNS = [
    ("Subj", "subject"),
    ("#", "number"),
    ("Title", "title"),
    ("Comp Numb", "crn"),
    ("Sec", "sec"),
    ("Max Enrollment", "max_enrollment"),
    ("Current Enrollment", "current_enrollment"),
    ("Start Time", "start_raw"),
    ("End Time", "end_raw"),
    ("Days", "days"),
    ("Bldg", "building"),
    ("Room", "room"),
    ("Instructor", "instructor"),
]
COLUMN_NAMES = [name for _, name in CANONICAL_COLUMNS]
INTEGER_TYPES = {"crn": "bigint", "max_enrollment": "int", "current_enrollment": "int"}

ENROLLMENT_COLUMNS = ["term_id", "url", "line_no"] + COLUMN_NAMES


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Collapse rows delivered twice: one row per (url, line_no).

    Copies are identical in every column, so a plain distinct does it with a
    hash aggregation keyed on the whole row.  The lines are hash-partitioned
    on (url, line_no) into a fixed number of tasks first: that spreads even a
    file holding a third of all lines, and the CPU-bound parsing that follows
    keeps the cluster's full parallelism instead of being coalesced into a
    few tasks because the text is small in bytes.  Copies are rare, so a
    partial aggregation before the shuffle would save nothing.
    """
    n = parallelism(lines.sparkSession)
    return lines.select("url", "line_no", "line").repartition(n, "url", "line_no").distinct()


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Every distinct feed line with stray quotes repaired (header included)."""
    return distinct_lines(lines).select("url", "line_no", repair_quotes("line").alias("line"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Header of each feed file: its line with the smallest line_no, raw.

    The smallest line number per file is a fixed-width aggregate (no sort);
    the header text is then picked with a join on one row per file, a dozen
    however many lines they hold: broadcast, so no line is shuffled for it.
    """
    first = lines.groupBy("url").agg(F.min("line_no").alias("header_no"))
    # Copies of the header line are identical rows, so a plain distinct (a
    # hash aggregation on the keys) collapses them.
    return (lines.withColumnRenamed("line_no", "header_no")
            .join(F.broadcast(first), ["url", "header_no"], "left_semi")
            .select("url", "header_no", F.col("line").alias("header_raw"))
            .distinct())


def _canonical_lookup() -> F.Column:
    pairs = []
    for header, name in CANONICAL_COLUMNS:
        pairs += [F.lit(header.lower()), F.lit(name)]
    return F.create_map(*pairs)


def header_fields(headers: DataFrame) -> DataFrame:
    """One row per header field: position, name as written, canonical column."""
    lookup = _canonical_lookup()
    return (headers.select("url", F.posexplode(csv_fields_lenient(repair_quotes("header_raw"))))
            .select("url", (F.col("pos") + 1).cast("int").alias("position"),
                    csv_unquote(F.col("col")).alias("name"))
            .withColumn("column", F.try_element_at(lookup, F.lower(unicode_trim("name")))))


def feed_headers(lines: DataFrame) -> DataFrame:
    """Header fields of every feed file mapped to the canonical columns."""
    return header_fields(file_headers(lines))


def header_layout(headers: DataFrame) -> DataFrame:
    """Per file: field count of the header and the position of each canonical column."""
    fields = header_fields(headers)
    positions = [F.min(F.when(F.col("column") == name, F.col("position"))).alias("p_" + name)
                 for name in COLUMN_NAMES]
    counts = fields.groupBy("url").agg(F.count(F.lit(1)).alias("n_fields"), *positions)
    return headers.select("url", "header_no", repair_quotes("header_raw").alias("header")) \
        .join(counts, "url")


def active_feed_files(active: DataFrame) -> DataFrame:
    """Feed file url and term id of every active term (portal-sized)."""
    return active.select("term_id", F.col("feed_url").alias("url")).distinct()


def _data_lines(lines: DataFrame, active: DataFrame) -> DataFrame:
    """Repaired data lines of the active feeds, split once into text values.

    Columns: term_id, url, line_no, line (repaired), well (quoting valid),
    n_found and n_fields (field counts of the line and of its header) and the
    thirteen canonical columns as text (meaningful only when well-formed).
    The split happens in its own projection so every value reads the same
    field array instead of re-running the expression per column.
    """
    files = active_feed_files(active)
    wanted = lines.join(F.broadcast(files.select("url").distinct()), "url", "left_semi")
    uniq = distinct_lines(wanted)
    # Headers come from the raw lines: the smallest line number needs no
    # de-duplication, and copies of the header line are identical.
    layout = F.broadcast(header_layout(file_headers(wanted)).join(files, "url"))
    repaired = uniq.select("url", "line_no", repair_quotes("line").alias("line"))
    positions = [F.col("p_" + n) for n in COLUMN_NAMES]
    # Blank lines are dropped after the parse (see parse_feed_lines) and the
    # header tests are null-safe: a blank test or a null-intolerant
    # comparison here would make the optimizer push a filter (with the
    # repair inlined) below the de-duplication, so this branch would stop
    # sharing its shuffle with the header branch and repair every line twice.
    is_header = F.col("line_no").eqNullSafe(F.col("header_no")) | F.col("line").eqNullSafe(F.col("header"))
    split = (repaired.join(layout, "url")
             .filter(~is_header)
             .select("term_id", "url", "line_no", "line", "n_fields", *positions,
                     csv_fields("line").alias("fields")))
    cleaned = split.select("term_id", "url", "line_no", "line", "n_fields", *positions,
                           csv_fields_cover("fields", "line").alias("well"),
                           F.size("fields").alias("n_found"), csv_values("fields").alias("vals"))
    return cleaned.select("term_id", "url", "line_no", "line", "n_fields", "well", "n_found",
                          *[F.get(F.col("vals"), F.col("p_" + n) - 1).alias(n) for n in COLUMN_NAMES])


def parse_feed_lines(lines: DataFrame, active: DataFrame) -> DataFrame:
    """Parse every data line of the active feeds; ``reason`` marks malformed ones.

    Returns term_id, url, line_no, the repaired line (NULL for a loaded one,
    whose text the typed columns hold), reason (NULL for a loaded line, else
    ``quote``, ``field_count`` or ``integer``) and the thirteen typed columns
    (NULL on malformed lines).
    """
    data = _data_lines(lines, active)
    bad_int = None
    for name, sql_type in INTEGER_TYPES.items():
        bad = F.col(name).isNotNull() & ~is_integer_text(name, sql_type)
        bad_int = bad if bad_int is None else (bad_int | bad)
    reason = (F.when(~F.col("well"), F.lit("quote"))
              .when(F.col("n_found") != F.col("n_fields"), F.lit("field_count"))
              .when(bad_int, F.lit("integer")))
    # The reason gets a projection of its own: a generator works out every expression anew wherever it
    # occurs, and each typed column asks for the reason.
    data = data.select("term_id", "url", "line_no", "line", *COLUMN_NAMES, reason.alias("why"))
    ok = F.col("why").isNull()
    typed = [F.when(ok, F.col(n).try_cast(INTEGER_TYPES[n]) if n in INTEGER_TYPES else F.col(n)).alias(n)
             for n in COLUMN_NAMES]
    # The parse result comes out of a generator: filters on its columns
    # (blank lines, loaded versus quarantined) stay above it instead of being
    # pushed down with the whole parse inlined into the join and the scan.
    result = F.inline(F.array(F.struct((F.col("line") == "").alias("blank"), F.col("why").alias("reason"),
                                       *typed)))
    return (data.select("term_id", "url", "line_no", F.when(~ok, F.col("line")).alias("line"), result)
            .filter(~F.col("blank")).drop("blank"))


def enrollment(parsed: DataFrame) -> DataFrame:
    """Loaded enrollment rows: one per well-formed data line."""
    return parsed.filter(F.col("reason").isNull()).select(*ENROLLMENT_COLUMNS)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined data lines with the reason they could not be loaded."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select("term_id", "url", "line_no", "line", "reason"))


def duplicate_feed_lines(lines: DataFrame) -> DataFrame:
    """Per file: redelivered rows, repeated data lines and repeated header lines."""
    redelivered = (lines.groupBy("url")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct("line_no", "line").alias("distinct_rows")))
    uniq = distinct_lines(lines).select("url", "line_no", strip_trailing_cr("line").alias("text"))
    headers = (uniq.groupBy("url").agg(F.min_by(F.struct("line_no", "text"), "line_no").alias("h"))
               .select("url", F.col("h.line_no").alias("header_no"), F.col("h.text").alias("header")))
    # One small row per feed file, a dozen however many lines they hold.
    tagged = uniq.join(F.broadcast(headers), "url").filter(F.col("line_no") != F.col("header_no"))
    is_header = F.col("text") == F.col("header")
    header_copies = tagged.groupBy("url").agg(F.sum(F.when(is_header, 1).otherwise(0)).alias("repeated_headers"))
    repeats = (tagged.filter(~is_header & (F.col("text") != ""))
               .groupBy("url", "text").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("url").agg(F.sum(F.col("n") - 1).alias("repeated_lines")))
    zero = F.lit(0).cast("long")
    return (redelivered.join(header_copies, "url", "left").join(repeats, "url", "left")
            .select("url", (F.col("rows") - F.col("distinct_rows")).cast("long").alias("redelivered"),
                    F.coalesce(F.col("repeated_lines"), zero).cast("long").alias("repeated_lines"),
                    F.coalesce(F.col("repeated_headers"), zero).cast("long").alias("repeated_headers")))


# ------------------------------------------------------ typed inference ----

def _looks_integer(c: F.Column) -> F.Column:
    return c.rlike(r"\A[+-]?[0-9]+\z") & c.try_cast("bigint").isNotNull()


def _looks_decimal(c: F.Column) -> F.Column:
    return c.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")


def _looks_time(c: F.Column) -> F.Column:
    return c.rlike(r"\A([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z")


def infer_column_types(parsed_text: DataFrame) -> dict[str, str]:
    """Detect a type per column from its non-empty values across all files.

    A column is ``bigint`` when every value is an integer, ``double`` when
    every value is a number, ``time`` (kept as HH:mm:ss text) when every
    value is a clock time, else ``string``.  One aggregate pass; only the
    39 counters come back to the driver.
    """
    aggs = []
    for name in COLUMN_NAMES:
        c = F.col(name)
        aggs += [F.count(c).alias(f"{name}__n"),
                 F.count(F.when(_looks_integer(c), 1)).alias(f"{name}__i"),
                 F.count(F.when(_looks_decimal(c), 1)).alias(f"{name}__d"),
                 F.count(F.when(_looks_time(c), 1)).alias(f"{name}__t")]
    row = parsed_text.agg(*aggs).first()
    types = {}
    for name in COLUMN_NAMES:
        n, i, d, t = (row[f"{name}__{k}"] for k in "nidt")
        if n and i == n:
            types[name] = "bigint"
        elif n and d == n:
            types[name] = "double"
        elif n and t == n:
            types[name] = "time"
        else:
            types[name] = "string"
    return types


def text_fields(lines: DataFrame, active: DataFrame) -> DataFrame:
    """Data lines of the active feeds split into the thirteen text columns.

    Only lines with valid quoting and the header's field count qualify;
    values stay text so types can be detected from them.
    """
    data = _data_lines(lines, active)
    return (data.filter((F.col("line") != "") & F.col("well") & (F.col("n_found") == F.col("n_fields")))
            .select("term_id", "url", "line_no", *COLUMN_NAMES))


def enrollment_inferred(texts: DataFrame) -> DataFrame:
    """The rows of ``text_fields`` with column types detected from the data."""
    types = infer_column_types(texts)
    cols = []
    for name in COLUMN_NAMES:
        kind = types[name]
        c = F.col(name)
        if kind == "time":
            cols.append(time_of_day(c).alias(name))
        elif kind == "string":
            cols.append(c.alias(name))
        else:
            cols.append(c.try_cast(kind).alias(name))
    return texts.select("term_id", "url", "line_no", *cols)
