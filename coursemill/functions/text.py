"""Column expressions used across the job.

Everything here is a built-in Spark expression (regular expressions, string
and array functions), so it stays inside whole-stage code generation and
never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a text (Java regex property syntax).
_EDGE_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# A listing title cell: 2-4 capitals, white space, a four-digit number,
# optional white space, a hyphen, optional white space, then a one-line title.
# White space here is exactly tab, LF, FF, CR and space.
TITLE_PATTERN = r"\A([A-Z]{2,4})[\t\n\f\r ]+([0-9]{4})[\t\n\f\r ]*-[\t\n\f\r ]*([^\n]+)\z"

# A double quote with a character other than a comma on both sides.
STRAY_QUOTE_PATTERN = r'([^,])"([^,])'

# Leading phrase of the heading that names the term of an enrollment feed.
ENROLLMENT_HEADING_PHRASE = "Current Enrollment Counts"
# Text of the link that points at the comma-delimited feed.
CSV_LINK_PHRASE = "Click here to view in comma-delimited format"

# Times of day: H:mm or H:mm:ss with hour 0-23, plus the end-of-day form 24:00[:00].
_CLOCK_TIME = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"

# One CSV field: either fully quoted with doubled inner quotes, or bare with
# no quote and no comma.  Possessive quantifiers keep long fields from
# growing the regex engine's stack.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_RECORD_PATTERN = r"\A" + _CSV_FIELD + r"(?:," + _CSV_FIELD + r")*+\z"
_CSV_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"|[^",]*+)'
# Lenient split used for header lines: quoted fields may be malformed.
_CSV_FIELD_LENIENT = r',("(?:[^"]|"")*"(?=,|\z)|[^,]*)'


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(col_(c), _EDGE_WHITE_SPACE, "")


def strip_trailing_cr(c: Column | str) -> Column:
    """Drop one carriage return at the end of a line."""
    return F.regexp_replace(col_(c), r"\r\z", "")


def repair_quotes(c: Column | str) -> Column:
    """Delete stray double quotes the way the feed loader repairs raw lines.

    One trailing CR is dropped first; then every quote with a non-comma
    character on both sides is removed in a single left-to-right pass of
    non-overlapping matches.  Quotes at a line edge or next to a comma stay.
    """
    return F.regexp_replace(strip_trailing_cr(c), STRAY_QUOTE_PATTERN, "$1$2")


def parse_title(c: Column | str) -> Column:
    """Split a listing title text into a struct(subject, number, title).

    Texts that do not match the whole pattern give NULL in all three fields.
    """
    text = col_(c)
    ok = text.rlike(TITLE_PATTERN)
    return F.struct(
        F.when(ok, F.regexp_extract(text, TITLE_PATTERN, 1)).alias("subject"),
        F.when(ok, F.regexp_extract(text, TITLE_PATTERN, 2)).alias("number"),
        F.when(ok, F.regexp_extract(text, TITLE_PATTERN, 3)).alias("title"),
    )


def term_label(c: Column | str) -> Column:
    """Term label of an enrollment heading: drop the leading phrase, then trim."""
    prefix = rf"\A{ENROLLMENT_HEADING_PHRASE} "
    return unicode_trim(F.regexp_replace(col_(c), prefix, ""))


def clean_description(c: Column | str) -> Column:
    """Trim Unicode white space, then turn every LF into one space."""
    return F.translate(unicode_trim(c), "\n", " ")


def time_of_day(c: Column | str) -> Column:
    """Lenient time of day as HH:mm:ss; anything unusable becomes midnight."""
    raw = F.trim(col_(c))
    clock = F.when(F.length(raw) <= 5, F.concat(F.lpad(raw, 5, "0"), F.lit(":00"))).otherwise(F.lpad(raw, 8, "0"))
    return (F.when(raw.rlike(_CLOCK_TIME), clock)
            .when(raw.isin("24:00", "24:00:00"), F.lit("24:00:00"))
            .otherwise(F.lit("00:00:00")))


def day_codes(c: Column | str) -> Column:
    """Meeting-days text as a list of one-character codes.

    Spaces (U+0020) are removed; NULL or nothing left gives ["X"].  The
    remaining characters are listed in order with repeats kept.
    """
    squeezed = F.replace(col_(c), F.lit(" "), F.lit(""))
    filled = F.coalesce(F.nullif(squeezed, F.lit("")), F.lit("X"))
    return F.split(filled, "")


def uuid_from(kind: str, *cols: Column | str) -> Column:
    """Repeatable UUID-shaped id from an entity kind and its key columns.

    The key is serialized as a JSON array of strings, so NULL and the text
    "null" differ and no two different keys share a serialization.
    """
    key = F.to_json(F.array(F.lit(kind), *[col_(c).cast("string") for c in cols]))
    digest = F.md5(key)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )


def url_param(url: Column | str, name: str) -> Column:
    """Raw text of a query parameter of a URL; NULL when it is absent."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    u = col_(url)
    return F.when(u.rlike(pattern), F.regexp_extract(u, pattern, 1))


def csv_is_well_quoted(line: Column | str) -> Column:
    """True when every field is bare (no quote) or fully quoted with doubled quotes."""
    return col_(line).rlike(CSV_RECORD_PATTERN)


def csv_fields(line: Column | str) -> Column:
    """Raw fields of a well-quoted CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), col_(line)), F.lit(_CSV_FIELD_AFTER_COMMA), 1)


def csv_fields_lenient(line: Column | str) -> Column:
    """Raw fields of a header line, tolerating malformed quoting."""
    return F.regexp_extract_all(F.concat(F.lit(","), col_(line)), F.lit(_CSV_FIELD_LENIENT), 1)


def csv_unquote(field: Column) -> Column:
    """Remove the wrapping quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_replace(
        F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')).otherwise(field)


def csv_values(fields: Column | str) -> Column:
    """Every field of a well-quoted record unquoted, empty fields as NULL.

    One lambda over the whole array keeps generated code small no matter how
    many columns are later picked from it.
    """
    def clean(f: Column) -> Column:
        quoted = f.startswith('"')
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        unwrapped = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
        return F.nullif(unwrapped, F.lit(""))
    return F.transform(col_(fields), clean)


def csv_fields_cover(fields: Column | str, line: Column | str) -> Column:
    """True when the extracted fields, re-joined with commas, give back the line.

    Every extracted field fits the field grammar and starts right after a
    comma, so the fields cover the line exactly only when the whole line is a
    well-quoted record; any stray quote makes the extraction skip text.
    """
    return F.array_join(col_(fields), ",") == col_(line)


def is_integer_text(c: Column | str, sql_type: str) -> Column:
    """True when the text is a base-10 integer that fits the given type."""
    text = col_(c)
    return text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast(sql_type).isNotNull()
