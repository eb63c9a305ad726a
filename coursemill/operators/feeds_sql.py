"""Reference SQL (DuckDB dialect) for the feed queries SQL can state in full.

Each constant computes, over the ``enrollment_lines`` table, the same rows as
the Spark query of the same name in ``coursemill.operators.feeds``; the test
suite runs both and compares them.  DuckDB's regular expressions are RE2, so
the quote repair below is the same single left-to-right pass of
non-overlapping matches.
"""

# Every distinct (url, line_no) with one trailing CR removed and stray quotes repaired.
REPAIRED_LINES_SQL = r"""
SELECT url, line_no,
       regexp_replace(regexp_replace(line, '\r$', ''), '([^,])"([^,])', '\1\2', 'g') AS line
FROM (SELECT DISTINCT url, line_no, line FROM enrollment_lines)
"""

# Header fields of every feed file (first line, repaired, split as CSV) and
# the canonical column each names.
FEED_HEADERS_SQL = r"""
WITH firsts AS (
    SELECT url, min(line_no) AS header_no FROM enrollment_lines GROUP BY url
), headers AS (
    SELECT DISTINCT e.url,
           regexp_replace(regexp_replace(e.line, '\r$', ''), '([^,])"([^,])', '\1\2', 'g') AS header
    FROM enrollment_lines e JOIN firsts f ON e.url = f.url AND e.line_no = f.header_no
), split AS (
    SELECT url, regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts FROM headers
), fields AS (
    SELECT url, unnest(parts) AS raw, generate_subscripts(parts, 1) AS position FROM split
), named AS (
    SELECT url, CAST(position AS INTEGER) AS position,
           CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS name
    FROM fields
)
SELECT url, position, name,
       CASE lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))
           WHEN 'subj' THEN 'subject' WHEN '#' THEN 'number' WHEN 'title' THEN 'title'
           WHEN 'comp numb' THEN 'crn' WHEN 'sec' THEN 'sec'
           WHEN 'max enrollment' THEN 'max_enrollment' WHEN 'current enrollment' THEN 'current_enrollment'
           WHEN 'start time' THEN 'start_raw' WHEN 'end time' THEN 'end_raw' WHEN 'days' THEN 'days'
           WHEN 'bldg' THEN 'building' WHEN 'room' THEN 'room' WHEN 'instructor' THEN 'instructor'
       END AS "column"
FROM named
"""

# Per feed file: rows delivered twice, repeated data lines, repeated header lines.
DUPLICATE_FEED_LINES_SQL = r"""
WITH uniq AS (
    SELECT DISTINCT url, line_no, line FROM enrollment_lines
), redelivered AS (
    SELECT a.url, a.n - b.n AS redelivered
    FROM (SELECT url, count(*) AS n FROM enrollment_lines GROUP BY url) a
    JOIN (SELECT url, count(*) AS n FROM uniq GROUP BY url) b ON a.url = b.url
), texts AS (
    SELECT url, line_no, regexp_replace(line, '\r$', '') AS text FROM uniq
), header AS (
    SELECT t.url, t.line_no AS header_no, t.text AS header
    FROM texts t JOIN (SELECT url, min(line_no) AS m FROM uniq GROUP BY url) f
      ON t.url = f.url AND t.line_no = f.m
), others AS (
    SELECT t.url, t.text, t.text = h.header AS is_header
    FROM texts t JOIN header h ON t.url = h.url WHERE t.line_no <> h.header_no
), repeats AS (
    SELECT url, sum(n - 1) AS repeated_lines
    FROM (SELECT url, text, count(*) AS n FROM others WHERE NOT is_header AND text <> '' GROUP BY url, text)
    GROUP BY url
), header_copies AS (
    SELECT url, sum(CASE WHEN is_header THEN 1 ELSE 0 END) AS repeated_headers FROM others GROUP BY url
)
SELECT r.url, CAST(r.redelivered AS BIGINT) AS redelivered,
       CAST(coalesce(p.repeated_lines, 0) AS BIGINT) AS repeated_lines,
       CAST(coalesce(h.repeated_headers, 0) AS BIGINT) AS repeated_headers
FROM redelivered r LEFT JOIN repeats p ON r.url = p.url LEFT JOIN header_copies h ON r.url = h.url
"""
