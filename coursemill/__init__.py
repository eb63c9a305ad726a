"""coursemill: a Spark job that turns crawled course-catalog pages and raw
enrollment feeds into normalized tables and nested JSON course catalogs.

The work is split the way a data team maintains it:

* ``sources``   -- reading crawled tables, picking good page fetches, turning
                   HTML into element rows;
* ``functions`` -- column expressions (quote repair, title parsing, time and
                   day-code normalization, surrogate ids, ...);
* ``operators`` -- DataFrame -> DataFrame steps: term and feed discovery,
                   listing extraction, feed loading, normalization, nesting
                   and data-quality reports;
* ``sinks``     -- writers for JSON array files, partitioned tables and
                   repaired CSV files;
* ``plans``     -- whole jobs (publish, build tables, refresh terms) and the
                   per-query entry points taking ``(spark, base_dir)``;
* ``streaming`` -- Structured Streaming variants that keep the outputs
                   current while crawl rows and feed lines arrive.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
