"""Command line: run a catalog job over a folder of crawled tables.

    python -m coursemill publish  --input TABLES --output OUT
    python -m coursemill tables   --input TABLES --output OUT
    python -m coursemill refresh  --input TABLES --output OUT --terms 202609,202701
    python -m coursemill jsonl    --input TABLES --output OUT
    python -m coursemill query NAME --input TABLES --output FOLDER

Publish, tables and refresh print what they wrote, one row per file or table and
term; jsonl and query only write.  Spark settings come
from the usual ``spark-submit`` options or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import sys

from coursemill.plans import jobs, queries
from coursemill.plans.build import CatalogBuild
from coursemill.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coursemill", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["publish", "tables", "refresh", "jsonl", "query"])
    parser.add_argument("name", nargs="?", help="query name (for the query command)")
    parser.add_argument("--input", required=True, help="folder holding the crawled Parquet tables")
    parser.add_argument("--output", help="output folder (query: Parquet folder to write)")
    parser.add_argument("--terms", default="", help="comma-separated term ids (refresh)")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"coursemill-{args.command}", conf=conf)
    build = CatalogBuild.from_tables(spark, args.input)
    if not args.output:
        parser.error("--output is required")
    if args.command == "publish":
        result = jobs.publish_catalog(build, args.output)
    elif args.command == "tables":
        result = jobs.build_catalog_tables(build, args.output)
    elif args.command == "refresh":
        terms = [t for t in args.terms.split(",") if t]
        if not terms:
            parser.error("--terms is required for refresh")
        result = jobs.refresh_catalog_terms(build, args.output, terms)
    elif args.command == "jsonl":
        jobs.export_catalog_partitioned(build, args.output)
        return 0
    else:
        if not args.name or not hasattr(queries, args.name):
            parser.error("query needs the name of a function in coursemill.plans.queries")
        getattr(queries, args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)
        return 0
    result.show(truncate=False, n=max(1, result.count()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
