"""Command line: run stacklens jobs with spark-submit or ``python -m stacklens``.

    detect  --captures PATH --rules PATH --out DIR
    crawl   --domains PATH --out DIR [--rules PATH]
    score   --captures PATH --catalog FILE --out DIR
    report  NAME --tables DIR --out DIR [--format parquet|json]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are set the usual way.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stacklens import sources
from stacklens.operators import detect
from stacklens.plans import jobs, reports
from stacklens.schemas import CAPTURES, DOMAIN_LIST


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stacklens", description="Web technology detection on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    d = sub.add_parser("detect", help="detect default stacks of stored captures")
    d.add_argument("--captures", required=True)
    d.add_argument("--rules", required=True)
    d.add_argument("--out", required=True)
    c = sub.add_parser("crawl", help="fetch every listed domain and write captures (and stacks with --rules)")
    c.add_argument("--domains", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--rules")
    c.add_argument("--concurrency", type=int, default=16)
    c.add_argument("--timeout", type=float, default=10.0)
    s = sub.add_parser("score", help="score captures with a weighted JSON or YAML catalogue")
    s.add_argument("--captures", required=True)
    s.add_argument("--catalog", required=True)
    s.add_argument("--out", required=True)
    r = sub.add_parser("report", help="run one report over a tables folder")
    r.add_argument("name", choices=sorted(reports.__all__))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", choices=("parquet", "json"), default="parquet")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"stacklens-{args.command}").getOrCreate()
    if args.command == "detect":
        jobs.detect_stacks_job(spark, args.captures, args.rules, args.out)
    elif args.command == "crawl":
        domain_list = spark.read.schema(DOMAIN_LIST).parquet(args.domains)
        options = {"concurrency": args.concurrency, "timeout": args.timeout}
        if args.rules:
            jobs.crawl_and_detect_job(spark, domain_list, args.rules, args.out, **options)
        else:
            jobs.crawl_job(spark, domain_list, args.out, **options)
    elif args.command == "score":
        captures = spark.read.schema(CAPTURES).parquet(args.captures)
        if args.catalog.endswith((".yaml", ".yml")):
            catalogue = sources.read_rules_yaml(spark, args.catalog)
        else:
            catalogue = sources.read_rules_json(spark, args.catalog, multi_line=args.catalog.endswith(".json"))
        detect.score_with_catalog(captures, catalogue).write.mode("overwrite").parquet(args.out)
    else:
        result = getattr(reports, args.name)(spark, args.tables)
        getattr(result.write.mode("overwrite"), args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
