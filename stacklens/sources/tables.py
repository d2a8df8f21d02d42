"""Readers for the crawl tables.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files).  Reads always use the declared schema from
:mod:`stacklens.schemas`; Catalyst prunes the columns a query does not use and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_captures")


def read_domain_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "domain_list")


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signature_rules")


def read_implies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tech_implies")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "verified_stacks")


def read_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "redirect_hops")


def read_next_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "next_rules")


def read_reviewed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviewed_pages")


def scan_domains(domain_list: DataFrame) -> DataFrame:
    """Project the requested domain name of every list row.

    Nothing is cleaned or removed: nulls, padding and repeats stay, because a
    repeated domain is a separate crawl request.
    """
    return domain_list.select("entry_id", F.col("root_domain").alias("domain"))
