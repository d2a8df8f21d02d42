"""Tables that are published as whole versions, and the release of a rule catalogue.

Every version of a published table is a folder of its own.  It becomes the
current one at the moment its write is committed, so a reader gets either the
old or the new version complete; earlier versions stay for readers that have
already started.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacklens import sources as src
from stacklens.operators import detect, history, labels, releases
from stacklens.plans.jobs import current_version, ingestion_halves, list_dirs
from stacklens.storage import broadcast_up_to, run_dir, written


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its folder."""
    versions = [int(name.split("=")[1]) for name in list_dirs(df.sparkSession, root) if name.startswith("v=")]
    target = os.path.join(root, f"v={max(versions, default=0) + 1:06d}")
    df.write.parquet(target)
    return target


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table at ``root``; None before the first."""
    current = current_version(spark, root)
    return spark.read.parquet(current) if current else None


def store_adoption(stacked: DataFrame, root: str) -> None:
    """Merge the domains of ``stacked`` into the daily sketches published at ``root``."""
    later, stored = history.daily_sketches(stacked), read_published(stacked.sparkSession, root)
    publish(history.merge_sketches(stored, later) if stored else later, root)


def technology_adoption_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly adoption from daily sketches, which two deliveries of captures are merged into."""
    root = os.path.join(run_dir(spark, "technology_adoption"), "daily")
    rules = src.read_rules(spark, tables_dir)
    for batch in ingestion_halves(src.read_captures(spark, tables_dir)):
        store_adoption(detect.stacks(batch, rules, keep=("capture_id", "domain", "fetched_at")), root)
    return history.adoption_rollup(read_published(spark, root))


def release_catalog_job(captures: DataFrame, hops: DataFrame, old: DataFrame, new: DataFrame, out_dir: str) -> DataFrame:
    """Detect all stored pages again with the rules of ``new`` and publish their stacks below ``out_dir``.

    Rules that cannot be used are written to ``set_aside`` with their reasons.
    The number of changed stacks is printed.  Releasing the same catalogue
    again publishes the same stacks.
    """
    spark = captures.sparkSession
    publish(releases.rule_faults(new).where(F.size("reasons") > 0), os.path.join(out_dir, "set_aside"))
    publish(releases.released_stacks(captures, hops, old, new), os.path.join(out_dir, "stacks"))
    stored = read_published(spark, os.path.join(out_dir, "stacks"))
    print(f"Stacks changed by the new catalogue: {stored.where('changed').count()}")
    return stored


def release_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release the proposed catalogue over the stored captures."""
    return release_catalog_job(*_catalogues(spark, tables_dir), run_dir(spark, "release_catalog"))


def enrich_domain_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the domain list with the newest stack of every site it names."""
    captures, root = src.read_captures(spark, tables_dir), run_dir(spark, "enriched_list")
    stacked = detect.stacks(captures, src.read_rules(spark, tables_dir), keep=("capture_id", "domain", "fetched_at"))
    publish(history.enrich_domain_list(src.read_domain_list(spark, tables_dir), captures, history.latest_stacks(stacked)), root)
    return read_published(spark, root)


def rule_weights_from_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue with weights from reviewed pages, ready for scoring, and return the weights with their labels."""
    root, rules, reviewed = run_dir(spark, "rule_weights"), src.read_rules(spark, tables_dir), src.read_reviewed_pages(spark, tables_dir)
    seen = written(reviewed.where("capture_id is not null").select("capture_id").distinct(), "rule_weights")
    captures = src.read_captures(spark, tables_dir).join(broadcast_up_to(seen, 2_000_000), "capture_id", "left_semi")
    fired = detect.fired(captures, rules, catalog=None)
    publish(labels.rule_weights(rules, src.read_labels(spark, tables_dir), reviewed, fired), os.path.join(root, "weights"))
    weights = read_published(spark, os.path.join(root, "weights"))
    publish(rules.drop("weight").join(weights.select("ordinal", "weight"), "ordinal"), os.path.join(root, "catalogue"))
    return weights


def catalog_diff_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captures whose stack each change in the proposed catalogue would alter."""
    return releases.catalog_diff_impact(*_catalogues(spark, tables_dir))


def _catalogues(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    builtin = src.read_rules(spark, tables_dir).where(F.col("catalog") == "builtin")
    return src.read_captures(spark, tables_dir), src.read_redirects(spark, tables_dir), builtin, src.read_next_rules(spark, tables_dir)
