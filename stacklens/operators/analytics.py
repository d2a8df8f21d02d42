"""Reports over detected stacks, evidence and the catalogue.

Inputs are small per-capture rows (ids, domains, technology arrays); page
bodies are never shuffled.  Grouping by a domain key goes through partial
(map-side) aggregation, so a domain crawled very often is pre-aggregated on
every task before the shuffle.  Per-capture pair and subset generation is
bounded by the catalogue: a stack never holds more technologies than the
catalogue names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stacklens.functions.keys import domain_key, is_absolute, url_host
from stacklens.operators import catalog as cat
from stacklens.storage import broadcast_up_to

# Sketch size of the HLL estimators: 2^14 registers, about 0.8% relative error.
HLL_LG_K = 14


def _pairs(stacked: DataFrame, *keep: str) -> DataFrame:
    return stacked.select(
        "capture_id", *keep, domain_key(F.col("domain")).alias("dkey"), F.explode("technologies").alias("technology")
    )


def with_total_row(techs: Column) -> Column:
    """The technologies plus one null entry standing for "any capture".

    Exploding it lets one aggregation produce per-technology counts and the
    all-captures total (the null group) together, so the stacks are computed
    and read once.
    """
    return F.concat(techs, F.array(F.lit(None).cast("string")))


def attach_total(per_group: DataFrame, partition: list[str], value: str, total: str) -> DataFrame:
    """Move the null-technology row's ``value`` into column ``total`` of its
    partition's rows.  Each partition holds one row per technology at most."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return (
        per_group.withColumn(total, F.max(F.when(F.col("technology").isNull(), F.col(value))).over(w))
        .where(F.col("technology").isNotNull())
    )


def technology_prevalence(stacked: DataFrame) -> DataFrame:
    """Captures and distinct domains per detected technology, and its share of domains."""
    counts = (
        stacked.select(domain_key(F.col("domain")).alias("dkey"), F.explode(with_total_row(F.col("technologies"))).alias("technology"))
        .groupBy("technology")
        .agg(F.count(F.lit(1)).alias("n_captures"), F.count_distinct("dkey").alias("n_domains"))
    )
    return attach_total(counts, [], "n_domains", "n_all").select(
        "technology", "n_captures", "n_domains", F.try_divide("n_domains", "n_all").alias("share")
    )


def technology_cooccurrence(stacked: DataFrame) -> DataFrame:
    """Captures and domains per unordered pair of technologies found together."""
    techs = F.array_sort(F.col("technologies"))
    pairs = F.flatten(
        F.transform(
            techs,
            lambda a, i: F.transform(
                F.slice(techs, i + 2, F.size(techs)),
                lambda b: F.struct(a.alias("tech_a"), b.alias("tech_b")),
            ),
        )
    )
    return (
        stacked.where(F.size("technologies") > 1)
        .select(domain_key(F.col("domain")).alias("dkey"), F.explode(pairs).alias("p"))
        .groupBy("p.tech_a", "p.tech_b")
        .agg(F.count(F.lit(1)).alias("n_captures"), F.count_distinct("dkey").alias("n_domains"))
    )


def stack_size_distribution(stacked: DataFrame) -> DataFrame:
    return (
        stacked.select(F.size("technologies").cast("bigint").alias("n"))
        .groupBy("n")
        .agg(F.count(F.lit(1)).alias("n_captures"))
    )


def distinct_stacks(stacked: DataFrame) -> DataFrame:
    return (
        stacked.select(
            F.array_join("technologies", ",").alias("stack"),
            F.size("technologies").alias("size"),
            domain_key(F.col("domain")).alias("dkey"),
        )
        .groupBy("stack", "size")
        .agg(F.count(F.lit(1)).alias("n_captures"), F.count_distinct("dkey").alias("n_domains"))
        .select("stack", "size", "n_captures", "n_domains")
    )


def technology_categories(rules: DataFrame) -> DataFrame:
    """(technology, category) from the builtin catalogue."""
    return (
        rules.where(F.col("catalog") == "builtin")
        .groupBy("technology")
        .agg(F.first("category", ignorenulls=True).alias("category"))
    )


def category_prevalence(stacked: DataFrame, rules: DataFrame) -> DataFrame:
    """Captures, domains and technologies per kind of technology.

    The technology -> category map comes from the catalogue and is broadcast
    into the join unless it is unusually large.
    """
    categories = technology_categories(rules)
    return (
        _pairs(stacked)
        .join(broadcast_up_to(categories, 1_000_000), "technology")
        .groupBy("category")
        .agg(
            F.count_distinct("capture_id").alias("n_captures"),
            F.count_distinct("dkey").alias("n_domains"),
            F.count_distinct("technology").alias("n_technologies"),
        )
    )


def rule_hits(fired: DataFrame, rules: DataFrame) -> DataFrame:
    """Captures and domains per builtin rule, rules that never fire included."""
    builtin = cat.load_rules(rules)
    spark = fired.sparkSession
    catalogue = spark.createDataFrame(
        [(r.ordinal, r.vector, r.needle, r.technology) for r in builtin],
        "ordinal int, vector string, needle string, technology string",
    )
    counts = (
        fired.select(domain_key(F.col("domain")).alias("dkey"), F.explode("fired").alias("f"))
        .groupBy(F.col("f.ordinal").alias("ordinal"))
        .agg(F.count(F.lit(1)).alias("n_captures"), F.count_distinct("dkey").alias("n_domains"))
    )
    return catalogue.join(F.broadcast(counts), "ordinal", "left").select(
        "ordinal",
        "vector",
        "needle",
        "technology",
        F.coalesce("n_captures", F.lit(0)).cast("bigint").alias("n_captures"),
        F.coalesce("n_domains", F.lit(0)).cast("bigint").alias("n_domains"),
    )


def strict_vs_default_audit(both: DataFrame) -> DataFrame:
    """Per technology, captures found by default detection, strict detection or both.

    ``both`` holds ``default`` and ``strict`` stacks of each capture, computed
    in one pass over the evidence, so no join of the two results is needed.
    """
    flags = both.select(
        F.explode(F.array_union("default", "strict")).alias("technology"),
        F.col("default"),
        F.col("strict"),
    ).select(
        "technology",
        F.array_contains("default", F.col("technology")).alias("d"),
        F.array_contains("strict", F.col("technology")).alias("s"),
    )
    return flags.groupBy("technology").agg(
        F.count(F.when(F.col("d"), 1)).alias("n_default"),
        F.count(F.when(F.col("s"), 1)).alias("n_strict"),
        F.count(F.when(F.col("d") & F.col("s"), 1)).alias("n_both"),
        F.count(F.when(F.col("d") & ~F.col("s"), 1)).alias("n_default_only"),
        F.count(F.when(~F.col("d") & F.col("s"), 1)).alias("n_strict_only"),
    )


# --- headers ---------------------------------------------------------------------

PROFILED_HEADERS = ("server", "x-powered-by")


def _announced(features: DataFrame) -> DataFrame:
    """(capture_id, dkey, name, value) for the profiled headers a capture sends."""
    entries = F.array(
        *[
            F.struct(F.lit(h).alias("name"), F.try_element_at(F.col("header_map"), F.lit(h)).alias("value"))
            for h in PROFILED_HEADERS
        ]
    )
    return (
        features.select("capture_id", domain_key(F.col("domain")).alias("dkey"), F.explode(entries).alias("h"))
        .where(F.col("h.value").isNotNull())
        .select("capture_id", "dkey", "h.name", "h.value")
    )


def header_value_profile(features: DataFrame) -> DataFrame:
    """Products announced in server / x-powered-by, versions stripped."""
    return (
        _announced(features)
        .withColumn("product", F.regexp_extract("value", r"^[^/ ]*", 0))
        .groupBy("name", "product")
        .agg(F.count_distinct("capture_id").alias("n_captures"), F.count_distinct("dkey").alias("n_domains"))
    )


def unmatched_header_values(features: DataFrame, rules: DataFrame) -> DataFrame:
    """Header values no builtin header rule of that field recognises."""
    header_rules = [r for r in cat.load_rules(rules) if r.vector == "header"]

    recognised = F.lit(False)
    for h in PROFILED_HEADERS:
        recognised = F.when(F.col("name") == h, cat.contains_any(F.col("value"), [r for r in header_rules if r.field == h])).otherwise(recognised)
    return (
        _announced(features)
        .where(~recognised)
        .groupBy("name", "value")
        .agg(F.count_distinct("dkey").alias("n_domains"), F.count_distinct("capture_id").alias("n_captures"))
    )


# --- script sources ------------------------------------------------------------------


def script_host_prevalence(srcs: DataFrame) -> DataFrame:
    """Third-party script hosts ranked by the number of sites loading from them."""
    return (
        _third_party(srcs)
        .groupBy("host")
        .agg(F.count_distinct("dkey").alias("n_domains"), F.count_distinct("capture_id").alias("n_captures"))
    )


def _third_party(srcs: DataFrame) -> DataFrame:
    return (
        srcs.where(is_absolute(F.col("src")))
        .select("capture_id", domain_key(F.col("domain")).alias("dkey"), url_host(F.col("src")).alias("host"))
        .where(~F.col("host").eqNullSafe(F.col("dkey")))
    )


def unmatched_script_sources(srcs: DataFrame, rules: DataFrame, k: int = 20) -> DataFrame:
    """The k most widespread script srcs that no builtin script rule matches."""
    matched = cat.contains_any(F.col("src"), cat.load_rules(rules, vector="script"))
    top = (
        srcs.where(~matched)
        .select("src", "capture_id", domain_key(F.col("domain")).alias("dkey"))
        .groupBy("src")
        .agg(F.count_distinct("dkey").alias("n_domains"), F.count_distinct("capture_id").alias("n_captures"))
        .orderBy(F.col("n_domains").desc(), F.col("src").asc())
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_domains").desc(), F.col("src").asc())).cast("int").alias("rank"),
        "src",
        "n_domains",
        "n_captures",
    )


# --- approximate reports -------------------------------------------------------------


def approx_distinct_domains_per_technology(stacked: DataFrame) -> DataFrame:
    """Distinct domains per technology from mergeable HLL sketches.

    Each task keeps one fixed-size sketch per technology, so neither copies
    nor a heavily crawled domain add shuffle volume.  Small cardinalities stay
    in the sketch's exact list mode.
    """
    return (
        _pairs(stacked)
        .groupBy("technology")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("dkey", HLL_LG_K)).cast("bigint").alias("n_domains_est"))
    )


def approx_top_script_hosts(srcs: DataFrame, k: int = 20) -> DataFrame:
    """Heaviest third-party script hosts by sketched distinct domains, one pass."""
    est = (
        _third_party(srcs)
        .groupBy("host")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("dkey", HLL_LG_K)).cast("bigint").alias("n_domains_est"))
        .orderBy(F.col("n_domains_est").desc(), F.col("host").asc())
        .limit(k)
    )
    return est.select(
        F.row_number()
        .over(Window.orderBy(F.col("n_domains_est").desc(), F.col("host").asc()))
        .cast("int")
        .alias("rank"),
        "host",
        "n_domains_est",
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_stack_size_quantiles(stacked: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail quantiles of stack size (rank error about 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = F.percentile_approx(F.size("technologies"), list(QUANTILES), accuracy)
    return (
        stacked.agg(values.alias("v"))
        .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z"))
        .where(F.col("z.value").isNotNull())
        .select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"))
    )
