"""Hand-checked labels: resolving verdicts, measuring accuracy, drawing review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stacklens.functions.keys import domain_key
from stacklens.operators import catalog as cat


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def with_catalogue_names(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """``labels`` with each technology trimmed and spelled as in the catalogue, if it is there in any case."""
    spelling = rules.groupBy(F.lower("technology").alias("tkey")).agg(F.min("technology").alias("canonical"))
    named = labels.withColumn("technology", _strip(F.col("technology"))).withColumn("tkey", F.lower("technology"))
    return named.join(spelling, "tkey", "left").withColumn("technology", F.coalesce("canonical", "technology")).select(labels.columns)


def label_resolution(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """One current verdict per (domain key, technology).

    Technology names are trimmed and, when they match a catalogue name
    ignoring case, spelled as in the catalogue.  The verdict is the non-null
    one checked last (ties by the greater label id); ``n_conflicts`` counts the
    non-null verdicts that disagree with it.
    """
    resolved = with_catalogue_names(labels, rules).withColumn("domain", domain_key(_strip(F.col("domain"))))
    decided = F.col("present").isNotNull()
    per_pair = resolved.groupBy("domain", "technology").agg(
        F.max_by(
            F.when(decided, F.struct("present", "checked_at")),
            F.when(decided, F.struct("checked_at", "label_id")),
        ).alias("v"),
        F.count(F.lit(1)).alias("n_checks"),
        F.count(F.when(F.col("present") == F.lit(True), 1)).alias("n_true"),
        F.count(F.when(F.col("present") == F.lit(False), 1)).alias("n_false"),
    )
    return per_pair.where(F.col("v").isNotNull()).select(
        "domain",
        "technology",
        F.col("v.present").alias("present"),
        F.col("v.checked_at").alias("checked_at"),
        "n_checks",
        F.when(F.col("v.present"), F.col("n_false")).otherwise(F.col("n_true")).alias("n_conflicts"),
    )


def detector_accuracy(resolved: DataFrame, latest: DataFrame, rules: DataFrame) -> DataFrame:
    """Precision and recall of default detection per builtin technology.

    Labelled pairs of domains without a successful capture are left out.
    """
    techs = sorted({r.technology for r in cat.load_rules(rules)})
    spark = resolved.sparkSession
    catalogue = spark.createDataFrame([(t,) for t in techs], "technology string")
    judged = (
        resolved.join(F.broadcast(catalogue), "technology")
        .join(latest.select("domain", "technologies"), "domain")
        .select(
            "technology",
            F.col("present").alias("truth"),
            F.array_contains("technologies", F.col("technology")).alias("pred"),
        )
    )
    counts = judged.groupBy("technology").agg(
        F.count(F.when(F.col("truth") & F.col("pred"), 1)).alias("tp"),
        F.count(F.when(~F.col("truth") & F.col("pred"), 1)).alias("fp"),
        F.count(F.when(F.col("truth") & ~F.col("pred"), 1)).alias("fn"),
        F.count(F.when(~F.col("truth") & ~F.col("pred"), 1)).alias("tn"),
    )
    out = catalogue.join(F.broadcast(counts), "technology", "left").select(
        "technology", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")]
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return out.select(
        "*",
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
    )


# Salt buckets for the per-technology sample: a technology seen on most
# domains is ranked in this many slices before the final top-k.
SAMPLE_SALT = 64


def review_sample(stacked: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """Up to k captures per technology, from distinct domains, chosen by seed.

    Each (technology, domain) keeps one capture, the one with the smallest
    seeded hash.  Domains are then ranked by a seeded hash in salted slices
    and again per technology, so no task holds all domains of a popular
    technology.  The same input and seed always give the same rows, and every
    eligible domain can be drawn.
    """
    pairs = stacked.select(
        "capture_id",
        "domain",
        domain_key(F.col("domain")).alias("dkey"),
        F.explode("technologies").alias("technology"),
    ).where(F.col("dkey").isNotNull())
    one_per_domain = pairs.groupBy("technology", "dkey").agg(
        F.min_by(F.struct("capture_id", "domain"), F.xxhash64(F.lit(seed), "capture_id")).alias("c")
    )
    scored = one_per_domain.select(
        "technology",
        "c.capture_id",
        "c.domain",
        F.xxhash64(F.lit(seed), "technology", "dkey").alias("h"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "dkey"), F.lit(SAMPLE_SALT)).alias("salt"),
    )
    order = [F.col("h"), F.col("capture_id")]
    local = scored.withColumn(
        "r", F.row_number().over(Window.partitionBy("technology", "salt").orderBy(*order))
    ).where(F.col("r") <= k)
    final = local.withColumn("r", F.row_number().over(Window.partitionBy("technology").orderBy(*order)))
    return final.where(F.col("r") <= k).select("technology", "capture_id", "domain")


def reviewed_page_disagreements(labels: DataFrame, reviewed: DataFrame, fired: DataFrame, rules: DataFrame) -> DataFrame:
    """Labels that default detection contradicts on the very capture the reviewer saw, with the rules to blame.

    ``reviewed`` names a capture for each label and ``fired`` holds the rules
    firing on successful captures; labels without such a capture or without a
    verdict are left out.  A technology is ``spurious`` if it was labelled
    absent, ``missed`` if its rules did not find it and ``no_rule`` if it has none.
    """
    known = rules.where(F.col("catalog") == "builtin").select("technology", F.lit(True).alias("has_rule")).distinct()
    judged = (
        with_catalogue_names(labels.where("present is not null"), rules)
        .join(reviewed.where("capture_id is not null"), "label_id")
        .join(fired.select("capture_id", "fired"), "capture_id")
        .join(known, "technology", "left")
    )
    own = F.filter("fired", lambda f: f["technology"] == F.col("technology"))
    ordinals = F.array_sort(F.transform(own, lambda f: f["ordinal"]))
    kind = F.when(~F.col("present"), "spurious").when(F.col("has_rule"), "missed").otherwise("no_rule")
    return judged.where((F.size(own) > 0) != F.col("present")).select(
        "label_id", "capture_id", "domain", "technology", kind.alias("kind"), ordinals.alias("ordinals")
    )


def rule_candidates(latest: DataFrame, resolved: DataFrame, min_domains: int = 2) -> DataFrame:
    """Evidence that stands out on domains labelled present for a technology their stack lacks.

    ``latest``, a stored table, holds each domain's ``technologies`` and distinct ``items``
    (kind, value).  Items are counted once over all domains; only those of
    missed domains meet a technology, and the domains that have both are
    subtracted, so evidence and technologies are never paired at large.
    """
    labelled = resolved.where("present").select("domain", "technology").join(latest, "domain")
    missed = labelled.where(~F.array_contains("technologies", F.col("technology")))
    found = missed.select("technology", F.explode("items").alias("item")).groupBy("technology", "item").agg(F.count("*").alias("n_missed"))
    found = found.where(F.col("n_missed") >= min_domains)

    rows = latest.select("technologies", F.explode("items").alias("item")).join(found.select("item").distinct(), "item", "left_semi")
    everywhere = rows.groupBy("item").agg(F.count("*").alias("n_item"))
    detected = rows.select("item", F.explode("technologies").alias("technology")).groupBy("technology", "item").agg(F.count("*").alias("n_detected"))
    with_stack = latest.select(F.explode("technologies").alias("technology")).groupBy("technology").agg(F.count("*").alias("n_stack"))
    groups = missed.groupBy("technology").agg(F.count("*").alias("all_missed")).join(with_stack, "technology", "left")

    n_other = F.col("n_item") - F.coalesce("n_detected", F.lit(0)) - F.col("n_missed")
    all_other = F.lit(latest.count()) - F.coalesce("n_stack", F.lit(0)) - F.col("all_missed")
    return (
        found.join(everywhere, "item")
        .join(detected, ["technology", "item"], "left")
        .join(groups, "technology")
        .select(
            "technology", "item.kind", "item.value", "n_missed", n_other.alias("n_other"),
            (F.col("n_missed") / F.col("all_missed")).alias("share_missed"),
            F.when(all_other > 0, n_other / all_other).otherwise(0.0).alias("share_other"),
        )
        .where("share_missed > share_other")
    )


def rule_weights(rules: DataFrame, labels: DataFrame, reviewed: DataFrame, fired: DataFrame) -> DataFrame:
    """(ordinal, technology, n_confirmed, n_refuted, weight): how often reviewed pages confirm each rule.

    A label speaks about a rule of its technology that fires on the reviewed
    capture.  The weight is the share of confirming labels in percent, at
    least 1; a rule without labels keeps its own.
    """
    def name(column: str):
        return F.lower(_strip(F.col(column)))

    votes = (
        labels.where("present is not null").select("label_id", "present", name("technology").alias("labelled"))
        .join(reviewed.where("capture_id is not null"), "label_id")
        .join(fired.select("capture_id", F.explode("fired").alias("f")), "capture_id")
        .where(F.col("labelled") == F.lower(_strip(F.col("f.technology"))))
        .groupBy(F.col("f.ordinal").alias("ordinal"))
        .agg(F.count(F.when(F.col("present"), 1)).alias("yes"), F.count(F.when(~F.col("present"), 1)).alias("no"))
    )
    confirmed, refuted = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("yes", "no"))
    share = F.floor(100 * F.col("yes") / (F.col("yes") + F.col("no")) + 0.5)
    weight = F.coalesce(F.when(share.isNotNull(), F.greatest(share, F.lit(1))), "weight", F.lit(100)).cast("int")
    return rules.join(votes, "ordinal", "left").select(
        "ordinal", "technology", confirmed.alias("n_confirmed"), refuted.alias("n_refuted"), weight.alias("weight")
    )
