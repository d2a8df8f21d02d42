"""Moving stored captures from one rule catalogue to the next.

Both catalogues are matched in one pass over the pages.  In the combined rule
table an old rule has twice its ordinal and a new one twice its ordinal plus
one, so a firing tells its version, and rules keep their order within each.
Redirect rules look at the headers of the redirects before a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacklens.operators import catalog as cat
from stacklens.operators import detect
from stacklens.operators.extract import header_map, successful

REDIRECT = "redirect"


def redirect_firings(hops: DataFrame, rules: DataFrame) -> DataFrame:
    """(capture_id, ordinal, technology, hop): redirect rules that fire, at their first hop.

    The last header of a name counts in each hop; headers without a name or
    value do not.  Field and needle are compared as stored with lower-cased
    names and values, and a missing header never fires a rule.
    """
    named = header_map(F.filter("headers", lambda h: h["value"].isNotNull()))
    sent = hops.select("capture_id", "hop", F.explode(named).alias("field", "value"))
    chosen = rules.where(F.col("vector") == REDIRECT).select("ordinal", "field", "needle", "technology")
    return (
        sent.join(chosen, "field")
        .where(F.col("value").contains(F.col("needle")))
        .groupBy("capture_id", "ordinal", "technology")
        .agg(F.min("hop").alias("hop"))
    )


def detect_redirects(captures: DataFrame, hops: DataFrame, rules: DataFrame) -> DataFrame:
    """The redirect rules that fire before successful captures, such as bot managers."""
    return redirect_firings(hops, rules).join(successful(captures).select("capture_id"), "capture_id", "left_semi")


def rule_faults(rules: DataFrame) -> DataFrame:
    """``rules`` with ``reasons``: why a rule cannot be used, an empty array for a usable one."""
    has_field = F.col("vector").isin("header", REDIRECT)
    clean_field = F.lower(F.regexp_replace("field", r"^\s+|\s+$", ""))
    faults = {
        "unknown_vector": ~F.coalesce(F.col("vector").isin(*cat.VECTORS, REDIRECT), F.lit(False)),
        "empty_needle": F.coalesce(F.col("needle"), F.lit("")) == "",
        "needle_not_lower": F.col("needle") != F.lower("needle"),
        "bad_field": has_field & ~F.col("field").eqNullSafe(F.coalesce(clean_field, F.lit(""))),
    }
    return rules.withColumn("reasons", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in faults.items()])))


def fired_versions(captures: DataFrame, hops: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """(capture_id, domain, fired) for every distinct successful capture, with the firings of both catalogues in order."""
    columns = ["vector", "field", "needle", "technology", "category", "weight"]
    rules = old.select((F.col("ordinal") * 2).cast("int").alias("ordinal"), *columns).unionByName(
        new.select((F.col("ordinal") * 2 + 1).cast("int").alias("ordinal"), *columns)
    )
    redirected = (
        redirect_firings(hops, rules)
        .groupBy("capture_id")
        .agg(F.collect_list(F.struct("ordinal", "technology", F.lit(REDIRECT).alias("vector"))).alias("redirected"))
    )
    return detect.fired(captures, rules, catalog=None).join(redirected, "capture_id", "left").select(
        "capture_id",
        "domain",
        F.array_sort(F.concat("fired", F.coalesce("redirected", F.array().cast(f"array<{cat.FIRED}>")))).alias("fired"),
    )


def _is_new(firing: Column) -> Column:
    return firing["ordinal"].bitwiseAND(F.lit(1)) == 1


def released_stacks(captures: DataFrame, hops: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """(capture_id, domain, technologies, changed): the stacks under ``new``.

    ``changed`` tells whether the set of technologies differs from that under
    ``old``.  Faulty rules of ``new`` never fire.
    """
    usable = rule_faults(new).where(F.size("reasons") == 0).drop("reasons")
    both = fired_versions(captures, hops, old, usable).select(
        "capture_id",
        "domain",
        cat.stack_of(F.filter("fired", _is_new)).alias("technologies"),
        cat.stack_of(F.filter("fired", lambda f: ~_is_new(f))).alias("before"),
    )
    changed = (F.size(F.array_except("technologies", "before")) > 0) | (F.size(F.array_except("before", "technologies")) > 0)
    return both.select("capture_id", "domain", "technologies", changed.alias("changed"))


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(ordinal, change, old_technology, new_technology) for rules that were added, removed or changed in what they match."""
    parts = ["vector", "field", "needle", "technology"]
    before = old.select(F.col("ordinal").cast("bigint").alias("ordinal"), F.struct(*parts).alias("before"))
    after = new.select(F.col("ordinal").cast("bigint").alias("ordinal"), F.struct(*parts).alias("after"))
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    )
    return (
        before.join(after, "ordinal", "full_outer")
        .select(
            "ordinal", change.alias("change"), F.col("before.technology").alias("old_technology"), F.col("after.technology").alias("new_technology")
        )
        .where(F.col("change").isNotNull())
    )


def catalog_diff_impact(captures: DataFrame, hops: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """(ordinal, change, capture_id, gained, lost): what each change of a rule does to old stacks when made alone.

    Only rules that fire on a capture, in either version, meet it.  Losing a
    rule changes nothing where another old rule still finds its technology.
    """
    changes = catalog_changes(old, new)
    tested = new.join(changes.where("change != 'removed'").select("ordinal"), "ordinal", "left_semi")
    touched = fired_versions(captures, hops, old, tested).select(
        "capture_id", "fired", F.explode(F.array_distinct(F.transform("fired", lambda f: F.shiftright(f["ordinal"], 1).cast("bigint")))).alias("ordinal")
    )
    own, old_name, new_name = F.col("ordinal") * 2, F.col("old_technology"), F.col("new_technology")
    fires_before = F.exists("fired", lambda f: f["ordinal"] == own)
    fires_after = F.exists("fired", lambda f: f["ordinal"] == own + 1)
    held = F.exists("fired", lambda f: ~_is_new(f) & (f["technology"] == new_name))
    kept = F.exists("fired", lambda f: ~_is_new(f) & (f["ordinal"] != own) & (f["technology"] == old_name))
    return (
        touched.join(changes, "ordinal")
        .select(
            "ordinal",
            "change",
            "capture_id",
            F.when(fires_after & ~held, new_name).alias("gained"),
            F.when(fires_before & ~kept & ~(fires_after & old_name.eqNullSafe(new_name)), old_name).alias("lost"),
        )
        .where("gained is not null or lost is not null")
    )
