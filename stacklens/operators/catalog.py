"""Rule catalogue: loading, compiling rules to column expressions, linting.

A rule names an evidence vector (header, link, div_id, script, generator), an
optional header field, a needle and a technology.  A rule fires when one
single evidence item of its vector contains the needle as a plain substring.

The catalogue is configuration, not data: it is read once and applied to each
page in place, so detection needs no join and no shuffle.  A small catalogue
is compiled into one expression per rule.  A larger one becomes a constant
array that each page is matched against, so plans stay small at any size.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stacklens.operators.extract import internal

VECTORS = ("header", "link", "div_id", "script", "generator")

# Largest catalogue compiled to an expression per rule.
MAX_COMPILED_RULES = 1024


@dataclass(frozen=True)
class Rule:
    """A rule; inside :func:`per_rule` all fields but ``vector`` and ``plain`` may be columns."""

    ordinal: int | Column
    vector: str
    field: str | Column | None
    needle: str | Column
    technology: str | Column
    category: str | None = None
    weight: int | None = None
    plain: bool = True
    quoted: str | Column = ""

    @classmethod
    def of(cls, row: Row) -> Rule:
        """A row of the catalogue; a needle is plain if joined items can be searched for it."""
        plain = row["needle"] is None or (row["needle"] != "" and SEPARATOR not in row["needle"])
        return cls(**row.asDict(), plain=plain, quoted=re.escape(row["needle"] or ""))


def load_rules(rules: DataFrame, catalog: str | None = "builtin", vector: str | None = None) -> list[Rule]:
    """Rules of one catalogue (all catalogues when ``catalog`` is None), by ordinal."""
    df = rules
    if catalog is not None:
        df = df.where(F.col("catalog") == catalog)
    if vector is not None:
        df = df.where(F.col("vector") == vector)
    rows = df.select("ordinal", "vector", "field", "needle", "technology", "category", "weight").orderBy("ordinal").collect()
    return [Rule.of(r) for r in rows]


_LISTED = ("ordinal", "field", "needle", "technology", "quoted")


def _listed(rules: list[Rule]) -> Column:
    """The rules as a constant array."""
    rows = json.dumps([{name: getattr(r, name) for name in _LISTED} for r in rules])
    return F.from_json(F.lit(rows), "array<struct<ordinal:int,field:string,needle:string,technology:string,quoted:string>>")


def _made(alike: list[Rule], make: Callable[[Rule], Column]) -> Column:
    """``make`` of each of the rules, which have one vector and are all plain or all not."""
    return F.transform(_listed(alike), lambda r: make(replace(alike[0], **{name: r[name] for name in _LISTED})))


def per_rule(rules: list[Rule], make: Callable[[Rule], Column], kind: str) -> Column:
    """Array of ``make(rule)`` by ordinal, without nulls.

    ``make`` gives a struct of type ``kind`` that starts with the ordinal, or
    null.  It is called for every rule of a small catalogue, and else once for
    all rules of a vector, with columns for their fields.
    """
    if not rules:
        return F.array().cast(f"array<{kind}>")
    if len(rules) <= MAX_COMPILED_RULES:
        return F.array_compact(F.array(*[make(r) for r in sorted(rules, key=lambda r: r.ordinal)]))
    alike = defaultdict(list)
    for rule in rules:
        alike[rule.vector, rule.plain].append(rule)
    made = [_made(group, make).cast(f"array<{kind}>") for group in alike.values()]
    return F.array_sort(F.array_compact(F.concat(*made)))


def contains_any(value: Column, rules: list[Rule]) -> Column:
    """Whether ``value`` contains the needle of one of the rules."""
    if len(rules) > MAX_COMPILED_RULES:
        return F.exists(_listed(rules), lambda r: value.contains(r["needle"]))
    return reduce(Column.__or__, [value.contains(r.needle) for r in rules], F.lit(False))


def fires(rule: Rule, domain: Column | None = None) -> Column:
    """Whether ``rule`` fires on a row of evidence columns.

    Expects ``header_map``, ``internal_links`` (or ``links`` and ``domain``),
    ``div_ids``, ``scripts`` and ``generator``.  Evidence is lower-cased, so a
    needle with upper-case letters never fires.
    """
    needle = F.lit(rule.needle)
    if rule.vector == "header":
        value = F.coalesce(F.try_element_at(F.col("header_map"), F.lit(rule.field)), F.lit(""))
        return value.contains(needle)
    if rule.vector == "generator":
        return F.col("generator").contains(needle)
    items = _ITEM_COLUMNS.get(rule.vector)
    if items is None:
        return F.lit(False)
    if not rule.plain:
        return F.exists(F.col(items), lambda x: x.contains(needle))
    # Items are joined with a character no needle holds, so a hit in the
    # joined text is a hit inside one single item.
    return F.col(items + "_text").contains(needle)


# Evidence arrays whose rules test "one single item contains the needle".
_ITEM_COLUMNS = {"link": "internal_links", "div_id": "div_ids", "script": "scripts"}

SEPARATOR = "\u0000"


def internal_links() -> Column:
    """The links that the default detector treats as internal."""
    return F.filter(F.col("links"), lambda u: internal(u, F.col("domain"))).alias("internal_links")


def item_texts() -> list[Column]:
    """Per item array, its items joined by :data:`SEPARATOR`."""
    return [F.array_join(F.col(c), SEPARATOR).alias(f"{c}_text") for c in _ITEM_COLUMNS.values()]


def with_internal_links(features: DataFrame) -> DataFrame:
    """Add ``internal_links`` and, per item array, its joined items, so
    that each rule is one compiled substring search instead of a lambda."""
    return features.select("*", internal_links()).select("*", *item_texts())


FIRED = "struct<ordinal:int,technology:string,vector:string>"


def fired_rules(rules: list[Rule]) -> Column:
    """Array of (ordinal, technology, vector) of the rules that fire, by ordinal."""

    def fired(rule: Rule) -> Column:
        found = F.struct(
            F.lit(rule.ordinal).cast("int").alias("ordinal"),
            F.lit(rule.technology).alias("technology"),
            F.lit(rule.vector).alias("vector"),
        )
        return F.when(fires(rule), found)

    return per_rule(rules, fired, FIRED)


def stack_of(fired: Column) -> Column:
    """Technologies of fired rules in ordinal order, each name once."""
    return F.array_distinct(F.transform(fired, lambda f: f["technology"]))


def catalog_lint(rules: DataFrame) -> DataFrame:
    """Issues of a rule catalogue, one row per (ordinal, issue, other_ordinal).

    Single-rule issues: empty_needle, needle_not_lower, bad_field,
    field_on_other, unknown_vector, bad_weight.  Pairwise issues among rules
    of the same vector and field: duplicate and conflict (against a lower
    ordinal with the same needle) and overlap (this needle strictly contains
    another rule's non-empty needle of another technology, so this rule always
    brings the other).  Pairs are found with equi-joins -- on the needle, and on
    the set of substrings of each needle -- never by pairing all rules.
    """
    r = rules.select("ordinal", "vector", "field", "needle", "technology", "weight")
    single = r.select(
        "ordinal",
        F.array_compact(
            F.array(
                F.when(F.col("needle") == "", F.lit("empty_needle")),
                F.when(F.col("needle") != F.lower("needle"), F.lit("needle_not_lower")),
                F.when(
                    (F.col("vector") == "header")
                    & (F.col("field").isNull() | (F.col("field") != F.lower(F.trim("field")))),
                    F.lit("bad_field"),
                ),
                F.when(
                    (F.col("vector") != "header") & F.col("field").isNotNull(), F.lit("field_on_other")
                ),
                F.when(~F.col("vector").isin(*VECTORS), F.lit("unknown_vector")),
                F.when(
                    F.col("weight").isNotNull() & ~F.col("weight").between(1, 100), F.lit("bad_weight")
                ),
            )
        ).alias("issues"),
    ).select("ordinal", F.explode("issues").alias("issue"), F.lit(None).cast("int").alias("other_ordinal"))

    slot = (F.col("a.vector") == F.col("b.vector")) & F.col("a.field").eqNullSafe(F.col("b.field"))
    a = r.alias("a")
    b = r.alias("b")
    same_needle = (
        a.join(b, slot & (F.col("a.needle") == F.col("b.needle")) & (F.col("b.ordinal") < F.col("a.ordinal")))
        .select(
            F.col("a.ordinal").alias("ordinal"),
            F.when(F.col("a.technology") == F.col("b.technology"), F.lit("duplicate"))
            .otherwise(F.lit("conflict"))
            .alias("issue"),
            F.col("b.ordinal").alias("other_ordinal"),
        )
    )
    # Every proper substring of a needle, so containment becomes an equi-join.
    length = F.length("needle")
    subs = (
        r.where(length > 1)
        .select(
            "ordinal", "vector", "field", "technology", "needle",
            F.explode(
                F.array_distinct(
                    F.flatten(
                        F.transform(
                            F.sequence(F.lit(1), length),
                            lambda i: F.transform(
                                F.sequence(F.lit(1), length - i + 1),
                                lambda n: F.col("needle").substr(i, n),
                            ),
                        )
                    )
                )
            ).alias("part"),
        )
        .where(F.col("part") != F.col("needle"))
        .alias("a")
    )
    overlap = subs.join(
        b, slot & (F.col("a.part") == F.col("b.needle")) & (F.col("a.technology") != F.col("b.technology"))
    ).select(
        F.col("a.ordinal").alias("ordinal"),
        F.lit("overlap").alias("issue"),
        F.col("b.ordinal").alias("other_ordinal"),
    )
    pairwise = same_needle.unionByName(overlap)
    return single.unionByName(pairwise)
