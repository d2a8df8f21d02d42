"""Detection: evidence + rule catalogue -> firings and technology stacks.

Default detection compiles the builtin catalogue into one projection over the
evidence columns (see :mod:`stacklens.operators.catalog`): each page is read,
tokenised and matched inside a single stage, with no join.  Exact copies of a
capture row yield identical results, so they are removed on the small result
rows keyed by ``capture_id`` rather than on page bodies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacklens.functions.html import html_tokens
from stacklens.functions.keys import domain_key, is_success
from stacklens.operators import catalog as cat
from stacklens.operators.extract import evidence, header_map, internal, token_evidence


def fired(
    captures: DataFrame,
    rules: DataFrame,
    keep: Sequence[str] = ("capture_id", "domain"),
    catalog: str | None = "builtin",
    dedupe: bool = True,
) -> DataFrame:
    """``keep`` columns plus ``fired``: the rules firing on each successful capture.

    With ``dedupe`` exact copies of a capture row collapse to one result row;
    streaming callers turn it off and de-duplicate with their own bounded state.
    """
    keep = list(dict.fromkeys([*keep, "domain"]))
    feats = cat.with_internal_links(evidence(captures, keep=keep))
    out = feats.select(*keep, cat.fired_rules(cat.load_rules(rules, catalog=catalog)).alias("fired"))
    # Copies of a capture row are identical, so their result rows are too:
    # removing whole-row duplicates keeps a hash aggregate with map-side
    # combining (a key-only de-duplication would sort to pick first values).
    return out.dropDuplicates() if dedupe else out


def stacks(
    captures: DataFrame,
    rules: DataFrame,
    keep: Sequence[str] = ("capture_id", "domain"),
    dedupe: bool = True,
) -> DataFrame:
    """``keep`` columns plus ``technologies`` for every distinct successful capture."""
    return fired(captures, rules, keep=keep, dedupe=dedupe).select(
        *dict.fromkeys([*keep, "domain"]), cat.stack_of(F.col("fired")).alias("technologies")
    ).select(*keep, "technologies")


def stack_finder(rules: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``technologies`` to responses: null unless one was successful.

    It shuffles, joins and reads nothing twice, so pages can be fetched,
    searched and stored in one step.  Its expressions are built once, which
    takes longer than searching a small batch.
    """
    success = is_success(F.col("status"), F.col("error"))
    headers, body = (F.when(success, F.col(name)) for name in ("headers", "body"))  # other pages are not parsed
    found = cat.stack_of(cat.fired_rules(cat.load_rules(rules)))
    steps = [
        [F.struct("*").alias("response"), "domain", header_map(headers).alias("header_map"), html_tokens(body).alias("tokens")],
        ["response", "domain", "header_map", *token_evidence(F.col("tokens"))],
        ["*", cat.internal_links()],
        ["*", *cat.item_texts()],
        ["response.*", F.when(is_success(F.col("response.status"), F.col("response.error")), found).alias("technologies")],
    ]
    return lambda responses: reduce(lambda rows, columns: rows.select(*columns), steps, responses)


def technology_stacks(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """(capture_id, domain, technologies): the default stack of each capture.

    Technologies appear in ascending rule ordinal, each name once; a page on
    which nothing fires keeps its row with an empty stack.
    """
    return stacks(captures, rules)


def detect_vector(captures: DataFrame, rules: DataFrame, vector: str) -> DataFrame:
    """(capture_id, ordinal, technology): firings of the builtin rules of one vector."""
    only = rules.where(F.col("vector") == vector)
    return (
        fired(captures, only)
        .select("capture_id", F.explode("fired").alias("f"))
        .select("capture_id", "f.ordinal", "f.technology")
    )


def detections(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """(capture_id, domain, technology, vector, ordinal): every default firing.

    The long form of the stacks, one row per capture and fired rule, for
    loading into a detections table or joining with other crawl data.
    """
    return fired(captures, rules).select("capture_id", "domain", F.explode("fired").alias("f")).select(
        "capture_id", "domain", "f.technology", "f.vector", "f.ordinal"
    )


def stack_sizes(stacked: DataFrame) -> DataFrame:
    return stacked.select("capture_id", "domain", F.size("technologies").cast("bigint").alias("n"))


def total_detections(stacked: DataFrame) -> DataFrame:
    """One row: the number of (capture, technology) pairs; 0 when empty."""
    return stacked.agg(
        F.coalesce(F.sum(F.size("technologies")), F.lit(0)).cast("bigint").alias("total")
    )


def undetected_captures(captures: DataFrame, rules: DataFrame) -> DataFrame:
    sized = captures.withColumn("body_chars", F.coalesce(F.length("body"), F.lit(0)).cast("bigint"))
    return (
        stacks(sized, rules, keep=("capture_id", "domain", "body_chars"))
        .where(F.size("technologies") == 0)
        .select("capture_id", "domain", "body_chars")
    )


def stacks_jsonl(stacked: DataFrame) -> DataFrame:
    """(capture_id, line): the compact JSON object written per stack row."""
    return stacked.select(
        "capture_id",
        F.to_json(
            F.struct("domain", "technologies"), {"ignoreNullFields": "false"}
        ).alias("line"),
    )


# --- evidence of each firing -------------------------------------------------


def _numbered(arr: Column, name: str) -> Column:
    return F.transform(arr, lambda x, i: F.struct((i + 1).cast("int").alias("pos"), x.alias(name)))


def _first_evidence(rule: cat.Rule) -> Column:
    """(pos, evidence) of the first item that makes ``rule`` fire, else null."""
    needle = F.lit(rule.needle)
    null_pos = F.lit(None).cast("int")
    if rule.vector == "header":
        value = F.coalesce(F.try_element_at(F.col("header_map"), F.lit(rule.field)), F.lit(""))
        return F.when(value.contains(needle), F.struct(null_pos.alias("pos"), value.alias("evidence")))
    if rule.vector == "generator":
        g = F.col("generator")
        return F.when(g.contains(needle), F.struct(null_pos.alias("pos"), g.alias("evidence")))
    source = {"link": "internal_links_pos", "div_id": "div_ids_pos", "script": "scripts_pos"}.get(rule.vector)
    if source is None:
        return F.lit(None).cast("struct<pos:int,evidence:string>")
    first = F.get(F.filter(F.col(source), lambda x: x["item"].contains(needle)), 0)
    return F.when(first.isNotNull(), F.struct(first["pos"].alias("pos"), first["item"].alias("evidence")))


def detection_evidence(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """(capture_id, ordinal, technology, vector, pos, evidence) per default firing."""
    compiled = cat.load_rules(rules)
    feats = evidence(captures).select(
        "capture_id",
        "header_map",
        "generator",
        F.filter(_numbered(F.col("links"), "item"), lambda x: internal(x["item"], F.col("domain"))).alias(
            "internal_links_pos"
        ),
        _numbered(F.col("div_ids"), "item").alias("div_ids_pos"),
        _numbered(F.col("scripts"), "item").alias("scripts_pos"),
    )

    def found(rule: cat.Rule) -> Column:
        return F.struct(
            F.lit(rule.ordinal).cast("int").alias("ordinal"),
            F.lit(rule.technology).alias("technology"),
            F.lit(rule.vector).alias("vector"),
            _first_evidence(rule).alias("ev"),
        )

    kind = "struct<ordinal:int,technology:string,vector:string,ev:struct<pos:int,evidence:string>>"
    arr = F.filter(cat.per_rule(compiled, found, kind), lambda h: h["ev"].isNotNull())
    return (
        feats.select("capture_id", F.explode(arr).alias("h"))
        .select(
            "capture_id",
            "h.ordinal",
            "h.technology",
            "h.vector",
            F.col("h.ev.pos").alias("pos"),
            F.col("h.ev.evidence").alias("evidence"),
        )
        .dropDuplicates(["capture_id", "ordinal"])
    )


# --- strict mode ---------------------------------------------------------------

_SCHEME = r"^[a-z][a-z0-9+.\-]*:"


def strict_internal(link: Column, key: Column) -> Column:
    """Relative links, or absolute links whose host is the domain or a subdomain."""
    relative = ~link.rlike(_SCHEME) & ~link.startswith("//")
    host = F.regexp_extract(link, r"^(?:[a-z][a-z0-9+.\-]*:)?//([^/?#:]*)", 1)
    has_host = link.rlike(r"^(?:[a-z][a-z0-9+.\-]*:)?//")
    same = has_host & ((host == key) | host.endswith(F.concat(F.lit("."), key)))
    return relative | same


def _fires_strict(rule: cat.Rule) -> Column:
    needle = F.lit(rule.needle)
    if rule.vector == "script":
        if rule.plain:
            return F.col("script_attr_text").contains(needle)
        return F.exists(F.flatten("script_attrs"), lambda v: v.contains(needle))
    if rule.vector == "link":
        if rule.plain:
            # Every path is followed by the separator, so "needle + separator"
            # occurs exactly when some path ends with the needle.
            return F.col("strict_path_text").contains(F.concat(needle, F.lit(cat.SEPARATOR)))
        return F.exists(F.col("strict_paths"), lambda u: u.endswith(needle))
    return cat.fires(rule)


def _strict_evidence(captures: DataFrame) -> DataFrame:
    feats = evidence(captures, extras=("script_attrs",))
    strict_links = F.filter(F.col("links"), lambda u: strict_internal(u, domain_key(F.col("domain"))))
    paths = cat.with_internal_links(feats).withColumn(
        "strict_paths", F.transform(strict_links, lambda u: F.regexp_extract(u, r"^[^?#]*", 0))
    )
    return paths.withColumns(
        {
            "strict_path_text": F.concat(
                F.array_join("strict_paths", cat.SEPARATOR),
                F.when(F.size("strict_paths") > 0, F.lit(cat.SEPARATOR)).otherwise(F.lit("")),
            ),
            "script_attr_text": F.array_join(F.flatten("script_attrs"), cat.SEPARATOR),
        }
    )


def _stack_expr(rules: list[cat.Rule], test: Callable[[cat.Rule], Column]) -> Column:
    def named(rule: cat.Rule) -> Column:
        return F.when(test(rule), F.struct(F.lit(rule.ordinal).alias("ordinal"), F.lit(rule.technology).alias("technology")))

    return cat.stack_of(cat.per_rule(rules, named, "struct<ordinal:int,technology:string>"))


def detect_strict(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Stacks under stricter tests that cut false positives.

    Script rules look only at attribute values of script start tags; a link
    counts only when relative or on the domain's own host (or a subdomain),
    and its path must end with the extension.
    """
    compiled = cat.load_rules(rules)
    return (
        _strict_evidence(captures)
        .select("capture_id", "domain", _stack_expr(compiled, _fires_strict).alias("technologies"))
        .dropDuplicates(["capture_id"])
    )


def default_and_strict(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """(capture_id, domain, default, strict): both stacks from one evidence pass."""
    compiled = cat.load_rules(rules)
    return (
        _strict_evidence(captures)
        .select(
            "capture_id",
            "domain",
            _stack_expr(compiled, cat.fires).alias("default"),
            _stack_expr(compiled, _fires_strict).alias("strict"),
        )
        .dropDuplicates(["capture_id"])
    )


# --- weighted scoring with any catalogue ------------------------------------------

# Largest catalogue shipped to every task for the evidence join; larger ones
# are joined with a salted shuffle instead.
MAX_BROADCAST_RULES = 100_000
# Slices for the salted join: evidence rows pick one, rules are copied to all.
JOIN_SALTS = 64
# Largest number of distinct header fields looked up per capture.
MAX_HEADER_FIELDS = 10_000


def _rule_table(rules: DataFrame) -> DataFrame:
    return rules.select(
        "ordinal",
        "vector",
        F.when(F.col("vector") == "header", F.col("field")).otherwise(F.lit("")).alias("slot"),
        "needle",
        "technology",
        F.coalesce(F.col("weight"), F.lit(100)).alias("weight"),
    ).where(F.col("vector").isin(*cat.VECTORS))


def rule_matches(feats: DataFrame, rules: DataFrame) -> DataFrame:
    """(capture_id, ordinal, technology, vector, weight) per rule firing on an evidence item.

    Evidence items are exploded one per row and joined to the rules on
    (vector, header field) with the substring test as the join condition.
    A header rule sees the value of its field, or '' when the header is
    missing.  Catalogues up to MAX_BROADCAST_RULES are broadcast (size
    checked); larger ones go through a salted shuffle join, so the few join
    keys do not send every script of the crawl to one task.
    """
    r = _rule_table(rules)
    n_rules = r.count()
    fields = [
        row["slot"]
        for row in r.where(F.col("vector") == "header").select("slot").distinct().limit(MAX_HEADER_FIELDS + 1).collect()
    ]
    if len(fields) > MAX_HEADER_FIELDS:
        raise ValueError(f"catalogue names more than {MAX_HEADER_FIELDS} header fields")

    def item(vector: str, slot: Column, value: Column) -> Column:
        return F.struct(F.lit(vector).alias("vector"), slot.alias("slot"), value.alias("item"))

    header_items = [
        item(
            "header",
            F.lit(f),
            F.coalesce(F.try_element_at(F.col("header_map"), F.lit(f).cast("string")), F.lit("")),
        )
        for f in fields
    ]
    empty = F.lit("")
    items = F.concat(
        F.array(*header_items) if header_items else F.array().cast(
            "array<struct<vector:string,slot:string,item:string>>"
        ),
        F.transform("internal_links", lambda u: item("link", empty, u)),
        F.transform("div_ids", lambda d: item("div_id", empty, d)),
        F.transform("scripts", lambda s: item("script", empty, s)),
        F.array(item("generator", empty, F.col("generator"))),
    )
    exploded = feats.select("capture_id", F.explode(items).alias("e")).select("capture_id", "e.*")
    if n_rules <= MAX_BROADCAST_RULES:
        right = F.broadcast(r)
        on = (exploded["vector"] == right["vector"]) & exploded["slot"].eqNullSafe(right["slot"])
        left = exploded
    else:
        left = exploded.withColumn("salt", F.pmod(F.xxhash64("capture_id", "item"), F.lit(JOIN_SALTS)))
        right = r.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1))))
        on = (
            (left["vector"] == right["vector"])
            & left["slot"].eqNullSafe(right["slot"])
            & (left["salt"] == right["salt"])
        )
    joined = left.join(right, on & left["item"].contains(right["needle"]))
    return joined.select(
        left["capture_id"], right["ordinal"], right["technology"], right["vector"], right["weight"]
    ).dropDuplicates(["capture_id", "ordinal"])


def score_with_catalog(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """(capture_id, technology, confidence, n_rules) from a weighted catalogue.

    Rules are matched with :func:`rule_matches`.  Confidence is the sum of
    the weights (null = 100) of the distinct rules that fired for a
    technology, capped at 100.
    """
    feats = cat.with_internal_links(evidence(captures))
    per_tech = rule_matches(feats, rules).groupBy("capture_id", "technology").agg(
        F.collect_set(F.struct("ordinal", "weight")).alias("rules")
    )
    return per_tech.select(
        "capture_id",
        "technology",
        F.least(
            F.aggregate("rules", F.lit(0).cast("bigint"), lambda acc, x: acc + x["weight"]),
            F.lit(100),
        ).cast("int").alias("confidence"),
        F.size("rules").cast("int").alias("n_rules"),
    )
