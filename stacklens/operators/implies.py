"""Technology implications: a plugin implies its platform (Yoast SEO -> WordPress).

Implication edges are a small catalogue table.  The closure of the edge graph
is computed once, over the edges alone, by joins that go on until no new pair
is reached.  Stacks are then
extended in one projection: the size-checked closure is compiled into a
literal lookup map, so there is no join and no second pass over the stacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacklens.storage import written

# Largest implication catalogue broadcast to every task.
MAX_EDGES = 100_000


def _edges(implies: DataFrame, catalog: str | None) -> DataFrame:
    df = implies if catalog is None else implies.where(F.col("catalog") == catalog)
    edges = df.select(F.col("technology").alias("src"), F.col("implies").alias("dst")).distinct()
    n = edges.count()
    if n > MAX_EDGES:
        raise ValueError(f"{n} implication edges exceed the broadcast bound {MAX_EDGES}")
    return edges


def closure(edges: DataFrame) -> DataFrame:
    """(src, dst, depth): every node reachable from src, at its shortest depth.

    Each round goes one edge on from the pairs that the last one found and
    keeps those not seen before, so cycles end and no pair is followed twice.
    """
    found = new = written(edges.select("src", "dst", F.lit(1).alias("depth")), "implies")
    onward = edges.select(F.col("src").alias("dst"), F.col("dst").alias("next"))
    while not new.isEmpty():
        step = new.join(onward, "dst").where("src != next").select("src", F.col("next").alias("dst"), (F.col("depth") + 1).alias("depth"))
        new = written(step.distinct().join(found, ["src", "dst"], "left_anti"), "implies")
        found = found.unionByName(new)
    return found


# Largest closure compiled into a literal lookup map.
MAX_CLOSURE = 200_000

_IMPLIED = "array<struct<dst:string,depth:int>>"


def _lookup(reach: DataFrame) -> Column:
    """Literal map technology -> [(implied technology, depth)] from a closure."""
    rows = reach.select("src", "dst", "depth").limit(MAX_CLOSURE + 1).collect()
    if len(rows) > MAX_CLOSURE:
        raise ValueError(f"implication closure exceeds {MAX_CLOSURE} pairs")
    by_src: dict[str, list] = {}
    for r in rows:
        by_src.setdefault(r["src"], []).append((r["dst"], int(r["depth"])))
    if not by_src:
        return F.create_map().cast(f"map<string,{_IMPLIED}>")
    entries = []
    for src, targets in sorted(by_src.items()):
        entries.append(F.lit(src))
        entries.append(
            F.array(*[F.struct(F.lit(d).alias("dst"), F.lit(n).alias("depth")) for d, n in sorted(targets)])
        )
    return F.create_map(*entries)


def _extend(stacked: DataFrame, reach: DataFrame, with_depth: bool) -> DataFrame:
    """Append implied names to each stack with a per-row map lookup.

    The closure is small and size-checked, so it is compiled into the
    projection: no join, and the stacks are read once.
    """
    lookup = _lookup(reach)
    implied = F.flatten(
        F.transform(
            "technologies",
            lambda t: F.coalesce(F.try_element_at(lookup, t), F.array().cast(_IMPLIED)),
        )
    )
    step = stacked.select(
        "capture_id",
        "domain",
        F.col("technologies").alias("stack"),
        F.filter(implied, lambda x: ~F.array_contains(F.col("technologies"), x["dst"])).alias("cand"),
    )
    # A second projection: in one select list a later expression would see
    # a re-aliased ``technologies``.
    names = F.array_sort(F.array_distinct(F.transform("cand", lambda x: x["dst"])))
    step = step.select("capture_id", "domain", "stack", "cand", names.alias("new_names"))
    depth = F.coalesce(
        F.array_max(
            F.transform(
                "new_names",
                lambda n: F.array_min(F.transform(F.filter("cand", lambda c: c["dst"] == n), lambda c: c["depth"])),
            )
        ),
        F.lit(0),
    ).cast("int")
    cols = [
        "capture_id",
        "domain",
        F.concat("stack", "new_names").alias("technologies"),
        F.size("new_names").cast("int").alias("n_added"),
    ]
    if with_depth:
        cols.append(depth.alias("depth"))
    return step.select(*cols)


def infer_implied(stacked: DataFrame, implies: DataFrame, catalog: str | None = "builtin") -> DataFrame:
    """Append the technologies directly implied by stack members (one step)."""
    edges = _edges(implies, catalog).withColumn("depth", F.lit(1))
    return _extend(stacked, edges, with_depth=False)


def implied_closure(stacked: DataFrame, implies: DataFrame, catalog: str | None = None) -> DataFrame:
    """Append every technology reachable through chains of implications."""
    reach = closure(_edges(implies, catalog))
    return _extend(stacked, reach, with_depth=True)
