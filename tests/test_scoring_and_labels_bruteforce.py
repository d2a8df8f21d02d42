"""Scoring, categories, implications, churn and accuracy against direct Python."""

import os
from collections import defaultdict
from datetime import date, timezone

import pyarrow.parquet as pq
import pytest

from stacklens.plans import reports
from test_detection_bruteforce import features
from test_evidence_reports_bruteforce import distinct, internal, key

VECTORS = ("header", "link", "div_id", "script", "generator")


def fires(rule, domain, f):
    hmap, links, divs, scripts, gen = f
    n, vec = rule["needle"], rule["vector"]
    if vec == "header":
        return n in (hmap.get(rule["field"]) or "")
    if vec == "link":
        return any(n in u for u in links if internal(u, domain))
    if vec == "div_id":
        return any(n in d for d in divs)
    if vec == "script":
        return any(n in s for s in scripts)
    if vec == "generator":
        return n in gen
    return False


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, data_dir):
    folder = os.path.join(data_dir, request.param)

    def table(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    ok = {}
    for r in table("crawl_captures"):
        if r["error"] is None and r["status"] is not None and 200 <= r["status"] <= 299:
            ok[r["capture_id"]] = r
    rules = sorted(table("signature_rules"), key=lambda r: r["ordinal"])
    feats = {c: features(r["headers"], r["body"]) for c, r in ok.items()}
    stacks = {}
    for c, f in feats.items():
        out = []
        for r in rules:
            if r["catalog"] == "builtin" and fires(r, ok[c]["domain"], f) and r["technology"] not in out:
                out.append(r["technology"])
        stacks[c] = out
    return folder, ok, rules, feats, stacks, table


def test_score_with_whole_catalogue(spark, world):
    folder, ok, rules, feats, _, _ = world
    expected = {}
    for c, f in feats.items():
        per = defaultdict(list)
        for r in rules:
            if r["vector"] in VECTORS and fires(r, ok[c]["domain"], f):
                per[r["technology"]].append(100 if r["weight"] is None else r["weight"])
        for t, ws in per.items():
            expected[(c, t)] = (min(100, sum(ws)), len(ws))
    got = {(r.capture_id, r.technology): (r.confidence, r.n_rules) for r in reports.score_with_catalog(spark, folder).collect()}
    assert got == expected


def test_categories_sizes_and_undetected(spark, world):
    folder, ok, rules, _, stacks, _ = world
    category = {r["technology"]: r["category"] for r in rules if r["catalog"] == "builtin"}
    caps, doms, techs = defaultdict(set), defaultdict(set), defaultdict(set)
    for c, st in stacks.items():
        for t in st:
            caps[category[t]].add(c)
            doms[category[t]].add(key(ok[c]["domain"]))
            techs[category[t]].add(t)
    got = {r.category: (r.n_captures, r.n_domains, r.n_technologies) for r in reports.category_prevalence(spark, folder).collect()}
    assert got == {k: (len(v), len(distinct(doms[k])), len(techs[k])) for k, v in caps.items()}

    sizes = defaultdict(int)
    for st in stacks.values():
        sizes[len(st)] += 1
    assert {r.n: r.n_captures for r in reports.stack_size_distribution(spark, folder).collect()} == dict(sizes)
    assert reports.total_detections(spark, folder).collect()[0].total == sum(len(s) for s in stacks.values())
    got = {r.capture_id: (r.domain, r.body_chars) for r in reports.undetected_captures(spark, folder).collect()}
    assert got == {c: (ok[c]["domain"], len(ok[c]["body"] or "")) for c, st in stacks.items() if not st}


def test_implied_closure(spark, world):
    folder, ok, _, _, stacks, table = world
    edges = defaultdict(set)
    for e in table("tech_implies"):
        edges[e["technology"]].add(e["implies"])
    expected = {}
    for c, st in stacks.items():
        depth, frontier, d = {}, list(st), 0
        while frontier:
            d += 1
            nxt = []
            for t in frontier:
                for u in sorted(edges.get(t, ())):
                    if u not in st and u not in depth:
                        depth[u] = d
                        nxt.append(u)
            frontier = nxt
        added = sorted(depth)
        expected[c] = (st + added, len(added), max(depth.values(), default=0))
    got = {r.capture_id: (list(r.technologies), r.n_added, r.depth) for r in reports.implied_closure(spark, folder).collect()}
    assert got == expected


def test_churn_and_accuracy(spark, world):
    folder, ok, rules, _, stacks, _ = world
    by_dom = defaultdict(list)
    for c, st in stacks.items():
        by_dom[key(ok[c]["domain"])].append((ok[c]["fetched_at"], c, st))
    added, removed = defaultdict(set), defaultdict(set)
    for d, caps in by_dom.items():
        caps.sort(key=lambda x: (x[0], x[1]))
        for (_, _, prev), (ts, _, cur) in zip(caps, caps[1:]):
            day = ts.astimezone(timezone.utc).date() if ts.tzinfo else ts.date()
            month = date(day.year, day.month, 1)
            for t in set(cur) - set(prev):
                added[(month, t)].add(d)
            for t in set(prev) - set(cur):
                removed[(month, t)].add(d)
    expected = {k: (len(distinct(added[k])), len(distinct(removed[k]))) for k in set(added) | set(removed)}
    expected = {k: (a, r, a - r) for k, (a, r) in expected.items()}
    got = {(r.month, r.technology): (r.n_added, r.n_removed, r.net) for r in reports.technology_churn(spark, folder).collect()}
    assert got == expected

    latest = {}
    for d, caps in by_dom.items():
        if d is not None:
            latest[d] = max(caps, key=lambda x: (x[0], x[1]))[2]
    builtin = sorted({r["technology"] for r in rules if r["catalog"] == "builtin"})
    counts = {t: [0, 0, 0, 0] for t in builtin}
    for r in reports.label_resolution(spark, folder).collect():
        if r.technology in counts and r.domain in latest:
            pred = r.technology in latest[r.domain]
            counts[r.technology][(0 if r.present else 1) if pred else (2 if r.present else 3)] += 1
    got = {r.technology: (r.tp, r.fp, r.fn, r.tn) for r in reports.detector_accuracy(spark, folder).collect()}
    assert got == {t: tuple(v) for t, v in counts.items()}
