"""Evidence-level reports against the plain-Python scanner, on real and odd tables."""

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stacklens.plans import reports
from test_detection_bruteforce import RAW, _tag, features, first, scan


def key(d):
    if d is None:
        return None
    d = d.lower()
    return d[:-1] if d.endswith(".") else d


def distinct(values):
    return {v for v in values if v is not None}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    rows = pq.read_table(os.path.join(folder, "crawl_captures.parquet")).to_pylist()
    ok = {}
    for r in rows:
        if r["error"] is None and r["status"] is not None and 200 <= r["status"] <= 299:
            ok[r["capture_id"]] = r
    rules = sorted((r for r in pq.read_table(os.path.join(folder, "signature_rules.parquet")).to_pylist()
                    if r["catalog"] == "builtin"), key=lambda r: r["ordinal"])
    feats = {cid: features(r["headers"], r["body"]) for cid, r in ok.items()}
    return folder, ok, rules, feats


def rows_of(spark, name, folder):
    return getattr(reports, name)(spark, folder).collect()


def internal(u, domain):
    """Relative, or naming the domain; a null domain names nothing."""
    return u.startswith("/") or u.startswith("./") or (domain is not None and domain.lower() in u)


def test_row_forms_keep_positions(spark, world):
    folder, ok, _, feats = world
    links = {(r.capture_id, r.pos): r.link for r in rows_of(spark, "extract_links", folder)}
    assert links == {(c, i + 1): u for c, f in feats.items() for i, u in enumerate(f[1])}
    divs = {(r.capture_id, r.pos): r.div_id for r in rows_of(spark, "extract_div_ids", folder)}
    assert divs == {(c, i + 1): d for c, f in feats.items() for i, d in enumerate(f[2])}
    scripts = {(r.capture_id, r.pos): r.script for r in rows_of(spark, "extract_scripts", folder)}
    assert scripts == {(c, i + 1): s for c, f in feats.items() for i, s in enumerate(f[3])}
    inner = {(r.capture_id, r.pos): (r.domain, r.link) for r in rows_of(spark, "internal_links", folder)}
    assert inner == {(c, i + 1): (ok[c]["domain"], u) for c, f in feats.items()
                     for i, u in enumerate(f[1]) if internal(u, ok[c]["domain"])}
    gens = {r.capture_id: r.generator for r in rows_of(spark, "extract_generator", folder)}
    assert gens == {c: f[4] for c, f in feats.items()}


def script_srcs(body):
    out = []
    for pos, tok in enumerate([t for t in scan(body or "") if t[0] == "script"], start=1):
        src = first(tok[2], "src")
        if src:
            out.append((pos, src))
    return out


def test_script_sources_and_hosts(spark, world):
    folder, ok, rules, _ = world
    srcs = {c: script_srcs(r["body"]) for c, r in ok.items()}
    got = {(r.capture_id, r.pos): r.src for r in rows_of(spark, "script_sources", folder)}
    assert got == {(c, p): s for c, lst in srcs.items() for p, s in lst}

    hosts_d, hosts_c = defaultdict(set), defaultdict(set)
    for c, lst in srcs.items():
        k = key(ok[c]["domain"])
        for _, s in lst:
            m = re.match(r"(?:https?:)?//([^/?#:]*)", s)
            if m and m.group(1) != k:
                hosts_d[m.group(1)].add(k)
                hosts_c[m.group(1)].add(c)
    got = {r.host: (r.n_domains, r.n_captures) for r in rows_of(spark, "script_host_prevalence", folder)}
    assert got == {h: (len(distinct(hosts_d[h])), len(hosts_c[h])) for h in hosts_d}

    needles = [r["needle"] for r in rules if r["vector"] == "script"]
    per_d, per_c = defaultdict(set), defaultdict(set)
    for c, lst in srcs.items():
        for _, s in lst:
            if not any(n in s for n in needles):
                per_d[s].add(key(ok[c]["domain"]))
                per_c[s].add(c)
    ranked = sorted(per_d, key=lambda s: (-len(distinct(per_d[s])), s.encode()))[:20]
    expected = [(i + 1, s, len(distinct(per_d[s])), len(per_c[s])) for i, s in enumerate(ranked)]
    got = [(r.rank, r.src, r.n_domains, r.n_captures) for r in rows_of(spark, "unmatched_script_sources", folder)]
    assert sorted(got) == expected


def test_header_profiles(spark, world):
    folder, ok, rules, feats = world
    prof_c, prof_d, un_c, un_d = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(set)
    for c, f in feats.items():
        for name in ("server", "x-powered-by"):
            if name in f[0] and f[0][name] is not None:
                value = f[0][name]
                product = re.match(r"[^/ ]*", value).group(0)
                prof_c[(name, product)].add(c)
                prof_d[(name, product)].add(key(ok[c]["domain"]))
                if not any(r["needle"] in value for r in rules if r["vector"] == "header" and r["field"] == name):
                    un_c[(name, value)].add(c)
                    un_d[(name, value)].add(key(ok[c]["domain"]))
    got = {(r.name, r.product): (r.n_captures, r.n_domains) for r in rows_of(spark, "header_value_profile", folder)}
    assert got == {k: (len(v), len(distinct(prof_d[k]))) for k, v in prof_c.items()}
    got = {(r.name, r.value): (r.n_domains, r.n_captures) for r in rows_of(spark, "unmatched_header_values", folder)}
    assert got == {k: (len(distinct(un_d[k])), len(v)) for k, v in un_c.items()}


def firings(rules, domain, f):
    """(ordinal, technology, vector, pos, evidence) of every rule that fires."""
    hmap, links, divs, scripts, gen = f
    out = []
    for r in rules:
        n, vec = r["needle"], r["vector"]
        hit = None
        if vec == "header":
            value = hmap.get(r["field"]) or ""
            hit = (None, value) if n in value else None
        elif vec == "generator":
            hit = (None, gen) if n in gen else None
        else:
            items = {"link": [(i + 1, u) for i, u in enumerate(links) if internal(u, domain)],
                     "div_id": list(enumerate(divs, start=1)), "script": list(enumerate(scripts, start=1))}[vec]
            hit = next(((p, x) for p, x in items if n in x), None)
        if hit is not None:
            out.append((r["ordinal"], r["technology"], vec) + hit)
    return out


def test_detection_evidence_and_rule_hits(spark, world):
    folder, ok, rules, feats = world
    expected = {}
    hits_c, hits_d = defaultdict(set), defaultdict(set)
    for c, f in feats.items():
        for o, t, v, p, e in firings(rules, ok[c]["domain"], f):
            expected[(c, o)] = (t, v, p, e)
            hits_c[o].add(c)
            hits_d[o].add(key(ok[c]["domain"]))
    got = {(r.capture_id, r.ordinal): (r.technology, r.vector, r.pos, r.evidence)
           for r in rows_of(spark, "detection_evidence", folder)}
    assert got == expected
    got = {r.ordinal: (r.n_captures, r.n_domains) for r in rows_of(spark, "rule_hits", folder)}
    assert got == {r["ordinal"]: (len(hits_c[r["ordinal"]]), len(distinct(hits_d[r["ordinal"]]))) for r in rules}
    got = {(r.capture_id, r.ordinal): r.technology for r in rows_of(spark, "detections", folder)}
    assert got == {k: v[0] for k, v in expected.items()}


def visible_chars(body):
    """Non-white-space characters outside comments, scripts, raw-text elements and tags."""
    body = body or ""
    low, n, i, count = body.lower(), len(body), 0, 0
    while i < n:
        j = body.find("<", i)
        count += sum(not ch.isspace() for ch in (body[i:] if j < 0 else body[i:j]))
        if j < 0:
            break
        if low.startswith("<!--", j):
            k = body.find("-->", j + 4)
            i = n if k < 0 else k + 3
            continue
        nxt = body[j + 1] if j + 1 < n else ""
        if nxt.isascii() and nxt.isalpha():
            parsed = _tag(body, j)
            if parsed is None:
                break
            name, _, end = parsed
            if name in RAW or name == "script":
                close = low.find("</" + name, end)
                gt = -1 if close < 0 else low.find(">", close)
                i = n if gt < 0 else gt + 1
                continue
            i = end
            continue
        if nxt in ("/", "!", "?"):
            k = body.find(">", j)
            if k < 0:
                break
            i = k + 1
            continue
        count += 1
        i = j + 1
    return count


def test_render_candidates(spark, world):
    folder, ok, _, _ = world
    got = {r.capture_id: r.text_chars for r in rows_of(spark, "render_candidates", folder)}
    expected = {c: visible_chars(r["body"]) for c, r in ok.items()}
    assert got == {c: v for c, v in expected.items() if v < 200}
