"""Spark evidence and stacks against a plain-Python scanner, capture by capture.

The scanner below walks each page character by character like an HTML
tokenizer (tag names, quoted and unquoted attributes, comments, raw-text
elements, scripts) and shares no pattern with the library's regex scan.
"""

import html
import os
import re

import pyarrow.parquet as pq
import pytest

from stacklens.operators.detect import detect_strict, technology_stacks
from stacklens.operators.extract import extract_features
from stacklens.sources import read_captures, read_rules

RAW = {"style", "title", "textarea", "iframe", "xmp", "noembed", "noframes"}
WANTED = {"a", "form", "div", "meta"}
SPACE = " \t\n\r\f\v"


def _tag(body, j):
    """Parse a start tag at body[j] == '<'; return (name, attrs, end) or None."""
    n = len(body)
    k = j + 1
    while k < n and body[k] not in SPACE + "/>":
        k += 1
    name = body[j + 1:k].lower()
    attrs = []
    while True:
        while k < n and body[k] in SPACE + "/":
            k += 1
        if k >= n:
            return None
        if body[k] == ">":
            return name, attrs, k + 1
        a = k
        while k < n and body[k] not in SPACE + "/>=":
            k += 1
        aname = body[a:k].lower()
        while k < n and body[k] in SPACE:
            k += 1
        value = ""
        if k < n and body[k] == "=":
            k += 1
            while k < n and body[k] in SPACE:
                k += 1
            if k < n and body[k] in "\"'":
                q = body[k]
                end = body.find(q, k + 1)
                if end < 0:
                    return None
                value = body[k + 1:end]
                k = end + 1
            else:
                a = k
                while k < n and body[k] not in SPACE + ">":
                    k += 1
                value = body[a:k]
        attrs.append((aname, value))


def scan(body):
    """Kept tokens: ('script', text, attrs) or (tag, attrs) in document order."""
    out, i, n = [], 0, len(body)
    low = body.lower()
    while True:
        j = body.find("<", i)
        if j < 0:
            return out
        if low.startswith("<!--", j):
            k = body.find("-->", j + 4)
            i = n if k < 0 else k + 3
            continue
        if j + 1 < n and body[j + 1].isascii() and body[j + 1].isalpha():
            parsed = _tag(body, j)
            if parsed is None:
                return out
            name, attrs, end = parsed
            if name in RAW:
                k = low.find("</" + name, end)
                i = n if k < 0 else k
                continue
            if name == "script":
                k = low.find("</script", end)
                stop = n if k < 0 else (low.find(">", k) + 1 or n)
                out.append(("script", low[j:stop], attrs))
                i = stop
                continue
            if name in WANTED:
                out.append((name, attrs))
            i = end
            continue
        i = j + 1


def first(attrs, name):
    for a, v in attrs:
        if a == name:
            return html.unescape(v).lower()
    return None


def features(headers, body):
    hmap = {}
    for h in headers or []:
        if h["name"] is not None:
            hmap[h["name"].lower()] = None if h["value"] is None else h["value"].lower()
    toks = scan(body or "")
    toks = [tok[:2] if tok[0] != "script" else tok for tok in toks]
    hrefs = [first(tok[1], "href") for tok in toks if tok[0] == "a"]
    actions = [first(tok[1], "action") for tok in toks if tok[0] == "form"]
    links = [x for x in hrefs + actions if x]
    divs = [first(tok[1], "id") for tok in toks if tok[0] == "div" and first(tok[1], "id") is not None]
    scripts = [tok[1] for tok in toks if tok[0] == "script"]
    gen = ""
    for tok in toks:
        if tok[0] == "meta" and first(tok[1], "name") == "generator" and first(tok[1], "content") is not None:
            gen = first(tok[1], "content")
            break
    return hmap, links, divs, scripts, gen


def script_attr_values(body):
    return [[html.unescape(v).lower() for _, v in tok[2]] for tok in scan(body or "") if tok[0] == "script"]


def strict_stack(rules, domain, feats, attr_values):
    hmap, links, divs, _, gen = feats
    key = (domain or "").lower()
    key = key[:-1] if key.endswith(".") else key
    paths = []
    for u in links:
        relative = not re.match(r"[a-z][a-z0-9+.\-]*:", u) and not u.startswith("//")
        m = re.match(r"(?:[a-z][a-z0-9+.\-]*:)?//([^/?#:]*)", u)
        same = m is not None and (m.group(1) == key or m.group(1).endswith("." + key))
        if relative or same:
            paths.append(re.match(r"[^?#]*", u).group(0))
    out = []
    for r in rules:
        needle, vec = r["needle"], r["vector"]
        hit = (
            (vec == "header" and needle in (hmap.get(r["field"]) or ""))
            or (vec == "link" and any(p.endswith(needle) for p in paths))
            or (vec == "div_id" and any(needle in d for d in divs))
            or (vec == "script" and any(needle in v for vals in attr_values for v in vals))
            or (vec == "generator" and needle in gen)
        )
        if hit and r["technology"] not in out:
            out.append(r["technology"])
    return out


def stack(rules, domain, feats):
    hmap, links, divs, scripts, gen = feats
    internal = [u for u in links
                if u.startswith("/") or u.startswith("./") or (domain is not None and domain.lower() in u)]
    out = []
    for r in rules:
        needle, vec = r["needle"], r["vector"]
        hit = (
            (vec == "header" and needle in (hmap.get(r["field"]) or ""))
            or (vec == "link" and any(needle in u for u in internal))
            or (vec == "div_id" and any(needle in d for d in divs))
            or (vec == "script" and any(needle in s for s in scripts))
            or (vec == "generator" and needle in gen)
        )
        if hit and r["technology"] not in out:
            out.append(r["technology"])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_features_and_stacks_match_scanner(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = pq.read_table(os.path.join(folder, "crawl_captures.parquet")).to_pylist()
    rule_rows = sorted(
        (r for r in pq.read_table(os.path.join(folder, "signature_rules.parquet")).to_pylist()
         if r["catalog"] == "builtin"),
        key=lambda r: r["ordinal"],
    )
    expected_feats, expected_stacks, expected_strict = {}, {}, {}
    for r in rows:
        if r["error"] is None and r["status"] is not None and 200 <= r["status"] <= 299:
            f = features(r["headers"], r["body"])
            expected_feats[r["capture_id"]] = f
            expected_stacks[r["capture_id"]] = stack(rule_rows, r["domain"], f)
            expected_strict[r["capture_id"]] = strict_stack(rule_rows, r["domain"], f, script_attr_values(r["body"]))

    captures, rules = read_captures(spark, folder), read_rules(spark, folder)
    got_feats = {
        r.capture_id: (dict(r.header_map), list(r.links), list(r.div_ids), list(r.scripts), r.generator)
        for r in extract_features(captures).collect()
    }
    got_stacks = {r.capture_id: list(r.technologies) for r in technology_stacks(captures, rules).collect()}

    assert set(got_feats) == set(expected_feats)
    mismatched = [cid for cid in expected_feats if tuple(got_feats[cid]) != tuple(expected_feats[cid])]
    assert not mismatched, f"{len(mismatched)} captures differ, e.g. {mismatched[:3]}"
    assert got_stacks == expected_stacks
    got_strict = {r.capture_id: list(r.technologies) for r in detect_strict(captures, rules).collect()}
    assert got_strict == expected_strict
