"""Catalogue releases, batch crawls, sketches, versions and label reports against plain Python on the odd tables."""

import os
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from stacklens import sources as src
from stacklens.operators import crawl, extract, fetch, releases
from stacklens.plans import batches, reports
from stacklens.plans import releases as plans


class World:
    """The odd tables as Python values, with the evidence of every successful capture."""

    def __init__(self, spark, folder):
        self.folder = folder
        tables = {n: [r.asDict(True) for r in src.read_table(spark, folder, n).collect()] for n in (
            "domain_list", "crawl_captures", "signature_rules", "next_rules", "redirect_hops", "verified_stacks", "reviewed_pages")}
        self.__dict__.update(tables)
        self.captures = {c["capture_id"]: c for c in self.crawl_captures}
        self.builtin = [r for r in self.signature_rules if r["catalog"] == "builtin"]
        self.evidence = {r.capture_id: r for r in extract.extract_features(src.read_captures(spark, folder)).collect()}
        self.stacks = {c: self.stack(c, self.builtin) for c in self.evidence}

    def fires(self, rule, capture_id):
        e, needle = self.evidence[capture_id], rule["needle"]
        if rule["vector"] == "redirect":
            return self.first_hop(rule, capture_id) is not None
        if rule["vector"] == "header":
            return needle in (e.header_map.get(rule["field"]) or "")
        domain = (e.domain or "\0").lower()
        return any(needle in x for x in {
            "link": [u for u in e.links if u.startswith(("/", "./")) or domain in u], "div_id": e.div_ids, "script": e.scripts,
            "generator": [e.generator]}[rule["vector"]])

    def first_hop(self, rule, capture_id):
        hits = []
        for hop in self.redirect_hops:
            if hop["capture_id"] == capture_id:
                sent = {h["name"].lower(): h["value"].lower() for h in hop["headers"] or [] if h["name"] is not None and h["value"] is not None}
                if rule["field"] in sent and rule["needle"] in sent[rule["field"]]:
                    hits.append(hop["hop"])
        return min(hits, default=None)

    def stack(self, capture_id, rules):
        return list(dict.fromkeys(r["technology"] for r in sorted(rules, key=lambda r: r["ordinal"]) if self.fires(r, capture_id)))

    def key(self, capture_id):
        domain = self.captures[capture_id]["domain"]
        return None if domain is None else re.sub(r"\.\Z", "", domain.lower())

    def latest(self):
        found = {}
        for c in sorted(self.evidence, key=lambda c: (self.captures[c]["fetched_at"], c)):
            if self.key(c) is not None:
                found[self.key(c)] = c
        return found


@pytest.fixture(scope="module")
def world(spark, data_dir):
    return World(spark, os.path.join(data_dir, "odd"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_redirect_rules_fire_at_their_first_hop(spark, world):
    expected = [(c, r["ordinal"], r["technology"], hop) for c in world.evidence for r in world.next_rules
                if r["vector"] == "redirect" and (hop := world.first_hop(r, c)) is not None]
    assert rows(reports.detect_redirects(spark, world.folder)) == sorted(expected, key=repr)
    assert expected


def test_release_publishes_the_stacks_of_the_usable_rules(spark, world, tmp_path):
    def usable(r):
        field = r["field"] is not None and r["field"] == r["field"].strip().lower()
        return r["needle"] and r["needle"] == r["needle"].lower() and (field or r["vector"] not in ("header", "redirect"))

    new = [r for r in world.next_rules if usable(r)]
    root = str(tmp_path / "release")
    frames = plans._catalogues(spark, world.folder)
    released = {r.capture_id: r for r in plans.release_catalog_job(*frames, root).collect()}
    assert released.keys() == world.evidence.keys()
    for c, r in released.items():
        assert r.technologies == world.stack(c, new)
        assert r.changed == (set(r.technologies) != set(world.stacks[c]))
    aside = plans.read_published(spark, f"{root}/set_aside").collect()
    assert {r.ordinal for r in aside} == {r["ordinal"] for r in world.next_rules} - {r["ordinal"] for r in new} and all(r.reasons for r in aside)

    # A reader that started before the next release keeps the old version whole; an unfinished one is never read.
    before = plans.read_published(spark, f"{root}/stacks")
    plans.publish(before.limit(3), f"{root}/stacks")
    os.makedirs(f"{root}/stacks/v=000099")
    assert before.count() == len(released) and plans.read_published(spark, f"{root}/stacks").count() == 3


def test_each_change_of_a_rule_is_judged_alone(spark, world):
    old, new = ({r["ordinal"]: r for r in rules} for rules in (world.builtin, world.next_rules))
    matched = ("vector", "field", "needle", "technology")
    expected = []
    for n in old.keys() | new.keys():
        change = "added" if n not in old else "removed" if n not in new else "changed"
        if change == "changed" and all(old[n][k] == new[n][k] for k in matched):
            continue
        rules = [r for r in world.builtin if r["ordinal"] != n] + ([new[n]] if n in new else [])
        for c in world.evidence:
            gained, lost = (set(world.stack(c, rules)) - set(world.stacks[c])), (set(world.stacks[c]) - set(world.stack(c, rules)))
            if gained or lost:
                expected.append((n, change, c, *(gained or [None]), *(lost or [None])))
    assert rows(plans.catalog_diff_impact(spark, world.folder)) == sorted(expected, key=repr)


def test_a_stopped_crawl_ends_without_asking_twice(spark, world, tmp_path):
    domain_list, rules = src.read_domain_list(spark, world.folder), src.read_rules(spark, world.folder)
    archive, asked = fetch.from_archive(src.read_captures(spark, world.folder)), Counter()

    def counted(requests):
        asked.update(r.entry_id for r in requests.collect())
        return archive(requests)

    out = str(tmp_path / "crawl")
    left = batches.crawl_batches(domain_list, rules, out, counted, batch_size=60, max_batches=1)
    assert left > 1 and 0 < sum(asked.values()) <= 60

    def broken(requests):
        raise RuntimeError("the crawl was stopped")

    with pytest.raises(RuntimeError):
        batches.crawl_batches(domain_list, rules, out, broken, batch_size=60)
    assert batches.crawl_batches(domain_list, rules, out, counted, batch_size=60) == 0
    assert batches.crawl_batches(domain_list, rules, out, counted, batch_size=60) == 0
    valid = {r.entry_id for r in crawl.valid_domains(domain_list).collect()}
    assert asked == Counter(valid)

    found = {r.entry_id: r for r in batches.crawl_results(domain_list, out).collect()}
    assert found.keys() == {r["entry_id"] for r in world.domain_list}
    for entry in world.domain_list:
        r, own = found[entry["entry_id"]], [c for c in world.captures.values() if c["entry_id"] == entry["entry_id"]]
        assert r.domain == entry["root_domain"]
        if r.entry_id not in valid:
            assert (r.batch, r.status, r.error, r.technologies) == (None, None, "invalid_domain", None)
        elif own:
            c = max(own, key=lambda c: (c["fetched_at"], c["capture_id"]))
            assert (r.status, r.error) == (c["status"], c["error"])
            assert r.technologies == world.stacks.get(c["capture_id"])
        else:
            assert (r.status, r.error, r.technologies) == (None, "timeout", None)
    hosts = Counter((r.batch, (r.domain or "").lower().rstrip(".")) for r in found.values() if r.batch is not None)
    assert max(hosts.values()) <= 2


def test_long_windows_count_a_domain_once(spark, world):
    exact = defaultdict(set)
    for c, stack in world.stacks.items():
        day = world.captures[c]["fetched_at"].date()
        for period, start in (("week", day - timedelta(day.weekday())), ("month", day.replace(day=1))):
            for technology in [None, *stack] if world.key(c) is not None else []:
                exact[period, start, technology].add(world.key(c))
    found = {(r.period, r.period_start, r.technology): r for r in plans.technology_adoption_rollup(spark, world.folder).collect()}
    assert found.keys() == {k for k in exact if k[2] is not None}
    for key, r in found.items():
        for estimate, true in ((r.n_domains_est, len(exact[key])), (r.n_crawled_est, len(exact[(*key[:2], None)]))):
            assert abs(estimate - true) <= max(1, 0.05 * true)


def test_versions_follow_the_needle(spark, world):
    expected = set()
    for domain, c in world.latest().items():
        e = world.evidence[c]
        for r in world.builtin:
            texts = {"header": [e.header_map.get(r["field"]) or ""], "script": e.scripts, "generator": [e.generator]}.get(r["vector"], [])
            for text in texts:
                for at in range(len(text)):
                    if text.startswith(r["needle"], at):
                        m = re.match(r"[/ @-]v?([0-9]+(\.[0-9]+)+)", text[at + len(r["needle"]) :])
                        if m:
                            expected.add((domain, r["technology"], m[1], c))
    assert rows(reports.technology_versions(spark, world.folder)) == sorted(expected, key=repr)


def resolved_name(world, typed):
    names = defaultdict(list)
    for r in world.signature_rules:
        names[r["technology"].lower()].append(r["technology"])
    return min(names.get(typed.strip().lower(), [typed.strip()]))


def test_labels_contradicted_on_the_reviewed_page(spark, world):
    page, expected = {r["label_id"]: r["capture_id"] for r in world.reviewed_pages}, []
    for label in world.verified_stacks:
        c, name = page.get(label["label_id"]), resolved_name(world, label["technology"])
        if label["present"] is None or c not in world.evidence or (name in world.stacks[c]) == label["present"]:
            continue
        own = [r for r in world.builtin if r["technology"] == name]
        kind = "spurious" if not label["present"] else "missed" if own else "no_rule"
        expected.append((label["label_id"], c, label["domain"], name, kind, sorted(r["ordinal"] for r in own if world.fires(r, c))))
    assert rows(reports.reviewed_page_disagreements(spark, world.folder)) == sorted(expected, key=repr)
    assert expected


def test_rule_candidates_stand_out_on_missed_domains(spark, world):
    latest = world.latest()
    sources = defaultdict(set)
    for r in reports.script_sources(spark, world.folder).collect():
        sources[r.capture_id].add(("script", r.src))
    items = {}
    for domain, c in latest.items():
        sent = world.evidence[c].header_map
        products = {(k, re.match(r"[^/ ]*", sent[k])[0]) for k in ("server", "x-powered-by") if sent.get(k)}
        items[domain] = sources[c] | {p for p in products if p[1]}
    labels = {(r.domain, r.technology): r.present for r in reports.label_resolution(spark, world.folder).collect()}
    expected = []
    for name in {t for _, t in labels}:
        lacking = [d for d, c in latest.items() if name not in world.stacks[c]]
        missed = [d for d in lacking if labels.get((d, name))]
        others = [d for d in lacking if not labels.get((d, name))]
        n_missed, n_other = (Counter(i for d in ds for i in items[d]) for ds in (missed, others))
        for item, n in n_missed.items():
            shares = n / len(missed), n_other[item] / len(others) if others else 0.0
            if n >= 2 and shares[0] > shares[1]:
                expected.append((name, *item, n, n_other[item], *shares))
    assert rows(reports.rule_candidates_from_labels(spark, world.folder)) == sorted(expected, key=repr)
    assert expected


def test_entries_of_any_form_get_the_answer_of_their_site(spark, world):
    latest, tried, found = world.latest(), {world.key(c) for c in world.captures}, {}
    for r in plans.enrich_domain_list(spark, world.folder).collect():
        found[r.entry_id] = r
    assert found.keys() == {e["entry_id"] for e in world.domain_list}
    for e in world.domain_list:
        host = (e["root_domain"] or "").strip(" \t\r\n")
        host = re.split("[/?#]", host.split("://", 1)[-1])[0].rsplit("@", 1)[-1].split(":")[0]
        host = re.sub(r"\.\Z", "", host).lower()
        host = host if "." in host and not re.search(r"\s", host) else None
        capture = latest.get(host)
        outcome = "no_host" if host is None else "answered" if capture else "failed" if host in tried else "not_crawled"
        r = found[e["entry_id"]]
        assert (r.root_domain, r.host, r.outcome, r.capture_id) == (e["root_domain"], host, outcome, capture)
        assert r.technologies == (world.stacks[capture] if capture else None)


def test_rule_weights_are_shares_of_confirming_labels(spark, world):
    page = {r["label_id"]: r["capture_id"] for r in world.reviewed_pages}
    expected = []
    for rule in world.signature_rules:
        votes = [x["present"] for x in world.verified_stacks
                 if x["present"] is not None and page.get(x["label_id"]) in world.evidence
                 and x["technology"].strip().lower() == rule["technology"].strip().lower() and world.fires(rule, page[x["label_id"]])]
        yes, old = sum(votes), 100 if rule["weight"] is None else rule["weight"]
        weight = max(1, int(100 * yes / len(votes) + 0.5)) if votes else old
        expected.append((rule["ordinal"], rule["technology"], yes, len(votes) - yes, weight))
    assert rows(plans.rule_weights_from_labels(spark, world.folder)) == sorted(expected, key=repr)


def test_needles_stand_in_whole_words(spark, world):
    holding = defaultdict(dict)
    for c, e in world.evidence.items():
        for r in world.builtin:
            words = set()
            for text in e.scripts if r["vector"] == "script" else []:
                at = text.find(r["needle"])
                while at >= 0:
                    first, last = at, at + len(r["needle"])
                    while first and (text[first - 1].isalpha() or text[first - 1] in "0123456789"):
                        first -= 1
                    while last < len(text) and (text[last].isalpha() or text[last] in "0123456789"):
                        last += 1
                    words.add(text[first:last])
                    at = text.find(r["needle"], at + 1)
            for word in words:
                holding[r["ordinal"], r["technology"], word][c] = len(words) == 1
    expected = [(*k, len(cs), len({world.key(c) for c in cs} - {None}), sum(cs.values())) for k, cs in holding.items()]
    assert rows(reports.needle_words(spark, world.folder)) == sorted(expected, key=repr)


def test_a_batch_reads_its_own_stored_pages_alone(spark, world, tmp_path):
    captures = src.read_captures(spark, world.folder)
    requests = batches.plan_requests(src.read_domain_list(spark, world.folder), str(tmp_path), batch_size=100)
    by_batch, from_all = fetch.from_archive_by_batch(captures, requests), fetch.from_archive(captures)
    one = requests.where("batch = 1")
    columns = ["entry_id", "capture_id", "domain", "url", "status", "error", "body"]
    assert rows(by_batch(one).select(columns)) == rows(from_all(one).select(columns))
    plan = by_batch(one)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == len(re.findall(r"PartitionFilters: \[[^\]]*\(batch#\d+L = 1\)", plan)) == 2
