"""Operators on small frames built by the tests, checked against direct Python."""

import itertools
import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import T0, capture_row
from stacklens.operators import analytics, crawl, detect, extract, implies, labels, mining
from stacklens.plans import jobs, reports
from stacklens.schemas import DOMAIN_LIST, STACKS, TECH_IMPLIES, VERIFIED_STACKS
from stacklens.sources import read_captures

STACKS_AT = "capture_id long, domain string, fetched_at timestamp, technologies array<string>"


def test_score_with_catalog_weights(make_captures, make_rules):
    rules = make_rules([
        (1, "user", "script", None, "aaa", "X", "c", 60),
        (2, "user", "script", None, "bbb", "X", "c", 60),
        (3, "user", "header", "server", "nginx", "Y", "c", None),
        (4, "user", "header", "server ", "nginx", "Z", "c", 100),
        (5, "user", "script", None, "AAA", "W", "c", 100),
        (6, "user", "header", "server", "", "U", "c", 10),
        (7, "user", "cookie", None, "aaa", "V", "c", 100),
    ])
    caps = make_captures([
        capture_row(1, "<script>aaa aaa</script><script>aaa</script>"),
        capture_row(2, "<script>aaa bbb</script>", headers=[("Server", "nginx")]),
    ])
    got = {(r.capture_id, r.technology): (r.confidence, r.n_rules)
           for r in detect.score_with_catalog(caps, rules).collect()}
    assert got == {(1, "X"): (60, 1), (1, "U"): (10, 1), (2, "X"): (100, 2), (2, "Y"): (100, 1), (2, "U"): (10, 1)}


def test_score_with_builtin_catalog_equals_default_stacks(spark, sf001, rules):
    from stacklens.sources import read_captures

    caps = read_captures(spark, sf001)
    builtin = rules.where(F.col("catalog") == "builtin")
    scored = defaultdict(set)
    for r in detect.score_with_catalog(caps, builtin).collect():
        scored[r.capture_id].add(r.technology)
    stacks = {r.capture_id: set(r.technologies) for r in detect.technology_stacks(caps, rules).collect()}
    assert {k: v for k, v in stacks.items() if v} == dict(scored)


@pytest.mark.parametrize(
    "body, expected",
    [
        ('<form action="./a.aspx"></form>', ["ASP.NET"]),
        ('<a href="index.php">x</a><a href="../a.jsp">x</a>', ["JSP", "PHP"]),
        ('<a href="//other.test/a.php">x</a>', []),
        ('<a href="https://other.test/s.php?u=site.test">x</a>', []),
        ('<a href="https://notsite.test/a.cfm">x</a>', []),
        ('<a href="https://www.site.test/a.cfm?x=1">x</a>', ["ColdFusion"]),
        ('<script>"reaction revue Nakamura"</script>', []),
        ('<script src="/js/React.min.js"></script>', ["React"]),
    ],
)
def test_detect_strict(make_captures, rules, body, expected):
    got = detect.detect_strict(make_captures([capture_row(1, body)]), rules).collect()
    assert list(got[0].technologies) == expected


def test_jsonl_escaping_and_empty_stack(spark):
    stacked = spark.createDataFrame([(1, 'a"b', []), (2, "d.test", ["A", "B"])], STACKS)
    lines = {r.capture_id: r.line for r in detect.stacks_jsonl(stacked).collect()}
    assert lines[1] == '{"domain":"a\\"b","technologies":[]}'
    assert json.loads(lines[2]) == {"domain": "d.test", "technologies": ["A", "B"]}


def test_total_detections_of_nothing_is_zero(spark):
    empty = spark.createDataFrame([], STACKS)
    assert detect.total_detections(empty).collect()[0].total == 0


def test_implications_one_step_and_closure(spark):
    edges = spark.createDataFrame(
        [("Yoast SEO", "WordPress", "builtin"), ("WordPress", "PHP", "extended"), ("WordPress", "PHP", "extended"),
         ("A", "B", "extended"), ("B", "A", "extended")],
        TECH_IMPLIES,
    )
    stacked = spark.createDataFrame([(1, "x", ["Yoast SEO"]), (2, "y", []), (3, "z", ["A"]),
                                     (4, "w", ["WordPress", "Yoast SEO"])], STACKS)
    one = {r.capture_id: (list(r.technologies), r.n_added) for r in implies.infer_implied(stacked, edges).collect()}
    assert one == {1: (["Yoast SEO", "WordPress"], 1), 2: ([], 0), 3: (["A"], 0), 4: (["WordPress", "Yoast SEO"], 0)}
    full = {r.capture_id: (list(r.technologies), r.n_added, r.depth)
            for r in implies.implied_closure(stacked, edges).collect()}
    assert full == {1: (["Yoast SEO", "PHP", "WordPress"], 2, 2), 2: ([], 0, 0), 3: (["A", "B"], 1, 1),
                    4: (["WordPress", "Yoast SEO", "PHP"], 1, 1)}


def test_plan_fetch_batches_laws(spark):
    rows = [(i, "hot.test" if i % 5 == 0 else f"d{i % 37}.test", "l", None, T0) for i in range(300)]
    rows += [(1000, None, "l", None, T0), (1001, "bad domain", "l", None, T0)]
    dl = spark.createDataFrame(rows, DOMAIN_LIST)
    plan = {r.entry_id: r.batch for r in crawl.plan_fetch_batches(dl, batch_size=20, per_host=2).collect()}
    assert sorted(plan) == list(range(300))
    hosts = {i: d for i, d, *_ in rows}
    per_batch = Counter(plan.values())
    n, m = 300, 60
    n_batches = max(math.ceil(n / 20), math.ceil(m / 2))
    assert sorted(per_batch) == list(range(n_batches))
    assert max(per_batch.values()) <= 20
    assert max(Counter((b, hosts[e]) for e, b in plan.items()).values()) <= 2


def test_review_sample_laws(spark):
    rows = [(i, f"d{i % 9}.test", ["A"] if i % 2 else ["A", "B"]) for i in range(60)] + [(100, "solo.test", ["C"])]
    stacked = spark.createDataFrame(rows, STACKS)
    first = sorted(labels.review_sample(stacked, k=5).collect())
    again = sorted(labels.review_sample(stacked, k=5).collect())
    assert first == again
    per_tech = defaultdict(list)
    for r in first:
        per_tech[r.technology].append(r)
    assert {t: len(v) for t, v in per_tech.items()} == {"A": 5, "B": 5, "C": 1}
    techs = {c: t for c, _, t in rows}
    for t, picked in per_tech.items():
        assert len({r.domain for r in picked}) == len(picked)
        assert all(t in techs[r.capture_id] for r in picked)


def test_approximations_within_bounds(spark, sf001, rules):
    from stacklens.sources import read_captures

    caps = read_captures(spark, sf001)
    stacked = detect.stacks(caps, rules).cache()
    exact = {r.technology: r.n_domains for r in analytics.technology_prevalence(stacked).collect()}
    est = {r.technology: r.n_domains_est for r in analytics.approx_distinct_domains_per_technology(stacked).collect()}
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert est[t] == n if n < 100 else abs(est[t] - n) <= 0.05 * n
    sizes = sorted(len(r.technologies) for r in stacked.collect())
    for r in analytics.approx_stack_size_quantiles(stacked).collect():
        n = len(sizes)
        assert r.value in sizes
        assert sum(s <= r.value for s in sizes) >= (r.q - 0.01) * n
        assert sum(s >= r.value for s in sizes) >= (1 - r.q - 0.01) * n
    srcs = extract.script_sources_with_domain(caps)
    hosts = {r.host: r.n_domains for r in analytics.script_host_prevalence(srcs).collect()}
    top = analytics.approx_top_script_hosts(srcs).collect()
    c20 = sorted(hosts.values(), reverse=True)[min(19, len(hosts) - 1)]
    got = {r.host for r in top}
    assert len(top) <= 20
    assert {h for h, n in hosts.items() if n >= 1.05 * c20} <= got
    assert all(hosts[h] >= 0.95 * c20 for h in got)
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_association_rules_match_brute_force(spark):
    txs = [["A", "B", "C"], ["A", "B"], ["A", "C"], ["B", "C"], ["A", "B", "C", "D"], [], ["D"], ["A", "B"]]
    df = spark.createDataFrame([(i, "d", t) for i, t in enumerate(txs)], STACKS)
    got = {(tuple(r.antecedent), r.consequent): (round(r.support, 9), round(r.confidence, 9), round(r.lift, 9))
           for r in mining.stack_association_rules(df, min_support=0.2, min_confidence=0.5).collect()}
    n = len(txs)

    def sup(items):
        return sum(set(items) <= set(t) for t in txs) / n

    expected = {}
    items = sorted({x for t in txs for x in t})
    for size in (1, 2):
        for ante in itertools.combinations(items, size):
            for cons in items:
                if cons in ante:
                    continue
                s_all = sup(ante + (cons,))
                if s_all >= 0.2 and sup(ante) > 0 and s_all / sup(ante) >= 0.5:
                    conf = s_all / sup(ante)
                    expected[(ante, cons)] = (round(s_all, 9), round(conf, 9), round(conf / sup((cons,)), 9))
    assert got == expected


def test_render_candidates(make_captures):
    text = "word " * 60
    caps = make_captures([
        capture_row(1, '<div id="root"></div><script src="/app.js"></script>'),
        capture_row(2, f"<html><body><p>{text}</p></body></html>"),
        capture_row(3, "<p>&copy; x</p><!-- hidden words --><style>p{}</style>"),
        capture_row(4, None),
        capture_row(5, "<p>long enough</p>", status=404),
    ])
    got = {r.capture_id: r.text_chars for r in extract.render_candidates(caps).collect()}
    assert got == {1: 0, 3: 7, 4: 0}


def test_normalize_headers_last_wins_and_ignores_name_case(make_captures):
    hdrs = [("Server", "nginx"), ("X-A", "1"), ("server", "Cloudflare")]
    a = make_captures([capture_row(1, "", headers=hdrs)])
    b = make_captures([capture_row(1, "", headers=[(n.upper(), v) for n, v in hdrs])])
    ra = sorted(tuple(r) for r in extract.normalize_headers(a).collect())
    rb = sorted(tuple(r) for r in extract.normalize_headers(b).collect())
    assert ra == rb == [(1, "server", "cloudflare"), (1, "x-a", "1")]


def test_label_resolution(spark, make_rules):
    rules = make_rules([(18, "builtin", "script", None, "jquery", "jQuery", "js", 100)])
    t = datetime(2026, 3, 1)
    lab = spark.createDataFrame([
        (1, "Shop.test.", " jquery ", True, t, "manual"),
        (2, " shop.test", "JQuery", False, t + timedelta(days=1), "manual"),
        (3, "shop.test", "jQuery", None, t + timedelta(days=2), "manual"),
        (4, "shop.test", "Other ", True, t, "manual"),
        (5, "x.test", "jQuery", None, t, "manual"),
    ], VERIFIED_STACKS)
    got = {(r.domain, r.technology): (r.present, r.n_checks, r.n_conflicts)
           for r in labels.label_resolution(lab, rules).collect()}
    assert got == {("shop.test", "jQuery"): (False, 3, 1), ("shop.test", "Other"): (True, 1, 0)}


def test_catalog_lint_finds_overlap_and_duplicates(make_rules):
    rules = make_rules([
        (1, "b", "link", None, ".aspx", "ASP.NET", "f", 100),
        (2, "b", "link", None, ".asp", "Classic ASP", "f", 100),
        (3, "e", "link", None, ".asp", "Classic ASP", "f", 100),
        (4, "e", "link", None, ".asp", "Other", "f", 100),
        (5, "e", "header", "Server ", "x", "X", "f", 0),
        (6, "e", "script", "src", "", "Y", "f", None),
    ])
    got = sorted((r.ordinal, r.issue, r.other_ordinal) for r in reports.cat.catalog_lint(rules).collect())
    assert got == sorted([
        (1, "overlap", 2), (1, "overlap", 3), (1, "overlap", 4),
        (3, "duplicate", 2), (4, "conflict", 2), (4, "conflict", 3),
        (5, "bad_field", None), (5, "bad_weight", None),
        (6, "empty_needle", None), (6, "field_on_other", None),
    ])


def test_tables_folder_is_taken_from_environment(data_dir):
    assert os.path.isdir(os.path.join(data_dir, "sf0.001"))


def test_detections_are_the_long_form_of_the_stacks(spark, sf001, rules):
    from stacklens.sources import read_captures

    caps = read_captures(spark, sf001)
    long_form = defaultdict(list)
    for r in detect.detections(caps, rules).collect():
        long_form[r.capture_id].append((r.ordinal, r.technology))
    stacks = {r.capture_id: list(r.technologies) for r in detect.technology_stacks(caps, rules).collect()}
    for cid, techs in stacks.items():
        names = [t for _, t in sorted(long_form.get(cid, []))]
        assert list(dict.fromkeys(names)) == techs


def test_jsonl_export_round_trips(spark, sf001, rules, tmp_path):
    from stacklens.sources import read_captures

    caps = read_captures(spark, sf001)
    stacks = {r.capture_id: (r.domain, list(r.technologies)) for r in detect.technology_stacks(caps, rules).collect()}
    lines = {r.capture_id: r.line for r in detect.stacks_jsonl(detect.technology_stacks(caps, rules)).collect()}
    assert {c: (json.loads(v)["domain"], json.loads(v)["technologies"]) for c, v in lines.items()} == stacks
    assert all(list(json.loads(v)) == ["domain", "technologies"] and ", " not in v for v in lines.values())
    out = str(tmp_path / "job")
    jobs.detect_stacks_job(spark, os.path.join(sf001, "crawl_captures.parquet"),
                           os.path.join(sf001, "signature_rules.parquet"), out)
    written = sorted(json.loads(r.value)["domain"] for r in spark.read.text(os.path.join(out, "jsonl")).collect())
    assert written == sorted(d for d, _ in stacks.values())
    jobs.detect_stacks_job(spark, os.path.join(sf001, "crawl_captures.parquet"),
                           os.path.join(sf001, "signature_rules.parquet"), out)
    again = sorted(r.value for r in spark.read.text(os.path.join(out, "jsonl")).collect())
    assert again == sorted(lines.values())


def test_quarantine_outputs_partition_the_captures(spark, data_dir, tmp_path):
    from stacklens.sources import read_captures

    caps = read_captures(spark, os.path.join(data_dir, "odd"))
    reasons = jobs.quarantine_captures_job(spark, caps, str(tmp_path / "q"))
    bad = {r.capture_id for r in reasons.collect() if r.reason != "duplicate_copy"}
    quarantined = spark.read.parquet(str(tmp_path / "q" / "quarantined")).collect()
    clean = spark.read.parquet(str(tmp_path / "q" / "clean")).collect()
    copies = {(r.capture_id, r.n_rows) for r in reasons.collect() if r.reason == "duplicate_copy"}
    aside = Counter(r.capture_id for r in quarantined if "duplicate_copy" in r.reasons)
    assert copies and set(aside.items()) == copies
    assert {r.capture_id for r in quarantined if r.reasons != ["duplicate_copy"]} == bad
    assert all(len(r.reasons) > 0 for r in quarantined)
    clean_ids = [r.capture_id for r in clean]
    assert len(clean_ids) == len(set(clean_ids))
    all_ids = {r.capture_id for r in caps.select("capture_id").collect()}
    assert set(clean_ids) | bad == all_ids and not set(clean_ids) & bad


@pytest.mark.parametrize(
    "domain, reason",
    [
        (None, "null"),
        ("", "empty"),
        (" shop.test", "whitespace"),
        ("shop.test\t", "whitespace"),
        ("https://shop.test/", "bad_char"),
        ("shop.test/path", "bad_char"),
        ("info@shop.test", "bad_char"),
        ("localhost", "no_dot"),
        ("a" * 250 + ".test", "too_long"),
        ("Shop.TEST.", None),
        ("xn--bcher-kva.test", None),
        ("bäckerei.test", None),
        ("192.0.2.10", None),
        ("www.sub.shop.test", None),
    ],
)
def test_validate_and_build_requests(spark, domain, reason):
    dl = spark.createDataFrame([(1, domain, "l", None, T0)], DOMAIN_LIST)
    v = crawl.validate_domains(dl).collect()[0]
    assert (v.valid, v.reason) == (reason is None, reason)
    req = crawl.build_requests(dl).collect()[0]
    if reason is None:
        assert (req.url, req.error) == (f"https://{domain}", None)
    else:
        assert (req.url, req.error) == (None, "invalid_domain")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawl_list_laws_on_real_tables(spark, data_dir, scale):
    from stacklens.sources import read_captures, read_domain_list

    folder = os.path.join(data_dir, scale)
    dl = read_domain_list(spark, folder)
    valid = [r for r in crawl.validate_domains(dl).collect() if r.valid]
    targets = crawl.distinct_crawl_targets(dl).collect()
    assert sum(t.n_entries for t in targets) == len(valid)
    assert all(list(t.lists) == sorted(set(t.lists)) for t in targets)

    plan = {r.entry_id: r.batch for r in crawl.plan_fetch_batches(dl).collect()}
    assert sorted(plan) == sorted(r.entry_id for r in valid)
    hosts = {r.entry_id: r.root_domain.lower().removesuffix(".") for r in valid}
    per_host = Counter(hosts.values())
    n_batches = max(math.ceil(len(valid) / 1000), math.ceil(max(per_host.values()) / 2))
    assert sorted(set(plan.values())) == list(range(n_batches))
    assert max(Counter((b, hosts[e]) for e, b in plan.items()).values()) <= 2

    caps = read_captures(spark, folder)
    for r in crawl.host_fetch_health(caps).collect():
        assert r.n_success + r.n_http_error + r.n_timeout + r.n_other_error <= r.n_attempts


def test_delivery_batches_keep_rows_without_a_time(spark, data_dir):
    caps = read_captures(spark, os.path.join(data_dir, "sf0.001"))
    some_null = caps.withColumn("ingested_at", F.when(F.col("capture_id") % 3 != 0, F.col("ingested_at")))
    assert sum(b.count() for b in jobs.ingestion_halves(some_null)) == caps.count()
