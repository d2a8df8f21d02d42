"""One positive page per rule, property tests on generated pages, and plan shape."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import capture_row
from stacklens.operators import detect
from stacklens.operators.catalog import load_rules


def _page_for(rule):
    """Headers and body on which ``rule`` alone is meant to fire."""
    if rule.vector == "header":
        return [(rule.field.upper(), f"x {rule.needle.upper()} y")], ""
    if rule.vector == "link":
        return None, f'<a href="/page{rule.needle}?q=1">x</a>'
    if rule.vector == "div_id":
        return None, f'<DIV class=a id="pre-{rule.needle}">x</DIV>'
    if rule.vector == "script":
        return None, f"<script>var v = '{rule.needle}';</script>"
    return None, f'<meta content="{rule.needle} 1.0" name=GENERATOR>'


def test_every_builtin_rule_fires_on_its_own_page(spark, rules, make_captures):
    builtin = load_rules(rules)
    rows = [capture_row(r.ordinal, _page_for(r)[1], headers=_page_for(r)[0]) for r in builtin]
    got = {r.capture_id: list(r.technologies) for r in detect.technology_stacks(make_captures(rows), rules).collect()}
    for r in builtin:
        assert r.technology in got[r.ordinal], r


FRAGMENTS = [
    '<script src="/js/jquery.min.js"></script>', "<script>var x = 'react';</script>", "<p>vue and react</p>",
    '<a href="/index.php">i</a>', '<a href="https://other.test/a.asp">o</a>', '<form action="./go.aspx"></form>',
    '<div id="yui3-css-stamp-x"></div>', '<meta name="generator" content="WordPress 6">', "<!-- <script>yoast</script> -->",
    "<textarea><script>uikit</script></textarea>", "<title>swiper-bundle</title>", "<SCRIPT SRC='/Bootstrap.min.js'>",
    "<div>plain</div>", "<a title='1>0' href=/x.cfm>c</a>", "<script>googletagmanager</script>", "<br>",
]
HEADERS = [("Server", "nginx"), ("server", "Apache/2"), ("X-Powered-By", "PHP/8"), ("Via", "cloudflare")]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pages=st.lists(
        st.tuples(st.lists(st.sampled_from(FRAGMENTS), max_size=8), st.lists(st.sampled_from(HEADERS), max_size=3)),
        min_size=1, max_size=6,
    )
)
def test_stack_properties(spark, rules, make_captures, pages):
    rows = [capture_row(i, "".join(frags), headers=hdrs) for i, (frags, hdrs) in enumerate(pages)]
    upper = [capture_row(i, "".join(frags).upper(), headers=[(n.upper(), v.upper()) for n, v in hdrs])
             for i, (frags, hdrs) in enumerate(pages)]
    base = detect.technology_stacks(make_captures(rows), rules)
    got = {r.capture_id: list(r.technologies) for r in base.collect()}
    assert all(len(v) == len(set(v)) for v in got.values())
    shouted = {r.capture_id: list(r.technologies)
               for r in detect.technology_stacks(make_captures(upper), rules).collect()}
    assert shouted == got
    spread = {r.capture_id: list(r.technologies)
              for r in detect.technology_stacks(make_captures(rows).repartition(5), rules).collect()}
    assert spread == got
    total = detect.total_detections(base).collect()[0].total
    assert total == base.select(F.explode("technologies")).count() == sum(len(v) for v in got.values())


def test_detection_plan_scans_bodies_once_with_pushed_filters(spark, sf001, rules):
    from stacklens.sources import read_captures

    # Frames cached by other tests would replace the plan under inspection.
    spark.catalog.clearCache()
    df = detect.technology_stacks(read_captures(spark, sf001), rules)
    plan = df._jdf.queryExecution().executedPlan().toString()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_extract_all(coalesce(body") == 1
    assert "PushedFilters: [IsNotNull(status), IsNull(error), GreaterThanOrEqual(status,200)" in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_page_bodies_are_not_shuffled(spark, sf001, tmp_path):
    """A table of many splits: only ids and what was derived from repeated rows may travel."""
    import re

    from stacklens.operators import extract
    from stacklens.schemas import CAPTURES
    from stacklens.sources import read_captures

    read_captures(spark, sf001).repartition(8).write.parquet(str(tmp_path / "captures"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))  # one split a file
    try:
        captures = spark.read.schema(CAPTURES).parquet(str(tmp_path / "captures"))
        for derive in (extract.extract_features, extract.extract_links, extract.script_sources):
            plan = derive(captures)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            exchanges = re.findall(r"^\(\d+\) (?:Broadcast)?Exchange\n(Input.*)", plan, re.M)
            assert exchanges and not any("body#" in columns for columns in exchanges)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
