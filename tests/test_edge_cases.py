"""Default detection on hand-written pages covering HTML and rule corner cases."""

import pytest

from conftest import capture_row
from stacklens.operators import extract
from stacklens.operators.detect import technology_stacks

# (headers, body, expected stack in output order)
CASES = [
    (None, "", []),
    ([("SERVER", "Apache/2.4"), ("X-Powered-By", "PHP/8")], "", ["Apache", "PHP"]),
    ([("Server", "nginx"), ("server", "cloudflare")], "", ["Cloudflare"]),
    ([("Via", "nginx"), ("Server", "PHP")], "", []),
    ([("Server", "Apache-Coyote nginx")], "", ["Apache", "Nginx"]),
    (None, '<a href="/Index.PHP">x</a>', ["PHP"]),
    (None, '<form action="./a.aspx"></form>', ["ASP.NET", "Classic ASP"]),
    (None, '<a href="index.php">x</a><a href="../a.jsp">x</a>', []),
    (None, '<a href="https://other.test/a.php">x</a><a href="/home">x</a>', []),
    (None, '<a href="//other.test/a.php">x</a>', ["PHP"]),
    (None, '<a href="https://other.test/s.php?u=site.test">x</a>', ["PHP"]),
    (None, '<a href="https://notsite.test/a.cfm">x</a>', ["ColdFusion"]),
    (None, '<a href=" /a.php">x</a>', []),
    (None, '<a data-href="/a.php" href=/b.cgi>x</a>', ["Perl/CGI"]),
    (None, "<a title=\"1>0\" href='/a.jsp'>x</a>", ["JSP"]),
    (None, '<a href="/a&#46;php">x</a>', ["PHP"]),
    (None, '<a href="/it&apos;s&#x2E;asp">x</a>', ["Classic ASP"]),
    (None, '<link href="/a.php"><img src="/b.jsp">', []),
    (None, '<div id="x-YUI3-css-stamp"></div>', ["YUI3"]),
    (None, '<span id="yui3-css-stamp"></span>', []),
    (None, '<script src="/bootstrap.bundle.min.js"></script>', []),
    (None, '<script src="/Bootstrap.min.js"></script>', ["Bootstrap"]),
    (None, "<script>__canva_website_bootstrap__=1</script>", ["Canva"]),
    (None, '<script>"reaction revue Nakamura"</script>', ["Akamai Bot Manager", "Vue", "React"]),
    (None, '<script class="yoast"></script>', ["Yoast SEO"]),
    (None, '<p>jquery</p><!-- <script src="react.js"></script> -->', []),
    (None, "<script>w('<a href=\"/a.php\">')</script>", []),
    (None, "<textarea><script>vue</script></textarea>", []),
    (None, "<SCRIPT>jQuery(", ["jQuery"]),
    (None, "<script>jqu</script><script>ery</script>", []),
    (None, '<meta name="generator" content="Elementor"><meta name="generator" content="WordPress">', []),
    (None, '<meta name="generator"><META content="WordPress 6" NAME="Generator">', ["WordPress"]),
    (None, '<meta name="generator" content="Starfield Technologies; Go Daddy Website Builder">',
     ["GoDaddy Website Builder"]),
    (None, '<meta name="generator" content="GoDaddy Website Builder">', []),
    ([("X-Powered-By", "PHP"), ("Server", "nginx")],
     '<meta name="generator" content="WordPress"><script>wordpress yoast</script><a href="/a.php">x</a>',
     ["PHP", "Nginx", "WordPress", "Yoast SEO"]),
]


@pytest.fixture(scope="module")
def edge_stacks(spark, rules):
    rows = [capture_row(i + 1, body=b, headers=h) for i, (h, b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "capture_id long, entry_id long, domain string, url string, "
                               "fetched_at timestamp, ingested_at timestamp, status int, error string, "
                               "final_url string, elapsed_ms int, "
                               "headers array<struct<name:string,value:string>>, body string")
    return {r.capture_id: list(r.technologies) for r in technology_stacks(df, rules).collect()}


@pytest.mark.parametrize("case", range(1, len(CASES) + 1))
def test_edge_case(edge_stacks, case):
    assert edge_stacks[case] == CASES[case - 1][2]


def test_markup_inside_quoted_values_hides_no_text(make_captures):
    words = "word " * 100
    pages = [f'<p title="use <script> here">{words}</p>', f"<p title='a <!-- b'>{words}</p>"]
    rows = [capture_row(i, page) for i, page in enumerate(pages)]
    assert extract.render_candidates(make_captures(rows)).count() == 0


def test_references_without_semicolon_and_html5_names_are_decoded(make_captures):
    page = '<a href="/a&period;php">x</a><a href="&sol;b&#46php">y</a>'
    found = extract.extract_links(make_captures([capture_row(1, page)])).collect()
    assert [r.link for r in sorted(found, key=lambda r: r.pos)] == ["/a.php", "/b.php"]
