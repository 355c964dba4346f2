"""Anchor extraction, checked on awkward cases and against Python's own HTML parser."""

from html.parser import HTMLParser

from pyspark.sql import functions as F

from faregate.operators.links import extract_links
from faregate.sources.tables import load

AWKWARD = [
    ("<A HREF='a.parquet'>x</A>", ["a.parquet"]),
    ("<a class=x href=b.parquet>x</a>", ["b.parquet"]),
    ('<a title="1>0" href="c.parquet">x</a>', ["c.parquet"]),
    ('<a href="d.parquet?x=1&amp;y=2">x</a>', ["d.parquet?x=1&y=2"]),
    ('<a data-href="e.parquet">x</a>', []),
    ('<link href="f.parquet">', []),
    ('<!-- <a href="g.parquet">x</a> -->', []),
    ("<script>s='<a href=\"h.parquet\">'</script>", []),
    ("<style>a{}</style><a href='i'>1</a><a name=x>2</a><a\nhref = \"j\">3</a>", ["i", "j"]),
    ('<abbr href="k">no</abbr><a href="&#65;&#x42;&lt;">ok</a>', ["AB<"]),
    ('<a title=" href=zz" href="real">x</a>', ["real"]),
    ('<a href="&eacute;&copy;&ndash;&#128512;&#x1F600;&nosuch;&">x</a>', ["é©–😀😀&nosuch;&"]),
    ('<a href="&#38;amp;&amp;lt;&lt;">x</a>', ["&amp;&lt;<"]),
    ("<a href>x</a><a href class=c>y</a><a hreflang=de>z</a>", ["", ""]),
    ('<a class="c"href="y">x</a>', ["y"]),
    ('<a title="<!--" href="l">x</a><p title="<!--">y</p><a href="m">z</a><!-- end -->', ["l", "m"]),
    ("<p title=it's>x</p><!-- it's <a href=n>y</a> --><a href=o>z</a>", ["o"]),
]


def _pages(spark, htmls):
    rows = [(i, f"https://example.test/{i}", h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_awkward_anchors(spark):
    pages = _pages(spark, [h for h, _ in AWKWARD] + [None])
    got = {}
    for r in extract_links(pages).collect():
        got.setdefault(r["page_id"], []).append((r["pos"], r["href"]))
    for i, (_, expected) in enumerate(AWKWARD):
        found = [h for _, h in sorted(got.get(i, []))]
        assert found == expected, (AWKWARD[i][0], found)
        assert [p for p, _ in sorted(got.get(i, []))] == list(range(len(expected)))
    assert len(AWKWARD) not in got


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value if value is not None else "")
                    break


def _reference(html):
    parser = _Anchors()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def test_awkward_anchors_are_what_an_html_parser_reports():
    for html, expected in AWKWARD:
        assert _reference(html) == expected, html


def test_matches_python_html_parser_on_index_pages(spark, small_dir):
    pages = load(spark, small_dir, "index_pages")
    got = {}
    for r in extract_links(pages).orderBy("page_id", "pos").collect():
        got.setdefault(r["page_id"], []).append(r["href"])
    for r in pages.select("page_id", "html").collect():
        expected = _reference(r["html"]) if r["html"] is not None else []
        assert got.get(r["page_id"], []) == expected, r["page_id"]


def test_plan_has_no_python(spark, small_dir):
    plan = extract_links(load(spark, small_dir, "index_pages"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert extract_links(_pages(spark, ["<a href=x>"])).select(F.col("href")).first()[0] == "x"


def _generated_pages():
    import random

    rng = random.Random(20240601)
    words = ["yellow_tripdata_2020-01.parquet", "a b", "x>y", "q?x=1&amp;y=2", "", "/p/2", "it's", 'say "hi"']
    pages = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(0, 8)):
            value = rng.choice(words)
            if '"' in value and "'" in value:
                value = value.replace("'", "")
            if '"' not in value:
                quoted = f'"{value}"'
            else:
                quoted = f"'{value}'"
            if value and " " not in value and ">" not in value and "'" not in value and '"' not in value and rng.random() < 0.3:
                quoted = value
            attrs = [f"{rng.choice(['href', 'HREF', 'Href'])}{rng.choice(['=', ' = ', '='])}{quoted}"]
            for _ in range(rng.randint(0, 2)):
                attrs.insert(rng.randint(0, len(attrs)),
                             rng.choice(['class="c"', "data-href='d'", "title=\" href=no\"", "download", "id=i"]))
            if rng.random() < 0.15:
                attrs = [a for a in attrs if not a.lower().startswith("href")]
            tag = rng.choice(["a", "A"])
            anchor = f"<{tag} {' '.join(attrs)}>t</{tag}>"
            wrapper = rng.random()
            if wrapper < 0.1:
                anchor = f"<!-- {anchor} -->"
            elif wrapper < 0.2:
                anchor = f"<script>var s = '{anchor}';</script>"
            elif wrapper < 0.25:
                anchor = f"<abbr {' '.join(attrs)}>x</abbr>"
            parts.append(anchor)
        pages.append("<p>" + "\n".join(parts) + "</p>")
    return pages


def test_generated_markup_matches_python_html_parser(spark):
    htmls = _generated_pages()
    got = {}
    for r in extract_links(_pages(spark, htmls)).collect():
        got.setdefault(r["page_id"], []).append((r["pos"], r["href"]))
    for i, html in enumerate(htmls):
        assert [h for _, h in sorted(got.get(i, []))] == _reference(html), html
