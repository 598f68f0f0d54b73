import random
import re
from html import unescape
from itertools import combinations

from ledgerlens.llm.page_text import ARTICLE, extract_text, lines_of, main_text, page_text_report, shared_lines


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(60):
        a, b = rng.choices("abcd", k=rng.randrange(7)), rng.choices("abce", k=rng.randrange(7))
        found = sorted(shared_lines(a, b))
        subsequences = {tuple(c) for n in range(len(b) + 1) for c in combinations(b, n)}
        assert tuple(a[i] for i in found) in subsequences
        assert len(found) == max(n for n in range(len(a) + 1) for c in combinations(a, n) if c in subsequences)


def test_lines_of_odd_markup():
    html = """<!DOCTYPE html><head><title>T</title></head><body onload="a>b"><header>Top</header>
      <nav><ul><li>Home<li>About</ul></nav><!-- <p>no</p> --><script>var a="</p><b>";</script>
      <main><header><h1>A &amp; B</h1></header><p>One <b>b</b>old
      line<br>two<p>Three&nbsp;3 &lt;p&gt;<div class="ad-box">Buy</div><form><p>Name</form>
      <section id='comments'>Nice!</section></p>End</main><div hidden>x</div>1 < 2<footer>&copy;</footer>"""
    lines = lines_of(html)
    assert [x for x, place in lines if place == ARTICLE] == [
        "A & B", "One bold line", "two", "Three 3 <p>", "End"
    ]
    assert lines_of("") == [] and lines_of("just text")[0][0] == "just text"
    assert main_text(lines_of("<p>a<script>never closed"), []) == "a"


def test_wrappers_of_the_text_are_kept():
    text = "<p>The text"
    for wrapper in ("content has-sidebar", "elementor-widget-container", "sidebar", "page-with-comments"):
        for inner in (f"<article>{text}</article>", f"<main>{text}</main>"):
            assert main_text(lines_of(f"<div class='{wrapper}'>{inner}</div>"), []) == "The text"
    assert main_text(lines_of(f"<div class='content has-sidebar'>{text}</div>"), []) == "The text"
    assert main_text(lines_of(f"<form>{text}<main><p>Main</main></form>"), []) == "Main"
    teaser = "<aside><article>Read on</article></aside>"
    assert main_text(lines_of(f"<article>{text}<div id=comments><article>Nice</article></div></article>{teaser}"), []) == "The text"


def page(body):
    return f"<body><div>Our shop</div><p>We use cookies</p>{body}<div>Call us</div></body>"


def test_differences_between_neighbours_are_the_text(spark):
    rows = [(i, f"http://a.example/{i}", page(f"<p>Text {i}<p>More {i}, and still more text")) for i in range(6)]
    rows += [(10, "http://b.example/x", page("<p>alone")), (11, None, None), (12, None, "")]
    rows += [(13, "http://c.example/x", "<p>copy"), (13, "http://c.example/x", "<p>copy")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [tuple(r) for r in extract_text(pages.selectExpr("*", "1 AS host", "2 AS text")).collect()]
    assert sorted((i, t) for i, _, t in got) == [
        *((i, f"Text {i}\n\nMore {i}, and still more text") for i in range(6)),
        (10, "Our shop\n\nWe use cookies\n\nalone\n\nCall us"), (11, ""), (12, ""), (13, "copy"), (13, "copy"),
    ]
    assert {u for i, u, _ in got if i == 3} == {"http://a.example/3"}
    assert page_text_report(pages.limit(0)).count() == 0


def test_stored_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    html = {r["page_id"]: r["html"] for r in pages.collect()}
    rows = page_text_report(pages).collect()
    assert len(rows) == len(html)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", html[r["page_id"]], re.DOTALL)[1]
        blocks = re.split(r"</?(?:p|h1|br)>", article)
        lines = (" ".join(unescape(re.sub("</?b>", "", b)).split()) for b in blocks)
        assert r["text"] == "\n\n".join(x for x in lines if x) and r["n_chars"] == len(r["text"])


def test_neighbours_decide(spark):
    """A line that the other pages have is no text; without them it would be."""
    rows = [(i, f"http://a.example/{i}", page(f"<p>Text {i}, told at some length by this page alone")) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    alone = pages.selectExpr("page_id", "concat('http://', page_id, '.example/') AS url", "html")
    assert {r["text"] for r in extract_text(pages).collect()} == {f"Text {i}, told at some length by this page alone" for i in range(4)}
    assert all("We use cookies" in r["text"] for r in extract_text(alone).collect())


def test_very_long_pages(spark):
    body = lambda i: page("".join(f"<p>Line {k} of {i}" for k in range(60_000)))
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", body(i)) for i in range(2)], "page_id long, url string, html string")
    got = extract_text(pages).collect()
    assert all(r["text"].count("\n\n") == 59_999 and "cookies" not in r["text"] for r in got)
