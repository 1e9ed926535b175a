"""Contamination, quality rules, articles, url verdicts and quotations on small made-up rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.llm import contamination, page_text, quality_rules, quotations, url_filters


def test_contamination(spark, monkeypatch):
    item = " ".join(f"word{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (2, "Short ITEM"), (3, item), (4, None), (5, "?!"), (1, item)], "item_id long, text string")
    rows = [(1, f"Before: {item.upper()}, after"), (2, " ".join(item.split()[:12])), (3, "a short-item here"), (4, "shorts item"), (5, None), (6, ""), (7, "filler " * 100_000 + "short item")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hits", F.lit("older"))

    def found():
        result = contamination.find_items(docs, benchmark).withColumn("bad", contamination.is_contaminated())
        return {r.doc_id: (r.n_words, [h.word for h in r.hits], r["items"], r.bad, r.hits) for r in result.collect()}

    first = found()
    assert first[1][:4] == (22, list(range(1, 21)), ["1", "3"], True)
    start, end = first[1][4][0].start, first[1][4][-1].end
    assert rows[0][1][start:end] == item.upper()
    assert [first[i][:4] for i in range(2, 7)] == [(12, [], [], False), (4, [1, 2], ["2"], True), (2, [], [], False), (0, [], [], False), (0, [], [], False)]
    assert first[7][:4] == (100_002, [100_000, 100_001], ["2"], False)
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 5)  # one automaton for each item
    assert found() == first
    assert contamination.find_items(docs, benchmark.limit(0)).where("doc_id = 1").first().n_words == 22


def test_quality_measures(spark):
    texts = ["a a a a", "one two three one two three four", "x\ny\nx\n \n \nx", None, "", " \t", "# a*b | <c>", "é è  ü", "a b c " * 30_000, "fine words " + " ".join(f"n{i}" for i in range(60))]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        trios = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(trios)
        repeated = {k + j for k, t in enumerate(trios) if seen[t] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)), i
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality_rules.judge(docs.limit(0)).collect() == []


def test_bad_host_takes_its_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "a b"
    rows = [(i, good if i % 10 else bad, f"host{i % 7}") for i in range(700)] + [(1000 + i, bad if i % 10 else good, "spam") for i in range(200)] + [(2000, bad, "tiny"), (2001, good, "tiny")]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept[1] and kept[2001] and not kept[0] and not kept[1000] and not kept[2000]


PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><div class="x">Our Site</div><div class="y"><a href=1>Home</a> <a href=2>News</a></div>
<div class="body"><h2>Title {0} &amp; more</h2><p>First   <b>bo</b>ld<br>line {0}<p>Second &eacute;<ul><li>one {0}<li>two</ul></div>
<div class="comments"><p>reader {0}</p></div><form><p>search {0}</p></form><div class="x">Our Site</div></body>"""


def test_articles_without_article_elements(spark):
    rows = [(i, f"http://h{i % 2}.org/{i}", PAGE.format(i)) for i in range(12)] + [(20, "http://h1.org/", None), (21, None, "<p>a < b &lt; c"), (22, "x", ""), (23, "http://z.org", "<article><header><h1>T</h1></header><p>" + "long " * 100_000 + "<aside>no</aside></article><footer>f</footer>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5).withColumn("text", F.lit("older"))
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    for i in range(12):
        assert found[i] == f"Title {i} & more\n\nFirst bold line {i}\n\nSecond é\n\none {i}\n\ntwo"
    assert (found[20], found[21], found[22]) == ("", "a < b < c", "")
    assert found[23] == "T\n\n" + ("long " * 100_000).strip()
    assert page_text.extract_text(pages.limit(0)).collect() == []


def test_every_template_of_a_host_keeps_its_text(spark):
    side = '<div class="sidebar">more</div>'
    templates = [
        "<body><article><p>text {0}</article>" + side,
        '<body><div class="content"><p>text {0}</div>' + side,
        '<html class="no-banner"><body class="has-sidebar"><article><p>text {0}</article>' + side,
        '<body><div class="layout sidebar"><main class="post share"><p>text {0}</main></div>' + side,
        '<body><div class="content sidebar"><p>text {0}</div>' + side,
        '<body><form id="page"><p>text {0}</form>' + side,
        '<body><div class="main-menu">menu {0}</div><div class="text"><p>text {0}</div>' + side,
    ]
    rows = [(i, "http://one.org/", templates[i % len(templates)].format(i)) for i in range(35)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"text {i}" for i in range(35)}


def test_template_text_inside_articles_goes(spark):
    notice, perks, more = '<div class="x1">Join our letter</div>', '<ul class="x2"><li>Free<li>Weekly</ul>', '<ul class="x3"><li><a href=1>Other {0}</a><li><a href=2>Another {0}</a></ul>'
    page = "<body><article><h1><a href=0>Title {0}</a></h1>{1}<p>first {0}<p>second {0}" + perks + more + "</article>"
    rows = [(i, "http://one.org/", page.replace("{1}", notice if i % 2 else "").format(i)) for i in range(12)]
    rows += [(100 + i, "http://two.org/", "<article><h1>Same</h1><p>article</article>") for i in range(4)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nfirst {i}\n\nsecond {i}" for i in range(12)} | {100 + i: "Same\n\narticle" for i in range(4)}


def _articles(pages: list[str]) -> list[str]:
    """Texts of made-up pages of one host, without a session."""
    whole, *others = map(page_text.wrapper, pages)
    for other in others:
        whole = page_text.align(whole, other)
    template = set(page_text.left_out(whole))
    return [page_text.article(page, template) for page in pages]


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ("<svg-icon></svg-icon>", ""),
        ("<title-bar>Bar</title-bar>", "Bar\n\n"),
        ("<p>See <svg viewBox='0 0 1 1'><path d='M0'/><title>x</title></svg>this <svg/>sign</p>", "See this sign\n\n"),
        ("<p>Press <button>Go</button>here</p>", "Press here\n\n"),
        ("<button>Share", ""),
        ("<select><option>1<option>2</select><template><div>later</div></template><noscript><p>No script</p></noscript>", ""),
    ],
)
def test_only_the_hidden_element_itself_goes(part, text):
    assert _articles([f"<body><article><h1>T</h1>{part}<p>after</p></article>"]) == [f"T\n\n{text}after"]


@pytest.mark.parametrize("around", ["<article>{}</article>", '<div class="text">{}</div>', "{}"])
@pytest.mark.parametrize(
    ("part", "text"),
    [
        ("<h2>Background</h2>", "Background"),
        ('<h2 class="part">Background</h2>', "Background"),
        ("<blockquote><div class='q'>To be</div></blockquote>", "To be"),
        ("<ol><li><a href=1>One, 1999</a><li><a href=2>Two, 2001</a></ol>", "One, 1999\n\nTwo, 2001"),
        ('<ul class="references"><li><a href=1>One, 1999</a><li><a href=2>Two, 2001</a></ul>', "One, 1999\n\nTwo, 2001"),
    ],
)
@pytest.mark.parametrize("every", [1, 2])
def test_shared_parts_of_articles_stay(around, part, text, every):
    pages = ["<body>" + around.format(f"<h1>Title {i}</h1><p>first words of {i}</p>{part if i % every == 0 else ''}<p>more words of {i}</p>") for i in range(6)]
    expected = [f"Title {i}\n\nfirst words of {i}\n\n{text + chr(10) * 2 if i % every == 0 else ''}more words of {i}" for i in range(6)]
    assert _articles(pages) == expected


def test_article_published_at_several_addresses_keeps_its_body():
    copy = '<body><article><h1>Copy</h1><section class="report"><p>the same body</p></section></article>'
    other = "<body><article><h1>Title {0}</h1><p>text {0}</p></article>"
    assert _articles([copy] * 3 + [other.format(i) for i in range(4)]) == ["Copy\n\nthe same body"] * 3 + [f"Title {i}\n\ntext {i}" for i in range(4)]


def test_wrapper_finds_unlisted_template_blocks():
    page = '<body><div id="top"><ul><li><a href=1>Start</a><li><a href=2>News</a></ul></div><div>Our town paper</div><div class="k7"><h1>Title {0}</h1><p>many words of {0}</p><div class="k8"><h3>Letters</h3><p>Every week</p></div></div>'
    pages = [page.format(i) for i in range(5)]
    assert _articles(pages) == [f"Title {i}\n\nmany words of {i}" for i in range(5)]
    assert "Our town paper" in page_text.article(pages[0], set()) and "Every week" in page_text.article(pages[0], set())


def test_url_verdicts(spark):
    link = '<link href="{}" rel="canonical">'
    chain = [(i, f"http://a{i}.com/x", link.format(f"https://a{i + 1}.com/x/#top")) for i in range(9)]
    rows = [*chain, (9, "http://a9.com/x", '<meta http-equiv="refresh" content="0; url=//shop.net/y">'), (20, "HTTP://B.example.NET/en/1?q#f", None), (21, "http://example.net", ""), (22, None, None), (23, "no scheme", "")]
    rows += [(30, "http://c.com/1", link.format("http://d.net/1")), (31, "http://c.org/fr/1", link.format("http://d.net/1")), (32, "http://d.net/1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("verdict", F.lit("older"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i][2:] == (None, "block") for i in range(10))  # all alias shop.net/y
    assert found[20] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert found[21] == ("example.net", "", None, "allow") and found[22] == found[23] == ("", "", None, "allow")
    assert (found[30][3], found[31][2:], found[32][2:]) == ("allow", ("org/fr/", "allow"), ("net/", "block"))


def test_aliases_with_character_references_and_without_address(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://a.com/?x=1&y=2", ""), (2, "http://b.net/", link.format("http://a.com/?x=1&amp;y=2")), (3, "http://c.net/", link.format("http:&#x2F;&#47;d.com/?q&r=&eacute;")), (4, "http://d.com/?q&r=é", "")]
    rows += [(5, None, link.format("http://b.net/")), (6, None, ""), (7, "no scheme", "")]
    found = url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}


def test_quotations(spark):
    """Made-up mail: nested quotes, a partial quote, a passage that nobody wrote, repeated and missing ids."""
    rows = [
        ("a", 1, "Shall we meet?\nMonday suits me."),
        ("b", 2, "> Shall we  MEET?\n> Monday suits me.\nYes."),
        ("c", 3, "No.\n>Yes.\n> > Shall we meet?\n> > Monday suits me."),
        ("d", 4, "Why?\n> Monday suits me."),
        ("e", 5, "> lost words\nHello"),
        ("f", 6, None),
        ("f", 6, None),
        (None, 7, "> Yes.\nwho"),
        ("g", None, "> Yes."),
    ]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id string, sent_at long, text string")).collect()
    assert len(found) == len(rows)
    by_id = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in found}
    assert by_id["a"] == ("a", None, 0, "Shall we meet?\nMonday suits me.")
    assert by_id["b"] == ("a", "a", 1, "Yes.") and by_id["c"] == ("a", "b", 2, "No.") and by_id["d"] == ("a", "a", 1, "Why?")
    assert by_id["e"] == ("e", None, 0, "Hello") and by_id["f"] == ("f", None, 0, "") and by_id[None] == (None, None, 0, "who") and by_id["g"] == ("g", None, 0, "")


def test_messages_that_share_an_id_cannot_answer_each_other_in_a_circle(spark):
    # Made-up mail: "a" was sent twice, and its second copy quotes the answer to the first.
    rows = [("a", 1, "first words"), ("b", 2, "> first words\nan answer"), ("a", 3, "> an answer\nmore")]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id string, sent_at int, text string")).collect()
    assert {(r["message_id"], r["conversation_id"], r["parent_id"], r["depth"]) for r in found} == {("a", "a", None, 0), ("b", "a", "a", 1)}


def test_shared_lines_do_not_join_conversations(spark):
    # Made-up mail: a signature that several messages end with, and two equal answers to different questions.
    sign = ["-- ", "Ann Example", "Example Street 1"]
    rows = [
        ("a", 1, "\n".join(["old news", *sign])),
        ("b", 2, "\n".join(["long intro", "new question", *sign])),
        ("c", 3, "\n".join(["> new question", *("> " + line for line in sign), "an answer"])),
        ("d", 4, "Thanks\n> old news\n> " + "\n> ".join(sign)),
        ("e", 5, "Thanks\n> an answer"),
        ("f", 6, "Welcome\n> Thanks\n> > an answer"),
        ("g", 7, "Thanks"),
        ("h", 8, "For what?\n> Thanks"),
    ]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id string, sent_at int, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {"a": None, "b": None, "c": "b", "d": "a", "e": "c", "f": "e", "g": None, "h": "g"}


def test_quotations_of_one_popular_message(spark, monkeypatch):
    """Made-up mail: forty answers to one message and a chain of eight, with either way to look messages up."""
    rows = [("start", 0, "who comes along?")]
    rows += [(f"a{i:02}", 1 + i, f"I do, says number {i}\n> who comes along?") for i in range(40)]
    rows += [("c0", 100, "first of a chain")] + [(f"c{i}", 100 + i, f"link {i}\n> {'first of a chain' if i == 1 else f'link {i - 1}'}") for i in range(1, 9)]
    table = spark.createDataFrame(rows, "message_id string, sent_at int, text string")
    for frequent in (3, 1000):  # only the popular message is broadcast, then all are
        monkeypatch.setattr(quotations, "FREQUENT", frequent)
        found = {r["message_id"]: (r["conversation_id"], r["parent_id"], r["depth"]) for r in quotations.link_quotations(table).collect()}
        assert len(found) == len(rows)
        assert all(found[f"a{i:02}"] == ("a00", "start", 1) for i in range(40)) and found["start"] == ("a00", None, 0)
        assert all(found[f"c{i}"] == ("c0", f"c{i - 1}", i) for i in range(1, 9))
