"""Licence scan, toxicity scores and page extraction, on texts made up for these tests."""

import random
import re
import zlib

import pytest

from deskpulse.llm.html_text import extract_main_text, main_text
from deskpulse.llm.license_scan import NOTICES, scan_licenses
from deskpulse.llm.toxicity import WindowScorer, fit_model, score_toxicity, train_toxicity
from tests.llm.rows import SCHEMA, corpus

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def test_fixed_phrases_equal_brute_force(spark):
    rng = random.Random(1)
    parts = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "-", "é", "x9", "\n"]
    rows = corpus() + [(20_000 + i, " ".join(rng.choices(parts, k=60)), "en", "a", 0) for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "labels")
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for phrase, label in BASE.items()
                  if tuple(words[i:i + len(phrase)]) == phrase]
        starts = [i for i, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({x for _, x in places}))))
    got = scan_licenses(docs).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)


def test_notices_are_found_when_wrapped_and_slightly_edited(spark):
    filler = " ".join(f"word{i}" for i in range(50))
    rows = [(i, f"{filler}\n * {words.replace(' ', chr(10), 3).upper()}.\n{filler}", "en", "a", 0)
            for i, (_, words, _) in enumerate(NOTICES)]
    rows.append((99, f"{filler} licensed version 2 software with or without permission, free of charge", "en", "a", 0))
    labels = {r.doc_id: r.labels.split(",") for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(label in labels[i] for i, (label, *_) in enumerate(NOTICES))
    assert labels[99] == [""]
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


def test_toxicity_is_told_on_held_out_texts(spark):
    rng = random.Random(4)
    syllables = "ka to mi ren sul por ta ne vi lo gar du".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 4])))
    insults = ["blockhead", "nincompoop", "dunderhead", "scoundrel"]
    rows, labels = [], []
    for i in range(900):
        text, toxic = [word() for _ in range(80)], int(i % 6 == 0)
        if toxic:
            for insult in rng.sample(insults, 2):
                text[rng.randrange(80)] = insult
        rows.append((i, " ".join(text), "en", "a", toxic))
        labels.append((i, 1, toxic))
    docs = spark.createDataFrame(rows + [(None, None, None, None, None), (5000, "", "en", "a", 0)], SCHEMA)
    model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = score_toxicity(docs.withColumnRenamed("n_chars", "score"), model).collect()
    assert len(got) == len(rows) + 2
    held = [r for r in got if r.doc_id is not None and r.doc_id < 5000 and r.held_out]
    assert {r.doc_id for r in held} == {i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == (r.doc_id % 6 == 0) for r in held) >= 0.97 * len(held)
    assert all(r.predicted == (r.score >= 0.5) for r in got)
    assert {r.predicted for r in got if r.doc_id is None or r.doc_id == 5000} == {0}


def test_toxic_words_of_a_small_language_are_learned():
    rng = random.Random(5)
    languages = [("ka to mi ren sul por".split(), ["blockhead", "nincompoop"], 3000),
                 ("zu fe wo xi qua jy".split(), ["dummkopfig", "hornochse"], 150)]
    texts = []
    for syllables, insults, n in languages:
        for i in range(n):
            text = ["".join(rng.choices(syllables, k=3)) for _ in range(40)]
            texts.append((" ".join(text + [rng.choice(insults)] * (i % 8 == 0)), int(i % 8 == 0)))
    model = fit_model(texts)
    scorer = WindowScorer(model)
    assert all((scorer.largest_gain(f"zufewo {w} quajy") > model.threshold) == toxic
               for w, toxic in [("dummkopfig", True), ("hornochse", True), ("blockhead", True), ("xixiwo", False)])


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "text", "en", "a", 4)], SCHEMA)
    assert [r.predicted for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()] == [0]


PAGES = [
    ("http://a.example/1", "<body><div class=menu><a href=x>Home</a></div><div class='post p1'><h2>Title &amp; more</h2>"
     "<p>First  <b>bo</b>ld\n text.<p>Second<br>line.<div class='comments'><p>I disagree with all of it, at great length"
     " and with many words that outnumber the post.</div></div><footer>&copy; us</footer></body>",
     "Title & more First bold text. Second line."),
    ("http://a.example/2", "<body><div class=menu>Home</div><div class=\"post p2\"><p>Short.</p></div>"
     "<div class=box>A box with far more words than the post on this page has, none of which belong to it.</div>", "Short."),
    ("http://a.example/3", "<body><div class='post p3'><p>A third post, which makes its kind of container the one that "
     "most text on this host is found in, page by page.</p></div></body>", None),
    ("https://b.example/", "<html><nav>Menu</nav><article><h1>Top</h1><aside>Ad</aside><script>var t='</p>';</script>"
     "<p>Body <i>text</i></p><!-- <p>no</p> --><form>Name</form></article><footer>End", "Top Body text"),
    (None, "just text &lt;here&gt; &eacute;", "just text <here> é"), ("c", None, ""), ("c", "", ""),
    ("http://d.example", "<p>Unclosed <b>tags <p>and > signs <", None),
]


def test_main_text_follows_the_host(spark):
    docs = spark.createDataFrame([(i, u, h, "x") for i, (u, h, _) in enumerate(PAGES)],
                                 "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in extract_main_text(docs).collect()}
    assert len(got) == len(PAGES)
    for i, (url, _, text) in enumerate(PAGES):
        assert got[i].url == url and got[i].n_chars == len(got[i].text)
        if text is not None:
            assert got[i].text == text
    assert extract_main_text(docs.limit(0)).collect() == []


@pytest.mark.parametrize("page", [
    "<body class='post has-sidebar'>{}<div class=sidebar>Tags</div></body>",
    "<body><div class='content-sidebar-wrap'><div class=content>{}</div><div class=sidebar>Tags</div></div></body>",
    "<body><main class='with-nav'><div class=nav><a href=x>A menu longer than all of the text</a></div>{}</main></body>",
    "<body><div class='has-comments'><h1></h1>{}<div class=comments>No.</div></div></body>"])
def test_layout_wrappers_with_noise_words_keep_their_text(page):
    assert main_text(page.format("<p>The text of the page.</p>"), None) == "The text of the page."


@pytest.mark.parametrize("page", [
    "<body><header>Site name</header><div class=post>{}</div></body>",
    "<body><header>Site name</header>{}</body>",
    "<body><article>{}<ul class=comments><li>No!<ul><li>Yes!</ul><li>Why?</ul></article></body>",
    "<body><article>{}<ol class=commentlist><li><p>No!</p></li></ol></article></body>",
    "<body><article><p class=cookie-notice>We use <b>cookies</b>.{}</article></body>",
    "<body><article><p class=ad>Buy this!</p>{}</article></body>",
    "<body><article><span class=advert>Buy <span>this</span>!</span>{}</article></body>"])
def test_small_parts_with_noise_words_are_left_out(page):
    text = "The text of the page, with an <i class=x>ordinary</i> element."
    want = "The text of the page, with an ordinary element."
    assert main_text(page.format(f"<p>{text}</p>"), None) == want
    assert main_text(page.format(f"<p>{text}</p>"), "/body/article") == want


def test_header_of_the_article_stays():
    page = "<body><header>Site</header><article><header><h1>Title</h1></header><p>Text.</article></body>"
    assert main_text(page, None) == "Title Text."


def test_articles_split_over_containers_stay_whole():
    text = "<p>" + "The text goes on. " * 9
    page = (f"<body><div class=box>{text}</div><article><div class=content><div class=intro><p>An intro of some length.</div>"
            f"<div class=text>{text}</div></div><div class=more><a href=x>Other articles</a></div></article></body>")
    want = "An intro of some length. " + ("The text goes on. " * 9).strip()
    assert main_text(page, "/body/article/div.content/div.text") == want


@pytest.mark.parametrize("page", ["<" * 5000, "<p" * 3000, "<a b='" * 2000, "&" * 5000, "<div>" * 3000 + "x", "<!--"])
def test_broken_markup_is_tolerated(page):
    assert isinstance(main_text(page, None), str)
