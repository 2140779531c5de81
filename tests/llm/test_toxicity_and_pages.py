"""Toxicity by held-out accuracy; main text by pages written for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldops.llm import main_text, toxicity


def test_held_out_accuracy(spark, sf_small):
    sf_large = sf_small.replace("sf0.01", "sf0.1")
    out = toxicity.document_toxicity(spark, sf_large).join(spark.read.parquet(f"{sf_large}/labels.parquet"), "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in out.where("held_out").groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n[1, 0]) > 0.8 and n[1, 1] / (n[1, 1] + n[0, 1]) > 0.75


def test_misspelt_words_and_odd_texts(spark):
    # Sentences and labels are made up for the test.
    mild = [f"the {a} {b} was open on day {i}" for i, (a, b) in enumerate(zip(["shop", "road", "park"] * 30, ["gate", "door"] * 45, strict=True))]
    rude = [t + " you rotten scoundrel" for t in mild[:45]]
    rows = [(i, t, 0) for i, t in enumerate(mild)] + [(1000 + i, t, 1) for i, t in enumerate(rude)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None), (None, 1)], "doc_id long, toxic int")
    asked = [(2001, "the park gate was open " * 500), (2002, "the park gate was open " * 500 + "rottten scoundrell"), (2003, None), (2004, " ")]
    df = spark.createDataFrame([r[:2] for r in rows] + asked, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = {r.row.doc_id: r.score for r in toxicity.score_toxicity(df, labels).collect()}
    assert got[2002] > 0.5 > got[2001] and got[2003] == got[2004] and got[2003] < 0.5
    assert toxicity.score_toxicity(df, labels.limit(0)).count() == df.count()
    assert toxicity.score_toxicity(df.limit(0), labels).count() == 0


PARAGRAPHS = ["The council met on Tuesday to talk about the new bridge &amp; its cost.",
              "Work on it will\n  start <b>next</b> spring, said the mayor, and last two years.", "It is late."]
WANTED = "\n\n".join(["A new bridge", PARAGRAPHS[0].replace("&amp;", "&"),
                      "Work on it will start next spring, said the mayor, and last two years.", "It is late."])
ARTICLE = "<h1>A new bridge</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
AROUND = ['<nav><a href="/">Home</a> <a href="/news">News</a></nav>', '<div class="sidebar"><p>Most read this week on our site</p></div>',
          '<section id="comments"><div class="comment"><p>I do not think that this bridge is a good idea at all.</p></div></section>',
          "<footer>&copy; The Paper</footer>", "<script>var p = '<p>no</p>';</script>", '<form><label>Search</label><input></form>',
          '<div class="cookie-notice">We use cookies to make this site work.</div>', "<!-- <p>hidden</p> -->"]


@pytest.mark.parametrize("wrap", ["<article>{}</article>", '<div class="post">{}</div>', '<main><div id="content">{}</div></main>'])
def test_article_without_what_surrounds_it(wrap):
    page = f"<html><head><title>x</title></head><body>{AROUND[0]}{AROUND[6]}{wrap.format(ARTICLE)}{''.join(AROUND[1:])}</body></html>"
    assert main_text.extract([page], main_text.trained()) == [WANTED]


@pytest.mark.parametrize("header", [
    '<header class="site-header"><h2>Site</h2></header>', '<div id="header"><h1>Site</h1></div>',
    '<header><h1><a href="/">The Daily Site</a></h1><p>News every day</p></header>',
    '<header class="site-header"><h2>Site</h2><nav><a href="/">Home</a><a href="/b">About</a></nav></header>'])
@pytest.mark.parametrize("around", ['id="page"', 'class="wrapper"', 'class="site"'])
def test_site_header_within_a_wrapper_of_the_page(around, header):
    pages = [f"<html><body><div {around}>{header}{main.format(ARTICLE)}<footer><p>The Paper</p></footer></div></body></html>"
             for main in ("<main>{}</main>", "<article>{}</article>", '<div id="content">{}</div>')]
    assert main_text.extract(pages, main_text.trained()) == [WANTED] * 3


@pytest.mark.parametrize("inside", [
    "<script>for(i=0;i<n;i++){f(i);}</script>", "<SCRIPT>if (a<b) c()</Script >", "<script><!-- never closed </script>",
    "<script><!-- w('<script>f()</script>') --></script>", "<style>/* a<b */</style>", "<title>x<y</title>"])
def test_text_after_less_than_signs_in_scripts(inside):
    page = main_text.Page(f"<div>{inside}<p>The article.</p><p>Its end.</p></div>")
    assert [text for _, text in page.blocks] == ["The article.", "Its end."]


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p>never closed <b>at all"), (5, "<" * 5000), (6, '<a href="' + "x" * 50_000),
            (7, "<div>" * 2000 + "deep inside" + "</div>" * 2000)]
    df = spark.createDataFrame(rows, "page_id long, html string").withColumn("main_text", F.lit("clash"))
    got = {r.row.page_id: r.main_text for r in main_text.extract_main_text(df).collect()}
    assert (got[1], got[2], got[3], got[4]) == ("", "", "plain words", "never closed at all") and len(got) == 7
    assert main_text.extract_main_text(df.limit(0)).count() == 0
