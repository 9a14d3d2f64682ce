"""Main-text extraction on made-up pages, held-out accuracy of the quality classifiers, and the whole pipeline."""

import corpus_pipeline
from pyspark.sql import functions as F

from hearthwatch.llm.extraction import extract_main_text, main_text
from hearthwatch.llm.quality import good_documents, score_quality

# A made-up page with the usual boilerplate around its article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<nav><a href="/">Home</a> <a href="/about">About us</a></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for you and for everybody else.</p></div>
<article><h1>Fish &amp; chips</h1><p>The   first paragraph
 is a sentence about food.</p><script>var a = "<p>no</p>";</script><p>Short.</p><ul><li>salt<li>vinegar</ul></article>
<div class="comments"><p>A reader says that this is quite a long comment about the article above.</p></div>
<footer>All rights reserved</footer></body></html>"""


def test_the_article_is_kept_without_boilerplate():
    assert main_text(PAGE) == (
        "Fish & chips\n\nThe first paragraph is a sentence about food.\n\nShort.\n\nsalt\n\nvinegar"
    )


def test_odd_pages_have_defined_texts(spark):
    pages = ["", None, "<nav>Home</nav>", "<article><p>never closed", "<" * 50, "<article>" + "<div>" * 3000 + "deep"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert (got[0], got[1], got[2], got[3], got[5]) == ("", "", "", "never closed", "deep")
    assert extract_main_text(rows.limit(0)).count() == 0


def test_text_after_an_inline_element_or_an_empty_drawing_is_kept():
    # Made-up fragments; each stands inside a paragraph and directly in the article.
    fragments = [
        '<a class="related" href="/x">Elsewhere</a>',
        '<span class="share">Share <span>this</span> now</span>',
        '<a class="related" href="/x">One <a href="/y">two</a>',
        '<svg class="icon" viewBox="0 0 1 1"/>',
        '<svg/>',
        '<svg-icon name="x"></svg-icon>',
    ]
    for fragment in fragments:
        for page in (f"<p>Before {fragment} after.</p><p>Next.</p>", f"Before {fragment} after.<p>Next.</p>"):
            text = main_text(f"<body><article>{page}</article></body>").split()
            assert (text[0], text[-2:]) == ("Before", ["after.", "Next."]), fragment
    crossed = '<article><a class="related" href="/x"><p>Elsewhere</a> after.</p><p>Next.</p></article>'
    assert main_text(crossed) == "after.\n\nNext."


def test_names_taken_from_an_articles_words_do_not_remove_its_text():
    prose = "<p>This made-up sentence is long enough to count as running text, since it goes on for a while.</p>"
    kept = [
        f'<h2 id="legal-status">Heading</h2>{prose}',
        f'<h2 class="section-header"><span id="Social_life">Heading</span></h2>{prose}',
        f'<header class="entry-header"><h1>Heading</h1></header>{prose}',
        f'<section id="related-work"><h2>Heading</h2>{prose}</section>',
        f'<section class="related-work"><h2>Heading</h2><div class="content">{prose}</div></section>',
        '<section id="related-work"><h2>Heading</h2><p>Short.</p></section>',
    ]
    for part in kept:
        text = main_text(f"<body><article>{prose}{part}{prose}</article></body>")
        assert "Heading" in text and text.count("\n\n") == 3, part
    assert "Heading" in main_text(f'<main>{prose}<section id="related-work"><h2>Heading</h2>{prose}</section></main>')


def test_boilerplate_inside_an_article_is_left_out():
    prose = "<p>This made-up sentence is long enough to count as running text, since it goes on for a while.</p>"
    left_out = [
        '<div class="share">Unwanted</div>',
        '<section id="related"><h2>Unwanted</h2><ul><li><a href="/a">Another page</a><li><a href="/b">One more</a></ul></section>',
        f'<div id="comments" class="comments-area"><h2>Unwanted</h2>{prose}</div>',
    ]
    for part in left_out:
        assert "Unwanted" not in main_text(f"<body><article>{prose}{part}{prose}</article></body>"), part


def test_quality_on_documents_held_out_of_training(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(4)) == 0
    scored = score_quality(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    right = scored.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right >= 0.95


def test_documents_are_all_kept_without_labels_of_both_qualities(spark):
    docs = spark.createDataFrame([(1, None, None, None, 1.0), (2, "a b", "s", "en", 2.0)],
                                 "doc_id long, text string, source string, lang string, score double")
    for labels in ([], [(1, 1), (2, 1)], [(1, 0), (2, None)]):
        kept = good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert kept.columns == docs.columns and kept.count() == 2
    assert good_documents(docs.limit(0), spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")).count() == 0


def test_each_row_is_judged_by_itself(spark):
    good, poor = "This is a calm sentence of made-up prose, and it goes on for a while.", "BUY BUY BUY 99 99 !!! $$$ BUY BUY 99"
    rows = [(i, good if i % 2 else poor, "s", "en") for i in range(200)]
    # One id stands for a good and a poor text, and two rows have no id.
    rows += [(500, good, "s", "en"), (500, poor, "s", "en"), (None, good, "s", "en"), (None, poor, "s", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    kept = good_documents(docs, labels)
    assert kept.count() == 102 and kept.where(F.col("text") != good).count() == 0


def test_the_pipeline_packs_what_its_stages_keep(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").distinct()
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0
    assert used.where("n <> end or n > 4096").count() == 0
    assert packed.where("doc_id is not null").join(documents, "doc_id", "left_anti").count() == 0
