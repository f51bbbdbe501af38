"""Quality rules, languages, scores and page texts on small tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.llm.conftest import made_up_rows
from vacancylake.llm import relevance_scores
from vacancylake.llm.language_id import document_languages, identify_language, known_languages
from vacancylake.llm.quality_rules import judge_documents
from vacancylake.llm.relevance_scores import GUESS_WEIGHT, PAIR_WEIGHT, score_documents
from vacancylake.llm.style_tree import MIN_PAGES, importance, main_text, main_texts, site_features


def test_counts_and_lines_shared_by_a_source(spark, docs, no_docs):
    found = judge_documents(docs).collect()
    assert len(found) == len(made_up_rows())
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in made_up_rows() if r[0] is not None}
    assert all(r.n_words == len(words[r.doc_id]) and r.word_chars == len("".join(words[r.doc_id])) for r in found if r.doc_id is not None)
    assert next(r for r in found if r.doc_id == 49).n_repeat_words == 500
    assert judge_documents(no_docs).count() == 0
    # Made-up documents that share one long line and have a few words of their own.
    line = " ".join(f"w{i}" for i in range(80))
    own = lambda i, n: " ".join(f"x{i}y{j}" for j in range(n))
    rows = [(i, f"{line}\n{own(i, 5)}", "s") for i in range(30)] + [(i, f"{line}\n{own(i, 90)}", "s") for i in range(30, 40)]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert kept == {i: i >= 30 for i in range(40)}


def test_line_limit_is_exact_in_large_sources(spark):
    # Made-up sources of 15,000 and 15,001 texts: 30 that share a line are 0.2 percent of the first only.
    line = " ".join(f"w{i}" for i in range(80))
    text = F.when(F.col("id") < 30, F.concat(F.lit(f"{line}\n"), F.col("id"))).otherwise(F.concat(F.lit("own "), F.col("id")))
    of = lambda source, n: spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit(source).alias("source"))
    for source, n, kept in (("a", 15_000, 0), ("b", 15_001, 30)):
        assert judge_documents(of(source, n)).where("kept").count() == kept


def test_words_in_repeated_windows_match_a_plain_count(spark):
    def count(words: list[str]) -> int:
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})

    # Made-up texts of few different words, so that windows repeat, touch and overlap.
    chance = random.Random(3)
    texts = [" ".join(chance.choice("abcde") for _ in range(n)) for n in range(60)] + ["a a a", "a a a a", "a b c a b c", "a b c d a b c"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("source", F.lit("s"))
    found = {r.doc_id: r.n_repeat_words for r in judge_documents(table).collect()}
    assert found == {i: count(text.split()) for i, text in enumerate(texts)}


def test_held_out_texts_get_their_language(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    found = found.where("held_out and lang is not null and lang_pred != 'und'").toPandas()
    assert len(found) > 100 and (found.lang == found.lang_pred).mean() > 0.97


def test_texts_without_letters_have_no_language(docs, no_docs):
    kept = known_languages(docs)
    assert kept.columns == docs.columns
    letters = [r for r in made_up_rows() if any(c.isalpha() for c in r[1] or "")]
    assert kept.count() == len(letters)
    assert known_languages(no_docs).count() == 0
    assert known_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(letters)
    assert {r.lang_pred for r in identify_language(docs.select("text"), {}).collect()} == {"und"}


def test_texts_like_the_targets_score_higher(spark, docs, no_docs):
    # Made-up corpus: half of it looks like the targets.
    rows = [(i, ("the sea is calm " if i % 2 else "zx#9 qq%% 77 kj ") * 20) for i in range(40)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in score_documents(corpus, corpus.where("doc_id in (1, 3, 5)")).collect()}
    assert min(s for i, s in scores.items() if i % 2) > 0 > max(s for i, s in scores.items() if i % 2 == 0)
    assert {r.score for r in score_documents(docs, docs.limit(0)).where("n_chars = 0").collect()} == {None}
    assert score_documents(no_docs, docs).count() == 0


def test_scores_learn_words_of_any_script(spark):
    # Made-up texts: both kinds have the same lengths, spaces and signs, and differ in their words alone.
    kinds = [("море тихо", "небо ясно"), ("\u6d77\u5f88\u9759", "\u5929\u5f88\u84dd"), ("calm seas", "seas calm")]
    for kind in kinds:
        rows = [(i, " ".join([kind[i % 2]] * 20)) for i in range(20)]
        corpus = spark.createDataFrame([*rows, (None, None), (99, " ")], "doc_id bigint, text string")
        scores = {r.doc_id: r.score for r in score_documents(corpus, corpus.where("doc_id in (1, 3, 5)")).collect()}
        odd, even = ([scores[i] for i in range(20) if i % 2 == k] for k in (1, 0))
        assert min(odd) > max(even) and scores[None] is None


def test_losses_match_a_plain_count_without_the_document(spark, monkeypatch):
    monkeypatch.setattr(relevance_scores, "RANGE_CHARS", 100)
    # Made-up texts of few words, so that words and pairs repeat within and across texts.
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcdef", k=draw.randint(1, 30))) for _ in range(30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    chosen = set(range(0, 30, 3))
    found = {r.doc_id: r for r in score_documents(table, table.where("doc_id % 3 = 0")).collect()}
    events = [list(zip(["end", *text.split()], [*text.split(), "end"])) for text in texts]
    share = lambda part, whole: part / whole if whole else 1 / 7
    for i, own in enumerate(events):
        for name, members in (("corpus_loss", set(range(30))), ("target_loss", chosen)):
            pairs = Counter(pair for j in members - {i} for pair in events[j])
            words, before = Counter(), Counter()
            for (a, b), n in pairs.items():
                words[b] += n
                before[a] += n
            single = lambda b: (1 - GUESS_WEIGHT) * share(words[b], words.total()) + GUESS_WEIGHT / 7
            bits = sum(-math.log2(PAIR_WEIGHT * share(pairs[a, b], before[a]) + (1 - PAIR_WEIGHT) * single(b)) for a, b in own)
            assert math.isclose(found[i][name], bits / len(own), rel_tol=1e-9)


def test_main_text_without_marked_and_repeated_branches(spark):
    # Made-up pages of one host: a box without a telling name repeats, the text does not.
    page = "<body><nav>Menu</nav><div class=box>Call us  now</div><div class=t><p>Text {0} &amp; <b>more</b><p>End {0}</div><div class='comment-list'>Nice</div><script>x('</p>')</script>"
    rows = [(i, "http://a.example.test/p", page.format(i)) for i in range(MIN_PAGES + 5)]
    rows += [(100, None, None), (None, "x", "<article>One<br>two</article>rest"), (101, "http://b.example.test", "<p>a <")]
    found = {r.page_id: (r.text, r.n_chars) for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3] == ("Text 3 & more End 3", 19)
    assert found[100] == ("", 0) and found[None][0] == "One two" and found[101][0] == "a <"


def test_copies_of_a_page_and_marked_articles_keep_their_text(spark):
    # Made-up hosts: one stores a page many times beside others, one repeats an article on different pages.
    rows = [(i, "http://a.example.test/p", f"<html><body><div class=t>Text {max(i, 15)}</div></body></html>") for i in range(19)]
    rows += [(i, "http://b.example.test/p", f"<body><article class=a>Same</article><article class=b>Text {i}</article>") for i in range(20, 40)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Text {max(i, 15)}" if i < 20 else f"Same Text {i}" for i, *_ in rows}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<p>Text <span class="ad">Buy</span> more text</p>', "Text more text"),
        ('<div><p>Text <span class="ad">Buy <p>next</div>', "Text next"),
        ('<p>a<span class="ad"><span>b</span>c</span>d</p>', "a d"),
        ('<a class="ad"><div>Buy</div></a><p>Text', "Text"),
        ('<div class="content has-sidebar"><p>Text</div><div class="site-footer">Mail', "Text"),
        ("<ul><li><p>One<li>Two</ul></b></p>three", "One Two three"),
        ("<div>" * 20_000 + "Deep", "Deep"),
    ],
)
def test_markup_that_pages_leave_open_or_mark_within_a_line(page, text):
    assert main_text(page) == text


def test_menus_without_telling_names_go_by_the_site_tree(spark):
    # Made-up pages of one host, all boxes named alike.
    page = "<div>Home Jobs Help</div><div><h1>Title {0}</h1><p>Text {0}</div><div><p>Mail us</div>"
    rows = [(i, "http://a.example.test/p", page.format(i)) for i in range(MIN_PAGES)]
    found = main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i} Text {i}" for i in range(MIN_PAGES)}


def test_importance_matches_a_plain_entropy(spark):
    # Made-up pages: one box with text from a few, always in the same elements; a number keeps the pages different.
    draw = random.Random(6)
    texts = [draw.choice("abcd") for _ in range(50)]
    rows = [("a", f"<div>{text}</div><p>{i}") for i, text in enumerate(texts)] + [("a", f"<div>{texts[0]}</div><p>0")]
    found = importance(site_features(spark.createDataFrame(rows, "host string, html string"))).collect()
    entropy = -sum(n / 50 * math.log(n / 50) for n in Counter(texts).values()) / math.log(50)
    assert [r.pages for r in found] == [50, 50]
    assert sorted(r.importance for r in found) == pytest.approx([entropy, 1])
