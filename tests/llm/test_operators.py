"""What the corpus operators promise beside the plain counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hiresignal.llm.backoff_lm import score_texts
from hiresignal.llm import bm25_decontamination
from hiresignal.llm.bm25_decontamination import contaminated_documents, holds_benchmark_item
from hiresignal.llm.block_repeats import remove_repeats
from hiresignal.llm.bpe_lexicon import decode_ids, encode_and_decode, encode_texts
from hiresignal.llm.covering_simhash import BITS, covering_masks, near_duplicate_groups
from hiresignal.llm.html_mincut import extract_main_text, main_text, minimum_cut
from hiresignal.llm.license_diagonals import license_labels
from hiresignal.llm.line_dedup import keep_lines, repeated_line_bitmaps
from hiresignal.llm.quality_ftrl import quality_score, train_quality
from hiresignal.llm.quality_ledger import passes, quality_ledger, rule_ablation, rule_mask
from hiresignal.llm.queries import tokenized, tokenizer_file

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><h2>My site</h2><a href=/>Home</a></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
<div id="content"><h1>How rivers &amp; seas meet</h1><p>The river runs to the sea over many
  miles of open land.<br>It carries <b>sand</b>.<p>Yes.</p><div class="share"><a>Send</a> <a>Mail</a></div></div>
<div class="sidebar"><p>Ten things you will not believe about rivers and lakes in the north of the country.</p></div>
<section id="comments"><p>I read this with great interest and I agree with all that was said in it.</p></section>
<form><p>Sign up for our letter. <input name=x></p></form><div class="cookie-notice">We use cookies on this site.</div>
<footer><p>All rights reserved by the publisher of this site.</p></footer></body></html>"""  # made up for the test


def test_main_text_leaves_out_boilerplate():
    assert main_text(PAGE) == ("How rivers & seas meet\n\nThe river runs to the sea over many miles of open land. "
                               "It carries sand.\n\nYes.")


STORY = ("The river runs to the sea over many miles of open land, and it carries sand and stones on its way. Where it meets "
         "the tide it slows down, drops what it has carried and builds new land year after year.")
REMARK = "I read this with great interest, and I agree with all that was said in it about the river."  # made up for the test


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><p>{}</p></body>',
    '<body class="no-sidebar"><article><p>{}</p></article></body>',
    '<div class="has-sidebar"><article><p>{}</p></article><div class="sidebar"><p>Ten things to read.</p></div></div>',
    '<form id="aspnetForm"><div class="header">A site of rivers.</div><div><p>{}</p></div><footer>All rights reserved.</footer></form>',
    '<form><div class="has-sidebar"><main><p>{}</p></main></div></form><p class="notice">Please turn on scripts for this site.</p>',
])
def test_wrappers_of_the_whole_page_are_no_boilerplate(page):
    assert main_text(page.format(STORY)) == STORY


@pytest.mark.parametrize("story", ["<article><p>{}</p></article>", "<div><p>{}</p></div>", "<main><p>{}</p></main>"])
def test_comments_and_teasers_stay_boilerplate_even_as_articles(story):
    remarks = f'<div id="comments">{f"<article><p>{REMARK}</p></article>" * 5}</div>'
    assert main_text(f"<body>{story.format(STORY)}{remarks}<form><p>{REMARK}</p></form></body>") == STORY


def test_deep_nesting_keeps_short_headings():
    text = "The river runs to the sea over many miles of open land, and it carries sand and stones on its way."
    body = f"<p>{text}</p><div><h2>Sand</h2></div><p>{text}</p>"
    wanted = f"{text}\n\nSand\n\n{text}"
    assert [main_text("<div>" * depth + body) for depth in (1, 29, 31, 60, 2000)] == [wanted] * 5


SHORT = "The river runs to the sea over many miles of open land and it carries sand and stones on its way."


@pytest.mark.parametrize("page, wanted", [
    (f"<p>{SHORT}</p><p><a href=x>Read more here</a></p><p>{SHORT}</p>", [SHORT] * 2),
    (f"<p>{SHORT}</p><p><a href=x>Read more</a></p>" * 6, [SHORT] * 6),
    ("<p>“Are you there?”</p><p>“Yes.”</p><p>“Come in, then.”</p>", ["“Are you there?”", "“Yes.”", "“Come in, then.”"]),
    ("<nav><a href=x>Home</a></nav><p>Copyright 2020</p>", []),
])
def test_short_articles_without_a_named_element(page, wanted):
    assert main_text(page) == "\n\n".join(wanted)


@pytest.mark.parametrize("page", ["<![foo[<p>{}</p>", "<![ if IE]><p>{}</p><![endif]>", "<p>{}</p><![CDATA[ x ]]>", "<![><p>{}</p>", "<p>{}</p><![foo[ bar", "<p>{}</p><a href="])
def test_malformed_markup_costs_only_itself(page):
    assert main_text(page.format(STORY)) == STORY


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_every_page_keeps_its_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (None, "w", "<p", "x")],
                                  "page_id long, url string, html string, text string")
    texts = {row["page_id"]: row["text"] for row in extract_main_text(pages).collect()}
    assert texts == {1: main_text(PAGE), 2: "", 3: "", None: ""}


def test_minimum_cut_is_cheapest():
    pick = random.Random(3)
    for _ in range(60):
        n = pick.randint(1, 7)
        leanings = [pick.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, pick.uniform(0, 2)) for a in range(n) for b in range(a) if pick.random() < 0.5]
        cost = lambda kept: (sum(abs(x) for x, keep in zip(leanings, kept) if (x > 0) != keep)
                             + sum(w for a, b, w in edges if kept[a] != kept[b]))
        best = min(cost([bool(mask >> i & 1) for i in range(n)]) for mask in range(2 ** n))
        assert cost(minimum_cut(leanings, edges)) == pytest.approx(best)


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks(2)
    assert all(any(not mask >> a & 1 and not mask >> b & 1 for mask in masks) for a in range(BITS) for b in range(BITS))


def test_language_model_prefers_familiar_order(spark, to_documents):
    docs = to_documents([(i, "the cat sat on the mat") for i in range(50)] + [(100, "the cat sat on the mat"), (101, "mat the on sat cat the")])
    score = {row["doc_id"]: row["score"] for row in score_texts(docs, F.col("doc_id") < 50).collect()}
    assert score[100] > score[101]


def test_language_model_looks_beyond_the_word_before(spark, to_documents):
    docs = to_documents([(i, "a b c" if i % 2 else "x b d") for i in range(50)] + [(100, "a b c"), (101, "a b d")])
    score = {row["doc_id"]: row["score"] for row in score_texts(docs, F.col("doc_id") < 50).collect()}
    assert score[100] > score[101] + 0.1


def test_language_model_scores_word_by_word(spark, corpus, to_documents):
    texts = {doc: [*(text or "").encode().lower().split(), None] for doc, text in corpus}
    counts = Counter(tuple(words[i:i + size]) for doc, words in texts.items() if doc > 0
                     for size in (1, 2, 3) for i in range(len(words) - size + 1))
    singles = [n for gram, n in counts.items() if len(gram) == 1]
    n_arcs = sum(singles) + len(singles) + 1

    def log_probability(state, word):
        if not state:
            return math.log10((counts[word,] + 1) / n_arcs)
        shorter = 10 ** log_probability(state[1:], word)
        return math.log10((counts[(*state, word)] + 20 * shorter) / (counts[state] + 20))

    for row in score_texts(to_documents(corpus), F.col("doc_id") > 0).collect():
        words = texts[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(log_probability(tuple(words[max(0, i - 2):i]), word) for i, word in enumerate(words)))


def test_probabilities_of_known_and_unknown_words_stay_below_one(spark, corpus, to_documents):
    rows = score_texts(to_documents(corpus), F.col("doc_id") > 0).collect()
    assert len(rows) == len(corpus) and all(row["score"] < 0 and row["base_score"] < 0 for row in rows)


def test_altered_notice_is_found(spark, to_documents):
    notice = ("filler words Redistribution and use in source or binary forms, with or without any modification, are permitted "
              "provided that the following conditions are met")
    found = {row["doc_id"]: row for row in license_labels(to_documents([(1, notice), (2, "binary forms are met"), (3, None)])).collect()}
    assert (found[1]["labels"], found[2]["labels"], found[3]["labels"]) == ("bsd", "", "")
    assert 0.75 <= found[1]["score"] < 1 and found[3]["n_words"] == 0


def test_repeated_words_of_a_notice_are_no_notice(spark, to_documents):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    backwards = " x y z ".join(" ".join(pair) for pair in reversed(list(zip(notice.split(), notice.split()[1:]))))
    texts = ["free software " * 14, "free software " * 40 + notice, backwards, notice]
    found = {row["doc_id"]: (row["labels"], row["score"]) for row in license_labels(to_documents(list(enumerate(texts)))).collect()}
    assert found == {0: ("", 0.0), 1: ("gpl", 1.0), 2: ("", 0.0), 3: ("gpl", 1.0)}


def test_licenses_that_share_a_sentence_are_told_apart(spark, to_documents):
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by"
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = {gnu.format("General Public License"): "gpl", gnu.format("Lesser General Public License"): "lgpl",
               gnu.format("Affero General Public License"): "agpl", creative.format(""): "cc-by",
               creative.format("-NonCommercial"): "cc-by-nc", creative.format("-ShareAlike"): "cc-by-sa",
               creative.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
               f"{creative.format('-NonCommercial')} {gnu.format('Lesser General Public License')}": "cc-by-nc,lgpl"}
    found = license_labels(to_documents(list(enumerate(notices)))).collect()
    assert {row["doc_id"]: row["labels"] for row in found} == dict(enumerate(notices.values()))


def test_books_are_not_rejected_for_their_length(spark, to_documents):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(15_000)]
    book = " ".join(words + pick.choices(words, k=185_000))  # 7.5 % distinct
    texts = [book, " ".join(pick.choices(words[:500], k=200_000)), " ".join(pick.choices(words[:90], k=1000))]
    few = F.col("failed").bitwiseAND(F.lit(rule_mask("few_distinct_words"))) != 0
    rows = quality_ledger(to_documents(list(enumerate(texts)))).select("doc_id", few.alias("few")).collect()
    assert {row["doc_id"]: row["few"] for row in rows} == {0: False, 1: True, 2: True}


def test_policies_and_ablation(spark, corpus, to_documents):
    ledger = quality_ledger(to_documents(corpus)).cache()
    failed = ledger.where(~passes("base-1")).count()
    ablation = {row["rule"]: row for row in rule_ablation(ledger, "base-1").collect()}
    few, repeated = ablation["few_words"], ablation["repeated_passages"]
    assert failed == few["only_this"] + repeated["failed"] == repeated["only_this"] + few["failed"]
    assert few["failed"] == ledger.where("n_words < 20").count()


def test_classifier_learns_on_held_out_rows(spark, to_documents):
    pick = random.Random(5)
    good, poor = (["".join(pick.choices(letters, k=5)) for _ in range(60)] for letters in ("abcdef", "uvwxyz$#"))
    rows = [(i, " ".join(pick.choices(poor if i % 3 == 0 else good, k=40))) for i in range(600)]
    docs = to_documents(rows + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    weights = train_quality(docs, labels)
    scores = {row["doc_id"]: row["s"] for row in docs.select("doc_id", quality_score(F.col("text"), weights, spark).alias("s")).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert right >= 196 and scores[1000] == scores[1001]


def test_benchmark_items_are_found_in_long_texts(spark, to_documents):
    pick = random.Random(9)
    words = lambda n: " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))
    items = [(i, words(pick.randint(15, 50))) for i in range(60)]
    holding = [(100 + i, f"{words(pick.randint(0, 400))}\n{text.upper()}! {words(30)}") for i, text in items]
    half = [(200 + i, " ".join(text.split()[:len(text.split()) // 2])) for i, text in items]  # the question alone
    benchmark = spark.createDataFrame([*items, (None, "x y z"), (70, None), (71, "")], "item_id long, text string")
    docs = to_documents([*holding, *half, (1, None), (2, words(3000))])
    found = {(row["doc_id"], row["item_id"]) for row in contaminated_documents(docs, benchmark).collect()}
    assert found == {(100 + i, i) for i, _ in items}
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_benchmark_search_is_that_of_every_item_in_every_passage(spark, to_documents, monkeypatch):
    pick = random.Random(10)
    words = lambda n: " ".join(pick.choices(["".join(pair) for pair in zip("abcdefghijklmnopqrst", "bcdefghijklmnopqrstu")], k=n))
    items = [(i % 30, words(pick.randint(3, 25))) for i in range(35)]
    rows = []
    for i in range(300):
        text = pick.choice(items)[1].split()
        for _ in range(pick.randint(0, 6)):
            text[pick.randrange(len(text))] = pick.choice(text)
        rows.append((i, f"{words(pick.randint(0, 90))} {' '.join(text)}, {words(pick.randint(0, 60))}".upper() if i % 4 else words(i)))
    texts = [text.split() for _, text in items]
    mean = sum(map(len, texts)) / len(texts)
    found = Counter(word for text in texts for word in set(text))
    rare = {word: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for word, n in found.items()}
    weight = lambda word, text: rare[word] * text.count(word) * 2.2 / (text.count(word) + 1.2 * (0.25 + 0.75 * len(text) / mean))
    shingles = lambda text, size: [tuple(text[i:i + size]) for i in range(len(text) - size + 1)]
    wanted, step = {}, max(map(len, texts))
    for doc, document in rows:
        document = document.lower().replace(",", "").split()
        for start in range(0, len(document) + 1, step):
            passage = document[start:start + 2 * step]
            for (item, _), text in zip(items, texts):
                score = sum(weight(word, text) for word in set(text) & set(passage)) / sum(weight(word, text) for word in set(text))
                size = min(5, len(text))
                hits = [shingle in set(shingles(passage, size)) for shingle in shingles(text, size)]
                half = (len(hits) + 1) // 2
                share = lambda part: sum(part) / len(part) if part else 1
                if score >= 0.6 - 1e-9 and share(hits) >= 0.8 and min(share(hits[:half]), share(hits[half:])) >= 0.5:
                    wanted[doc, item] = max(wanted.get((doc, item), 0), score)
    assert len(wanted) > 40
    docs, benchmark = to_documents(rows), spark.createDataFrame(items, "item_id long, text string")
    for index_items, sums in ((20_000, 1 << 20), (10, 8)):
        monkeypatch.setattr(bm25_decontamination, "INDEX_ITEMS", index_items)
        monkeypatch.setattr(bm25_decontamination, "SUMS", sums)
        hits = contaminated_documents(docs, benchmark).collect()
        assert {(row["doc_id"], row["item_id"]): row["score"] for row in hits} == pytest.approx(wanted)
        held = docs.where(holds_benchmark_item(F.col("text"), benchmark)).collect()
        assert {row["doc_id"] for row in held} == {row["doc_id"] for row in hits}


def test_empty_and_odd_rows(spark, to_documents):
    """Missing and repeated ids, repeated rows and empty tables."""
    rows = [(None, "a b c"), (None, None), (1, "a b c"), (1, "a b c"), (1, "d e f"), (2, None)]
    for docs in (to_documents([]), to_documents(rows)):
        n = docs.count()
        assert tokenized(docs).count() == n
        assert score_texts(docs, F.col("doc_id") > 0).count() == n
        assert remove_repeats(docs).count() == n
        assert near_duplicate_groups(docs).count() == n
        assert keep_lines(docs, repeated_line_bitmaps(docs)).count() == n
        assert quality_ledger(docs).count() == n
        assert license_labels(docs).count() == docs.select("doc_id", F.coalesce("text", F.lit(""))).distinct().count()


def test_encoding_and_decoding_take_one_worker(to_documents, corpus):
    """Two steps in a row would each keep a Python worker for every task, and so twice the memory."""
    docs = to_documents(corpus)
    assert tokenized(docs)._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    both = encode_and_decode(docs, tokenizer_file()).collect()
    apart = decode_ids(encode_texts(docs, tokenizer_file()), tokenizer_file()).collect()
    assert sorted(both, key=repr) == sorted(apart, key=repr)
