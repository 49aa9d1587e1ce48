"""Importance sampling, periodic runs and byte-level encoding on small and odd rows."""

from __future__ import annotations

import os
import random
import re

import brute_force
import numpy as np
import pytest
from pyspark.sql import functions as F

from hiresignal.llm import byte_bpe, importance_sampling
from hiresignal.llm.byte_bpe import decode_bytes, encode_bytes
from hiresignal.llm.importance_sampling import cutoff, draw, importance_scores
from hiresignal.llm.periodic_runs import collapse_runs

ODD = [(None, "a b c"), (None, None), (1, "a b c"), (1, "a b c"), (1, "d e f"), (2, None), (3, " \n ")]


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def odd_documents(to_documents):
    """No rows, and odd ones under column names that the operators use themselves."""
    return [to_documents(rows).selectExpr("*", "1 as text_id", "'x' as ids", "2 as score", "3 as n_words", "4 as rank")
            for rows in ([], ODD)]


def test_cutoff_is_the_row_at_its_rank(spark, monkeypatch):
    monkeypatch.setattr(importance_sampling, "LAST_SCORES", 3)
    pick = random.Random(1)
    rows = [(pick.randint(-9, 9) if i % 2 else 4, pick.randint(0, 400)) for i in range(900)] + [(4, None)] * 5
    scored = spark.createDataFrame(rows, "score long, doc_id long").repartition(7).cache()
    ordered = sorted(((score, importance_sampling.NO_ID if i is None else i) for score, i in rows), key=lambda key: (-key[0], key[1]))
    for rank in (1, 2, 300, 455, 899, 905):
        assert cutoff(scored, rank) == ordered[rank - 1]


def test_sample_takes_after_its_target(spark, to_documents):
    pick = random.Random(2)
    text = lambda letters: " ".join("".join(pick.choices(letters, k=3)) for _ in range(40))
    docs = to_documents([(i, text("abcd" if i % 10 == 0 else "wxyz")) for i in range(500)])
    target = spark.createDataFrame([(text("abcd"),) for _ in range(50)], "text string")
    for longest in (1, 2):
        drawn = draw(importance_scores(docs, target, "seed", longest), 10, F.lit(True)).where("rank is not null").collect()
        assert sorted(row["rank"] for row in drawn) == list(range(1, 51))
        assert sum(row["doc_id"] % 10 == 0 for row in drawn) == 50


def test_repeated_rows_at_the_cutoff_are_drawn_one_by_one(spark):
    scored = spark.createDataFrame([(7, 5)] * 10 + [(None, 5)] * 10, "doc_id long, score long")
    drawn = draw(scored, 25, F.lit(True)).where("rank is not null").collect()
    assert sorted((row["doc_id"], row["rank"]) for row in drawn) == [(7, i) for i in range(1, 6)]


def test_odd_rows_are_scored_and_none_is_lost(spark, odd_documents):
    target = spark.createDataFrame([("a",), (None,)], "text string")
    for docs in odd_documents:
        for benchmark in (target, target.limit(0)):
            rows = draw(importance_scores(docs, benchmark, "x"), 50, F.col("n_words") > 0).collect()
            assert len(rows) == docs.count()
            assert sorted(row["rank"] for row in rows if row["rank"]) == [1, 2][:len(rows)]
            assert all(row["weight"] == 0 for row in rows if not row["n_words"])


def test_runs_are_those_of_every_period_tried(to_documents):
    pick = random.Random(3)
    rows = []
    for i in range(600):
        text = [pick.choice("ab" if i % 3 else "abcdefgh") for _ in range(pick.randint(0, 50))]
        if text and i % 2:
            text += text[-pick.randint(1, len(text)):] * pick.randint(1, 4)
        rows.append((i, pick.choice([" ", "\n", " \t"]).join(text)))
    # Repetitions that meet in the middle have a run of every odd period there.
    rows += [(1000, "a b " * 40 + "a " + "a b " * 40), (1001, "x " * 500)]
    for row in collapse_runs(to_documents(rows)).collect():
        words = dict(rows)[row["doc_id"]].split()
        assert [tuple(run) for run in row["runs"]] == brute_force.periodic_runs(words)
        assert row["kept"] == brute_force.without_repetitions(words) and row["n_words"] == len(words)


def test_a_very_long_repetition_costs_little(to_documents):
    words = ["w"] * 200_000 + [f"w{i}" for i in range(1000)] * 100
    row = collapse_runs(to_documents([(1, " ".join(words))])).first()
    assert [tuple(run) for run in row["runs"]] == [(0, 200_000, 1), (200_000, 100_000, 1000)]
    assert len(row["kept"].split()) == 1001


def test_runs_of_odd_rows(odd_documents):
    for docs in odd_documents:
        rows = collapse_runs(docs).collect()
        assert len(rows) == docs.count() and all(row["runs"] == [] for row in rows)


def test_cuts_do_not_change_ids(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CUT_AFTER", 7)
    monkeypatch.setattr(byte_bpe, "LONG_SPACE", 5)
    monkeypatch.setattr(byte_bpe, "LONG_SPACES", re.compile(f"(?<!{byte_bpe.WHITE}){byte_bpe.WHITE}{{5,}}"))
    encoder, pick = byte_bpe.ByteEncoder(byte_bpe.read_ranks(ranks)), random.Random(4)
    for _ in range(5000):
        text = "".join(pick.choices("ab' \n\t1.sé\x85\x1c\u3000\xa0", weights=[5, 5, 2, pick.choice([5, 30]), 3, 2, 2, 2, 3, 1, 1, 1, 1, 1],
                                    k=pick.randint(0, 60)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.by_pattern.encode_ordinary(text)


def test_texts_come_back_whole(to_documents, odd_documents, ranks):
    texts = [" " * 1_500_000 + "x", "\n" * 1_200_000, "A" * 300_000, "the cat sat " * 200_000, "<|endoftext|> \U0001f600 é", None, ""]
    rows = decode_bytes(encode_bytes(to_documents(list(enumerate(texts))), ranks), ranks).collect()
    assert {row["doc_id"]: row["decoded"].decode() for row in rows} == {i: text or "" for i, text in enumerate(texts)}
    for docs in odd_documents:
        assert decode_bytes(encode_bytes(docs, ranks), ranks).count() == docs.count()
