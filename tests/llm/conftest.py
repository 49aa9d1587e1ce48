"""A small corpus with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus(seed: int = 7, size: int = 120) -> list[tuple[int, str | None]]:
    """Invented texts: copies, near copies, shared lines and passages, notices, and texts of no or many words."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefgéßя", k=pick.randint(1, 9))) for _ in range(300)]
    words = lambda n: " ".join(pick.choices(vocabulary, k=n)).capitalize()
    lines = [words(12) for _ in range(4)]
    passage, base = words(60), words(200)
    texts = [None, "", " \n\t\x0b ", "one", "two words", "\n\n\n", "A" * 5000, words(6000), "Σ İ ﬁ ǅ <|endoftext|> é",
             "MIT License mit license. Apache  License; cc-by, GNU General Public License", "again and again " * 40]
    for i in range(size - len(texts)):
        kind = i % 6
        text = words(pick.randint(5, 150))
        if kind == 1:
            text = "\n".join([text, f"  {pick.choice(lines).upper()}\t", words(5), pick.choice(lines)])
        elif kind == 2:
            text = f"{text} {passage[pick.randint(0, 60):]} {words(9)}"
        elif kind == 3:
            near = base.split()
            near[pick.randrange(len(near))] = pick.choice(vocabulary)
            text = " ".join(near)
        elif kind == 4:
            text = base
        texts.append(text)
    return [(pick.randint(-50, 50) * 1000 + i, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    return make_corpus()


@pytest.fixture(scope="session")
def to_documents(spark):
    def make(rows):
        return spark.createDataFrame([(doc, text, "en", "web", len(text or "")) for doc, text in rows], DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, to_documents, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    to_documents(corpus).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(i, text) for i, (_, text) in enumerate(corpus[15:40])]
    spark.createDataFrame([*items, (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder
