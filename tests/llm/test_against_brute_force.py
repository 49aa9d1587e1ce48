"""The corpus queries give what plain single-process versions give."""

from __future__ import annotations

import brute_force
import pytest

from hiresignal.llm import queries

CASES = {
    queries.token_digests: (brute_force.token_digests, ["n_tokens", "ids_sha256", "decoded_sha256"]),
    queries.language_model_scores: (
        brute_force.single_word_scores, ["held_out", "n_tokens", "n_known", "train_tokens", "base_score"]),
    queries.quality_verdicts: (
        brute_force.measurements, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]),
    queries.license_mentions: (brute_force.license_phrases, ["n_words", "n_base", "first_word", "last_word", "base_labels"]),
    queries.shared_line_removal: (brute_force.shared_lines_removed, ["n_lines", "n_dropped", "kept_sha256"]),
    queries.repeated_passage_removal: (brute_force.repeats_removed, ["n_words", "n_removed", "kept_sha256"]),
    queries.near_duplicates: (brute_force.near_copies, ["fingerprint", "component_id"]),
    queries.target_sample: (lambda rows: brute_force.sampled(rows, [text for _, text in rows[15:40]]),
                            ["n_features", "weight", "score", "rank"]),
    queries.byte_token_digests: (brute_force.byte_token_digests, ["n_tokens", "ids_sha256", "decoded_sha256"]),
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_same_as_brute_force(spark, corpus, corpus_dir, query):
    plain, columns = CASES[query]
    rows = query(spark, corpus_dir).select("doc_id", *columns).collect()
    found = {row["doc_id"]: tuple(round(x, 6) if isinstance(x, float) else x for x in row[1:]) for row in rows}
    assert len(rows) == len(corpus)
    wanted = plain(corpus)
    for doc in wanted:
        assert found[doc] == pytest.approx(wanted[doc], abs=1e-5) if isinstance(wanted[doc][-1], float) else found[doc] == wanted[doc]
