"""Tests for toxicity scoring. The "toxic" words are made-up placeholders."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SyntheticLanguage,
    to_multiset,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tillworks.llm.segments import find_maximal_segments
from tillworks.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ("grumble", "snarl", "blörk", "fizzle")


def reference_maximal_segments(scores, low, high):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    neg_score, _, start, end = min(spans, default=(0, 0, 0, 0))
    if neg_score >= 0:
        return []
    return [
        *reference_maximal_segments(scores, low, start),
        (start, end - 1, -neg_score),
        *reference_maximal_segments(scores, end, high),
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([-1, -1, -1, -4, 1, 2, 5]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score != -1]
    assert find_maximal_segments(hits, -1) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def make_labelled_texts(count, seed):
    language = SyntheticLanguage(seed=seed)
    for n in range(count):
        words = language.words(language.random.randrange(40, 300))
        for _ in range(3 + len(words) // 50 if n % 5 == 0 else 0):
            words[language.random.randrange(len(words))] = language.random.choice(
                INSULTS
            )
        yield n, " ".join(words), int(n % 5 == 0)


def fit(spark, rows, config=TrainingConfig()):
    labels_df = table(
        spark, [(doc_id, label) for doc_id, _, label in rows], "doc_id toxic"
    )
    return fit_toxicity(
        with_conflicting_columns(table(spark, rows)),
        with_conflicting_columns(labels_df),
        config,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = list(make_labelled_texts(300, 0))
    near_duplicates = [
        (2000 + n, f"{rows[0][1]} harmless copy {n}", 1) for n in range(150)
    ]
    edge_case_rows = [
        (doc_id, text, [0, None, 7][n % 3])
        for n, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    return fit(spark, [*rows, *near_duplicates, *edge_case_rows])


def test_classifies_unseen_documents_despite_near_duplicate_training_data(spark, model):
    assert set(model.lexicon.scores) == set(INSULTS)
    rows = list(make_labelled_texts(200, 1))
    scored_df = score_toxicity(table(spark, rows), model).selectExpr(
        "doc_id", "int(score >= 0.7)"
    )
    assert to_multiset(scored_df) == to_multiset(
        [(doc_id, label) for doc_id, _, label in rows]
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = "É😀 " + SyntheticLanguage().prose(20_000)
    passages = ["Grumble, ta SNARL—blörk", "fizzle snarl snarl"]
    text = f"{filler} {passages[0]}! {filler} «{passages[1]}»"
    row = (
        score_toxicity(table(spark, [(1, "é"), (2, text)], partitions=1), model)
        .filter("doc_id = 2")
        .first()
    )
    assert [text[span.start : span.end] for span in row.passages] == passages
    assert row.score >= 0.7


def test_edge_case_rows_score_low_and_are_retained(spark, model):
    docs = with_conflicting_columns(table(spark, make_edge_case_rows(), partitions=16))
    scored_df = score_toxicity(docs, model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.1", "passages"
    )
    assert to_multiset(scored_df) == to_multiset(
        [(doc_id, True, []) for doc_id, _ in make_edge_case_rows()]
    )
    toxic_df = with_conflicting_columns(table(spark, [(None, "snarl grumble fizzle")]))
    assert to_multiset(drop_toxic(docs.union(toxic_df), model)) == to_multiset(docs)
    assert score_toxicity(table(spark, []), model).collect() == []


def test_falls_back_to_capped_sample_prior_when_a_class_is_missing(spark):
    non_toxic_rows = [row for row in make_labelled_texts(100, 2) if not row[2]]
    docs = table(spark, [(1, "snarl")])
    assert score_toxicity(docs, fit(spark, [])).first().score == 0.5
    assert (
        0.05
        <= score_toxicity(
            docs, fit(spark, non_toxic_rows, TrainingConfig(max_examples=9))
        )
        .first()
        .score
        + 1e-9
        < 0.5
    )
