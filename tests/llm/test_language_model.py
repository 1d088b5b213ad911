import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SyntheticLanguage,
    lower,
    make_edge_case_rows,
    split_on_whitespace,
    table,
    with_conflicting_columns,
)
from tillworks.llm.language_model import (
    LanguageModelSettings,
    fit_mixture_weights,
    score_documents,
)

SMALL_BLOCK_SETTINGS = LanguageModelSettings(
    block_bytes=20_000, shard_tokens=9_000, fan_out=4
)


class ReferenceTrigramModel:
    """In-memory trigram model used as a reference implementation."""

    def __init__(self, texts):
        self.grams = Counter(
            gram[skip:]
            for text in texts
            for gram in self.trigrams(text)
            for skip in range(3)
        )
        self.contexts = Counter()
        for gram, count in self.grams.items():
            self.contexts[gram[:-1]] += count
        self.types = sum(len(gram) == 1 for gram in self.grams)

    @staticmethod
    def trigrams(text):
        tokens = [
            "the start",
            "the start",
            *split_on_whitespace(lower(text)),
            "the end",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def event(self, trigram, vocab_size):
        backoff_grams = [
            trigram[skip:] for skip in (2, 1, 0) if self.contexts[trigram[skip:-1]]
        ]
        bucket = len(backoff_grams), self.contexts[backoff_grams[-1][:-1]].bit_length()
        return bucket, [
            1 / (vocab_size + 1),
            *(self.grams[gram] / self.contexts[gram[:-1]] for gram in backoff_grams),
        ]


def compute_reference_scores(rows):
    train_rows = [
        (doc_id % 5, text) for doc_id, text in rows if doc_id is not None and doc_id % 5
    ]
    full_model = ReferenceTrigramModel(text for _, text in train_rows)
    tuning_model = ReferenceTrigramModel(text for fold, text in train_rows if fold != 1)
    events = defaultdict(list)
    for trigram in (
        gram
        for fold, text in train_rows
        if fold == 1
        for gram in full_model.trigrams(text)
    ):
        bucket, estimates = tuning_model.event(trigram, full_model.types)
        events[bucket].append(estimates)
    weights = {
        bucket: fit_mixture_weights(np.array(samples).T, np.ones(len(samples)))
        for bucket, samples in events.items()
    }
    total_tokens = full_model.contexts[()]
    for doc_id, text in rows:
        counts, score = [
            full_model.grams[gram[2:]] for gram in full_model.trigrams(text)
        ], 0
        for (order, count_bits), estimates in (
            full_model.event(gram, full_model.types)
            for gram in full_model.trigrams(text)
        ):
            _, nearest_bucket = min(
                (abs(bucket[1] - count_bits), bucket)
                for bucket in weights
                if bucket[0] == order
            )
            score += math.log10(weights[nearest_bucket] @ estimates)
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (full_model.types + 1)))
            for count in counts
        )
        yield doc_id, doc_id is None or doc_id % 5 == 0, len(counts), sum(
            map(bool, counts)
        ), total_tokens, base_score, score


def scores(spark, rows, settings=LanguageModelSettings()):
    fold = F.col("doc_id") % 5
    return score_documents(
        with_conflicting_columns(table(spark, rows)), fold != 0, fold == 1, settings
    ).collect()


def make_phrase_texts(count):
    language = SyntheticLanguage()
    phrases = [" ".join(language.words(4)) for _ in range(150)]
    return [
        " ".join([*language.random.choices(phrases, k=15), *language.words(8)])
        for _ in range(count)
    ]


@pytest.mark.parametrize("settings", [LanguageModelSettings(), SMALL_BLOCK_SETTINGS])
def test_scores_match_reference_model(spark, settings):
    rows = [*enumerate(make_phrase_texts(200)), *make_edge_case_rows()]
    actual = sorted(scores(spark, rows, settings), key=lambda row: str(row[:3]))
    expected = sorted(compute_reference_scores(rows), key=lambda row: str(row[:3]))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    # The mixture weights are fit on rounded ratios, so they differ slightly from the reference.
    assert [row.score for row in actual] == pytest.approx(
        [row[6] for row in expected], rel=0.02
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    texts = make_phrase_texts(200)
    shuffled = " ".join(
        random.Random(0).sample(texts[0].split(), len(texts[0].split()))
    )
    scores_by_id = {
        row.doc_id: row for row in scores(spark, [*enumerate(texts), (1000, shuffled)])
    }
    assert scores_by_id[0].base_score == pytest.approx(scores_by_id[1000].base_score)
    assert scores_by_id[1000].perplexity > 5 * scores_by_id[0].perplexity
    assert all(
        scores_by_id[n].score > scores_by_id[n].base_score for n in range(0, 200, 5)
    )


def test_expectation_maximisation_recovers_known_mixture():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    assert fit_mixture_weights(
        components, 1e6 * np.array([0.25, 0.75]) @ components
    ) == pytest.approx([0.25, 0.75], abs=1e-4)


def test_empty_input_and_empty_training_set(spark):
    assert scores(spark, []) == []
    assert [tuple(row) for row in scores(spark, [(0, "a b")])] == [
        (0, True, 3, 0, 0, 0.0, 0.0, 1.0)
    ]


def test_weights_are_uniform_without_tuning_documents(spark):
    (row,) = scores(spark, [(2, "a")], LanguageModelSettings(order=2))
    assert row.score == pytest.approx(2 * math.log10((1 / 3 + 1 / 2 + 1) / 3))
