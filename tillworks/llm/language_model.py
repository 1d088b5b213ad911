"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of every
order. The weights depend on the token's bucket: the length of its longest observed context and that
context's log2-binned count. They are fitted by expectation-maximisation (EM) on a tuning subset of the
training documents, whose counts are excluded during fitting. The final model uses all training documents.

Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data" (1980).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import unpack
from tillworks.llm.columns import sanitize_text
from tillworks.llm.ngram_counts import (
    Role,
    count_ngrams,
    build_token_blocks,
    iter_token_counts,
)
from tillworks.llm.scratch import scratch_tables
from tillworks.session import materialize

BUCKETS_PER_ORDER = 64
BASE_PSEUDOCOUNT = 0.1
# Tuning tokens are grouped by each estimate's ratio to the largest, quantized to 64 levels of 0.5 in log2.
LEVEL_BITS, LEVELS_PER_OCTAVE = 6, 2
MAX_ORDER = 7
MAX_EM_STEPS, EM_TOLERANCE = 2000, 1e-7
SCORES_SCHEMA = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class LanguageModelSettings:
    """The n-gram ``order``, plus partitioning settings for the counting step that don't affect results."""

    order: int = 3
    block_bytes: int = 6 * 2**20
    shard_tokens: int = 2**20
    fan_out: int = 2**14

    def __post_init__(self):
        if not 1 <= self.order <= MAX_ORDER or self.fan_out < 2:
            raise ValueError(
                f"The order must lie between 1 and {MAX_ORDER}, and the fan-out be at least 2."
            )


@dataclass(frozen=True)
class _CorpusStats:
    """Document, token and distinct token (type) counts of the training corpus."""

    documents: int
    tokens: int
    types: int


def score_documents(
    documents: DataFrame,
    learn: Column,
    tune: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Score each row of ``documents`` (doc_id, text) with a model trained on the rows where ``learn`` is true.

    Training rows where ``tune`` is true are also used to fit the interpolation weights; if there are none,
    the weights are uniform. Text is split on ASCII whitespace, A-Z is lowercased and an end token is
    appended, so a null or empty text has one token. Duplicate rows are counted and scored separately.
    Null conditions are treated as false.

    Returns ``doc_id``, ``held_out`` (excluded from training), ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``score`` (log10 probability), ``perplexity``, and ``base_score`` from a unigram
    baseline with add-0.1 smoothing. Both scores are 0 if the training set is empty.
    """
    role = (
        F.when(learn & tune, Role.TUNE.value)
        .when(learn, Role.TRAIN.value)
        .otherwise(Role.NONE.value)
    )
    texts = documents.select(
        F.col("doc_id").alias("doc_id"), role.alias("role"), sanitize_text()
    )
    with scratch_tables(documents.sparkSession) as store:
        blocks = store(build_token_blocks(texts, settings.block_bytes))
        sizes_by_role = np.zeros((len(Role), 2), np.int64)
        for role_id, *size in (
            blocks.groupBy("role")
            .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
            .collect()
        ):
            sizes_by_role[role_id] = size
        num_shards = math.ceil(sizes_by_role[:, 1].sum() / settings.shard_tokens)
        # Count one order at a time so that only one order's shuffle data is on disk.
        counts_by_order = [
            count_ngrams(blocks, n, num_shards, settings.fan_out, store)
            for n in range(1, settings.order + 1)
        ]
        responses = reduce(DataFrame.union, counts_by_order)
        vocab_size = (
            counts_by_order[0].filter("NOT deleted").select(F.sum("types")).first()[0]
            or 0
        )

        train_stats = _CorpusStats(*sizes_by_role[Role.TRAIN].tolist(), vocab_size)
        tuning_blocks = blocks.filter(F.col("role") == Role.TUNE.value)
        cell_counts = _apply_per_block(
            tuning_blocks,
            responses.filter("deleted"),
            partial(_count_cells, corpus=train_stats),
            "cell bigint, tokens bigint",
        )
        full_stats = _CorpusStats(
            *(sizes_by_role[Role.TRAIN] + sizes_by_role[Role.TUNE]).tolist(), vocab_size
        )
        score_fn = partial(
            _score_block,
            corpus=full_stats,
            weights=_weights(cell_counts, settings.order),
        )
        schema = f"doc_id {texts.dtypes[0][1]}, {SCORES_SCHEMA}"
        scores = materialize(
            _apply_per_block(blocks, responses.filter("NOT deleted"), score_fn, schema)
        )
    return scores.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def fit_mixture_weights(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit a mixture weight per row of ``estimates`` by EM, weighting the columns by ``token_counts``.

    Each component gets a pseudocount of one so that no weight becomes zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(MAX_EM_STEPS):
        expected_counts = 1 + weights * (
            estimates @ (token_counts / (weights @ estimates))
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _apply_per_block(
    blocks: DataFrame,
    answers: DataFrame,
    block_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: block_fn(block, block_responses), schema
    )


def _estimate_probabilities(
    block: pa.Table, answers: pa.Table, corpus: _CorpusStats
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each token's probability estimates (uniform, then one per order) and its bucket."""
    offsets, _ = unpack(block["bounds"], np.int64)
    context_counts = np.full(offsets[-1], corpus.tokens)
    buckets = np.zeros(offsets[-1], np.int32)
    # Reserve one extra type for all out-of-vocabulary words.
    estimates = [np.broadcast_to(1 / (corpus.types + 1), offsets[-1])]
    for order, counts in enumerate(iter_token_counts(block, answers), 1):
        estimates.append(counts / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1]] = corpus.documents
    return estimates, buckets


def _count_cells(block: pa.Table, answers: pa.Table, corpus: _CorpusStats) -> pa.Table:
    """Count a block's tokens by cell, a bit-packed key of the bucket followed by each quantized estimate."""
    estimates, buckets = _estimate_probabilities(block, answers, corpus)
    cells = buckets.astype(np.int64)
    max_estimate = reduce(np.maximum, estimates)
    min_ratio = 2 ** ((1 - 2**LEVEL_BITS) / LEVELS_PER_OCTAVE)
    for estimate in estimates:
        levels = np.rint(
            -LEVELS_PER_OCTAVE * np.log2(np.maximum(estimate / max_estimate, min_ratio))
        )
        cells = cells << LEVEL_BITS | levels.astype(np.int64)
    return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "tokens"])


def _weights(cell_counts: DataFrame, order: int) -> np.ndarray:
    """Fit a row of weights per bucket. Buckets without tuning tokens use the nearest fitted one of the same order."""

    def fit_bucket(bucket_cells: pa.Table) -> pa.Table:
        bucket_cells, bucket = (
            bucket_cells.sort_by("cell"),
            bucket_cells["bucket"][0].as_py(),
        )
        shifts = LEVEL_BITS * (order - np.arange(bucket // BUCKETS_PER_ORDER + 1))
        levels = (bucket_cells["cell"].to_numpy() >> shifts[:, None]) % 2**LEVEL_BITS
        bucket_weights = fit_mixture_weights(
            2 ** (-levels / LEVELS_PER_OCTAVE), bucket_cells["tokens"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    # The number of buckets and of cells per bucket is bounded regardless of corpus size.
    fitted_weights = dict(
        cell_counts.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("bucket", F.shiftright("cell", LEVEL_BITS * (order + 1)))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
        .collect()
    )
    weights = np.zeros(((order + 1) * BUCKETS_PER_ORDER, order + 1))
    for bucket, row in enumerate(weights):
        bucket_order = bucket // BUCKETS_PER_ORDER
        neighbors = sorted(
            (abs(other - bucket), other)
            for other in fitted_weights
            if other // BUCKETS_PER_ORDER == bucket_order
        )
        row[: bucket_order + 1] = (
            fitted_weights[neighbors[0][1]] if neighbors else 1 / (bucket_order + 1)
        )
    return weights


def _score_block(
    block: pa.Table, answers: pa.Table, corpus: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    estimates, buckets = _estimate_probabilities(block, answers, corpus)
    offsets, _ = unpack(block["bounds"], np.int64)
    doc_starts = offsets[:-1]
    unigram_counts = np.rint(estimates[1] * corpus.tokens)
    baseline_probs = (unigram_counts + BASE_PSEUDOCOUNT) / (
        corpus.tokens + BASE_PSEUDOCOUNT * (corpus.types + 1)
    )
    interpolated_probs = sum(
        weights[buckets, order] * estimate for order, estimate in enumerate(estimates)
    )
    scores = {
        "doc_id": block["doc_ids"][0].values,
        "held_out": np.full(len(doc_starts), block["role"][0].as_py() == Role.NONE),
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(doc_starts), corpus.tokens),
        "base_score": np.add.reduceat(np.log10(baseline_probs), doc_starts),
        "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
    }
    return pa.table(scores)
