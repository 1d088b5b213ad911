"""Detect toxic passages as maximal-scoring segments of word log-odds, and use them to score documents.

Words that are significantly more frequent in toxic examples are scored by their log-odds under a Dirichlet
prior; all other words share one slightly negative score. A clean text of n words has about K n exp(-lambda s)
segments that score s or more, which gives each passage an extreme-value p-value. A document's evidence
is the sum of its passages' -log p, and a logistic curve maps it to a probability. K, lambda and
the curve are fitted on out-of-fold scores.

Karlin and Altschul, "Methods for Assessing the Statistical Significance of Molecular Sequence Features"
(1990); Monroe, Colaresi and Quinn, "Fightin' Words" (2008).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.literals import typed_literal
from tillworks.llm.batches import (
    chunked_arrow_udf,
    to_list_array,
    matrix_to_list_array,
    to_struct_array,
)
from tillworks.llm.columns import sanitize_text
from tillworks.llm.segments import Lexicon, score_segments
from tillworks.llm.words import tokenize_alphanumeric
from tillworks.session import materialize

NUM_FOLDS = 5
SKETCH_SHINGLE, SKETCH_SIZE = 5, 8
SLOPE_PENALTY, MAX_NEWTON_STEPS = 0.01, 200


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    At most ``max_examples`` labelled documents are sampled, by a hash of their ids. The Dirichlet prior
    gives every word a pseudo-count of ``prior`` documents, split in proportion to class size. A word is toxic
    if its odds ratio is at least ``min_odds_ratio`` and its likelihood-ratio statistic is at least ``min_g``,
    whose default corresponds to p = 0.001. A lexicon keeps the ``max_words`` most significant words.
    """

    max_examples: int = 100_000
    prior: float = 2.0
    min_odds_ratio: float = 8.0
    min_g: float = 10.83
    max_words: int = 20_000


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text: ``rate`` is K and ``decay`` is lambda."""

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return -log of the probability that a clean text of ``scan.n_words`` words has a segment scoring this high."""
        log_expected = (
            F.log(self.rate * F.col("scan.n_words")) - self.decay * segment["log_odds"]
        )
        # Far in the tail the probability equals the expected count, so stay in log space to avoid underflow.
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self) -> Column:
        """Return log1p of the total surprisal of the segments in ``scan``."""
        return F.log1p(
            F.aggregate(
                "scan.segments",
                F.lit(0.0),
                lambda acc, segment: acc + self.surprise(segment),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and the logistic curve from evidence to probability."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the ``documents`` (doc_id, text) labelled 1 or 0 in ``labels`` (doc_id, toxic).

    Null ids and other labels are ignored, and an id with both labels is toxic. Exact and near duplicates
    count once. Unless both classes are present, no word is toxic and every text is scored with the smoothed
    fraction of toxic examples, which is 0.5 if there are no examples.
    """
    examples = _build_training_examples(documents, labels, config.max_examples)
    lexicons = _build_lexicons(examples, config)
    scan = score_segments(F.col("text"), lexicons, F.col("fold"))
    scanned = materialize(examples.select("toxic", scan.alias("scan")))
    score_sum = F.aggregate(
        "scan.segments.log_odds", F.lit(0.0), lambda acc, score: acc + score
    )
    clean_totals = scanned.filter("NOT toxic").select(
        *map(F.sum, (F.col("scan.n_words"), F.size("scan.segments"), score_sum))
    )
    # Smooth with one pseudo-segment of score 1, shrinking towards lambda = 1, the value for true log-odds.
    num_words, num_segments, total_score = (
        (total or 0) + 1 for total in clean_totals.first()
    )
    null_dist = NullDistribution(
        num_segments / num_words, round(num_segments / total_score, 9)
    )
    # Safe to collect: the rounded evidence has at most about a thousand distinct values.
    evidence_counts = (
        scanned.groupBy(F.round(null_dist.evidence(), 2), "toxic").count().collect()
    )
    return ToxicityModel(
        lexicons[NUM_FOLDS], null_dist, *_fit_logistic_curve(sorted(evidence_counts))
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return a ``score`` from 0 to 1 and the toxic ``passages`` for each row of ``documents`` (doc_id, text).

    Passages are all maximal segments with a ``p_value`` of at most ``significance``. Each has its ``log_odds``
    and zero-based character offsets ``start`` and ``end`` (exclusive). A null or empty text has no passages
    and gets the lowest score. Duplicate rows and null ids each get their own result.
    """
    segments = F.transform(
        "scan.segments",
        lambda seg: seg.withField("p_value", F.exp(-model.chance.surprise(seg))),
    )
    passages = F.filter(segments, lambda seg: seg["p_value"] <= significance)
    scanned = documents.select("doc_id", _scan(model))
    return scanned.select(
        "doc_id", _toxicity_score(model).alias("score"), passages.alias("passages")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Requires no shuffle."""
    scanned = documents.select(F.struct("*").alias("row"), _scan(model))
    return scanned.filter(_toxicity_score(model) < threshold).select("row.*")


def _scan(model: ToxicityModel) -> Column:
    return score_segments(sanitize_text(), [model.lexicon], F.lit(0)).alias("scan")


def _toxicity_score(model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-model.intercept - model.slope * model.chance.evidence()))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labelled texts, drop near duplicates within each class, and assign folds."""
    toxic = F.col("toxic").cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & toxic.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max(toxic == 1).alias("toxic"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sampled_labels = (
        doc_labels.filter(sample_key < max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    sketch_udf = chunked_arrow_udf(
        _compute_sketches, "sketch array<bigint>, n_distinct bigint"
    )
    examples = materialize(
        documents.select("doc_id", sanitize_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("toxic", "text", sketch_udf("text").alias("own"))
        .select("toxic", "text", "own.*")
        .withColumn(
            "example",
            F.expr("struct(xxhash64(text) AS hash, monotonically_increasing_id())"),
        )
    )
    # Assign each MinHash value to the first example that has it. Keep examples assigned at least half of theirs.
    unique_keys = (
        examples.selectExpr("toxic", "example", "posexplode(sketch) AS (place, value)")
        .groupBy("toxic", "place", "value")
        .agg(F.min("example").alias("example"))
        .groupBy("example")
        .count()
        .filter(F.col("count") >= SKETCH_SIZE / 2)
        .select("example")
        .orderBy("example")
        .limit(max_examples)
    )
    deduplicated = examples.join(
        F.broadcast(materialize(unique_keys)), "example", "left_semi"
    )
    return deduplicated.withColumn(
        "fold", F.expr(f"int(pmod(example.hash, {NUM_FOLDS}))")
    )


def _build_lexicons(examples: DataFrame, config: TrainingConfig) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one from all examples. A word counts once per document."""
    class_sizes = np.zeros((2, NUM_FOLDS + 1))
    for toxic, fold, size in (
        examples.groupBy("toxic", "fold").agg(F.sum("n_distinct")).collect()
    ):
        class_sizes[int(toxic), np.arange(NUM_FOLDS + 1) != fold] += size
    clean_size, toxic_size = (
        F.get(typed_literal(sizes.tolist(), "array<double>"), "fold")
        for sizes in class_sizes
    )
    toxic_share = F.try_divide(toxic_size, toxic_size + clean_size)
    doc_freq = F.col("toxic") + F.col("clean")
    classes = ((F.col("toxic"), toxic_share), (F.col("clean"), 1 - toxic_share))
    toxic_rate, clean_rate = (
        F.try_divide(count, share) + config.prior for count, share in classes
    )
    g_stat = 2 * sum(
        F.when(n > 0, n * F.log(F.try_divide(n, doc_freq * share))).otherwise(0.0)
        for n, share in classes
    )

    counts_sql = "struct({0} AS fold, count_if(toxic AND fold != {0}) AS toxic, count_if(!toxic AND fold != {0}) AS clean)"
    toxic_words = (
        examples.select(
            "toxic",
            "fold",
            chunked_arrow_udf(_distinct_words, "array<string>")("text").alias("words"),
        )
        .selectExpr("toxic", "fold", "explode(words) AS word")
        .groupBy("word")
        .agg(
            F.array(
                *(F.expr(counts_sql.format(fold)) for fold in range(NUM_FOLDS + 1))
            ).alias("folds")
        )
        .filter(f"folds[{NUM_FOLDS}].toxic > 0")
        .select("word", F.inline("folds"))
        .withColumns({"log_odds": F.log(toxic_rate / clean_rate), "g": g_stat})
        .filter(
            (F.col("g") >= config.min_g)
            & (F.col("log_odds") >= math.log(config.min_odds_ratio))
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("fold").orderBy(F.desc("g"), "word")
            ),
        )
        .filter(F.col("place") <= config.max_words)
        .collect()
    )
    lexicons = []
    for fold in range(NUM_FOLDS + 1):
        fold_rows = [row for row in toxic_words if row.fold == fold]
        lexicon_counts = [
            sum(row.clean for row in fold_rows),
            sum(row.toxic for row in fold_rows),
        ]
        clean_oov_rate, toxic_oov_rate = 1 - lexicon_counts / (class_sizes[:, fold] + 1)
        lexicons.append(
            Lexicon(
                {row.word: row.log_odds for row in fold_rows},
                math.log(toxic_oov_rate / clean_oov_rate),
            )
        )
    return lexicons


def _fit_logistic_curve(
    evidence_counts: list[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit a logistic regression to (evidence, label, count) rows and return its intercept and non-negative slope."""
    # A pseudo-count of 0.5 per class keeps the fit finite.
    evidence, toxic, count = np.array(
        [*evidence_counts, (0, 0, 0.5), (0, 1, 0.5)], float
    ).T
    design = np.stack([np.ones_like(evidence), evidence])
    penalty = np.diag([0, SLOPE_PENALTY])
    coefs = np.zeros(2)
    for _ in range(MAX_NEWTON_STEPS):
        prob = (1 + np.tanh(coefs @ design / 2)) / 2
        gradient = design @ (count * (toxic - prob)) - penalty @ coefs
        step = np.linalg.solve(
            design * (count * prob * (1 - prob)) @ design.T + penalty, gradient
        )
        coefs += step / max(1, np.abs(step).max())
    return (
        tuple(coefs.tolist())
        if coefs[1] > 0
        else (math.log(count @ toxic / (count @ (1 - toxic))), 0.0)
    )


def _compute_sketches(texts: pa.Array) -> pa.Array:
    tokens = tokenize_alphanumeric(texts)
    n_distinct = np.bincount(tokens.tallies()[0], minlength=len(texts))
    return to_struct_array(
        sketch=matrix_to_list_array(tokens.sketches(SKETCH_SHINGLE, SKETCH_SIZE)),
        n_distinct=n_distinct,
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens = tokenize_alphanumeric(texts)
    text_indices, word_ids, _ = tokens.tallies()
    return to_list_array(
        tokens.vocabulary.take(word_ids),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )
