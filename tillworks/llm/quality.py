"""Filter out documents whose character or word distributions are outliers for their language.

Each language's reference profile is built from all documents in two passes. The first finds its common
words. The second computes two histograms per document, over character classes and over those words.
Their typical proportions form the reference, and each document is tested on its Jensen-Shannon distance
from it. Texts are deduplicated by MinHash signature so that duplicates can't skew the reference.
"""

import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    chunked_arrow_udf,
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    matrix_to_list_array,
    to_struct_array,
    unpack,
)
from tillworks.llm.columns import document_key, sanitize_text
from tillworks.llm.joins import anti_join_documents
from tillworks.llm.words import TokenizedTexts, tokenize_alphanumeric
from tillworks.session import materialize

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
CLASS_OF_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
SIGNATURE_SHINGLE_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and divergence checks, and size limits for the reference profiles.

    A histogram is checked only if its total reaches ``min_characters`` or ``min_tested_words``. Its
    threshold is raised by ``noise_factor`` times the divergence expected from sampling noise at that size.
    References are built for the ``max_languages`` largest languages with at least ``min_reference_documents``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.17
    max_word_distance: float = 0.30
    min_characters: int = 100
    min_tested_words: int = 50
    noise_factor: float = 1.0
    common_words: int = 24
    min_reference_documents: int = 10
    max_languages: int = 1000


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, distances and a ``kept`` flag for each row of ``documents`` (doc_id, text, lang).

    The base counts split words on ASCII whitespace: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in a repeated 5-gram).
    ``base_failed`` flags short or repetitive texts, including all null and empty ones.

    Each text is compared with the ``reference_lang`` whose common words it uses most, so a mislabelled or
    null ``lang`` is tolerated; ties go to the language with more documents. ``character_distance`` and
    ``word_distance`` range from 0 to 1. A distance is null, and its check passes, if the text is too short
    or its ``lang`` has no reference. Duplicate rows and rows with null IDs each get their own result.
    """
    return (
        _compute_quality_metrics(documents, rules)
        .withColumn("key", F.col("key.doc_id"))
        .withColumnRenamed("key", "doc_id")
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``."""
    return anti_join_documents(
        documents, _compute_quality_metrics(documents, rules).filter("NOT kept")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.sqrt(
        F.abs(
            _total(F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
            / 2
        )
    )


def _compute_quality_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    texts = documents.select(
        document_key(documents).alias("key"), sanitize_text(), sanitize_text("lang")
    )
    profile_udf = chunked_arrow_udf(
        partial(
            _build_profiles,
            common=_find_common_words(texts, rules),
            width=rules.common_words,
        ),
        f"{' bigint, '.join(BASE_COUNT_COLUMNS)} bigint, signature bigint, reference_lang string, "
        "characters array<int>, words array<int>",
    )
    base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    profiles = materialize(
        texts.select("key", profile_udf("text", "lang").alias("profile")).select(
            "key", "profile.*"
        )
    )
    profiles = profiles.withColumn("base_failed", F.expr(base_failed_expr))
    for col_name in ("characters", "words"):
        profiles = _normalize_histogram(profiles, col_name)

    # Safe to broadcast: there is one reference per language, and the number of languages is capped.
    joined = profiles.join(
        F.broadcast(_build_reference_profiles(profiles)), "reference_lang", "left"
    )
    character_distance, is_character_outlier = _check_divergence(
        "characters", rules.min_characters, rules.max_character_distance, rules
    )
    word_distance, is_word_outlier = _check_divergence(
        "words", rules.min_tested_words, rules.max_word_distance, rules
    )
    return joined.select(
        "key",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        (~(F.col("base_failed") | is_character_outlier | is_word_outlier)).alias(
            "kept"
        ),
        "reference_lang",
        character_distance.alias("character_distance"),
        word_distance.alias("word_distance"),
    )


def _check_divergence(
    col_name: str, min_sample_size: int, max_distance: float, rules: QualityRules
) -> tuple[Column, Column]:
    """Return a histogram's distance from its reference and whether it exceeds the noise-adjusted threshold."""
    sample_size = F.col(f"{col_name}_total")
    distance = F.when(
        sample_size >= max(min_sample_size, 1),
        jensen_shannon_distance(F.col(col_name), F.col(f"usual_{col_name}")),
    )
    sampling_noise = F.try_divide(F.size(col_name) - 1, 8 * np.log(2) * sample_size)
    return distance, F.coalesce(
        distance**2 > max_distance**2 + rules.noise_factor * sampling_noise,
        F.lit(False),
    )


def _find_common_words(texts: DataFrame, rules: QualityRules) -> dict[str, list[str]]:
    """Return the words that are frequent in the most documents of each language, largest language first."""
    frequent_words_udf = chunked_arrow_udf(
        _extract_frequent_words, "signature bigint, words array<string>"
    )
    doc_frequencies = (
        texts.select("lang", frequent_words_udf("text").alias("own"))
        .groupBy("lang", "own.signature")
        .agg(F.min("own.words").alias("words"))
        .filter("size(words) > 0")
        # Add an empty-string sentinel to every document; it ranks first and its count is the document count.
        .selectExpr("lang", "explode(array_append(words, '')) AS word")
        .groupBy("lang", "word")
        .count()
    )
    languages = (
        doc_frequencies.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("count"), "word")
            ),
        )
        .filter(F.col("place") <= rules.common_words + 1)
        .groupBy("lang")
        .agg(
            F.max("count").alias("documents"),
            F.sort_array(F.collect_list("word")).alias("words"),
        )
        .filter(F.col("documents") >= rules.min_reference_documents)
        .orderBy(F.desc("documents"), "lang")
        .limit(rules.max_languages)
    )
    words_by_lang = {row.lang: row.words[1:] for row in languages.collect()}
    # Unlabelled documents may mix languages, so use them as a reference only if no labelled language qualifies.
    return {
        lang: words for lang, words in words_by_lang.items() if lang
    } or words_by_lang


def _build_reference_profiles(profiles: DataFrame) -> DataFrame:
    """Compute each language's median character-class proportions and mean common-word proportions."""
    references = (
        profiles.filter(
            "NOT base_failed AND reference_lang IS NOT NULL AND words_total > 0"
        )
        .groupBy("reference_lang", "signature")
        .agg(F.min(F.struct("characters", "words")).alias("own"))
        .selectExpr(
            "reference_lang",
            "posexplode(concat(own.characters, own.words)) AS (bin, share)",
        )
        # Quantize to thousandths so that each bin has at most 1,001 rows regardless of the document count.
        .groupBy("reference_lang", "bin", F.expr("int(1000 * share + 0.5D) AS level"))
        .agg(F.count("*").alias("documents"))
        .groupBy("reference_lang", "bin")
        .agg(
            F.expr("percentile(level, 0.5, documents) AS median"),
            F.expr("sum(level * documents) / sum(documents) AS mean"),
        )
        .groupBy("reference_lang")
        .agg(F.expr("sort_array(collect_list(struct(bin, median, mean))) AS bins"))
        .selectExpr(
            "reference_lang",
            f"filter(bins, it -> it.bin < {len(CHARACTER_CLASSES)}).median AS usual_characters",
            f"filter(bins, it -> it.bin >= {len(CHARACTER_CLASSES)}).mean AS usual_words",
        )
    )
    return _normalize_histogram(
        _normalize_histogram(references, "usual_characters"), "usual_words"
    )


def _normalize_histogram(df: DataFrame, col_name: str) -> DataFrame:
    """Normalize a histogram column to proportions and add its original sum as ``<col_name>_total``."""
    total_col = f"{col_name}_total"
    proportions = F.transform(
        col_name, lambda count: F.try_divide(count, F.col(total_col))
    )
    return df.withColumn(total_col, _total(F.col(col_name))).withColumn(
        col_name, proportions
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _extract_frequent_words(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash signature and the repeated words that each make up at least 1% of it."""
    words = tokenize_alphanumeric(texts)
    text_indices, word_ids, counts = words.tallies()
    is_frequent = (counts > 1) & (100 * counts >= np.diff(words.bounds)[text_indices])
    frequent_words = to_list_array(
        words.vocabulary.take(word_ids[is_frequent]),
        np.searchsorted(text_indices[is_frequent], np.arange(len(texts) + 1)),
    )
    return to_struct_array(
        signature=words.sketches(SIGNATURE_SHINGLE_SIZE, 1).ravel(),
        words=frequent_words,
    )


def _build_profiles(
    texts: pa.Array, langs: pa.Array, common: Mapping[str, Sequence[str]], width: int
) -> pa.Array:
    counts = np.array(
        [_base_counts(text) for text in texts.cast(pa.binary()).to_pylist()], np.int64
    )
    words = tokenize_alphanumeric(texts)
    reference_langs, histograms = _word_histograms(words, common, width)
    reference_langs[
        [lang != "" and lang not in common for lang in langs.to_pylist()]
    ] = None
    return to_struct_array(
        **dict(zip(BASE_COUNT_COLUMNS, counts.T)),
        signature=words.sketches(SIGNATURE_SHINGLE_SIZE, 1).ravel(),
        reference_lang=pa.array(reference_langs, pa.string()),
        characters=matrix_to_list_array(_character_histograms(texts).astype(np.int32)),
        words=matrix_to_list_array(histograms.astype(np.int32)),
    )


def _base_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    num_repeated_words = 0
    if len(set(ngrams)) < len(ngrams):
        ngram_counts = Counter(ngrams)
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        num_repeated_words = 5 + np.minimum(np.diff(starts), 5).sum()
    num_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        len(text.translate(None, UNCOUNTED_BYTES)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )


def _word_histograms(
    words: TokenizedTexts, common: Mapping[str, Sequence[str]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's best-matching language and its common-word histogram, with a last bin for all other words."""
    common_vocab = pa.array(
        sorted({word for lang_words in common.values() for word in lang_words}),
        pa.string(),
    )
    vocab_indices = (
        pc.index_in(words.vocabulary, common_vocab).fill_null(-1).to_numpy()[words.ids]
    )
    text_indices = offsets_to_row_indices(words.bounds)[vocab_indices >= 0]
    vocab_indices = vocab_indices[vocab_indices >= 0]
    lengths = np.diff(words.bounds)
    sort_order = np.argsort(vocab_indices)
    postings = np.split(
        text_indices[sort_order],
        np.searchsorted(vocab_indices[sort_order], np.arange(1, len(common_vocab))),
    )
    postings = dict(zip(common_vocab.to_pylist(), postings))
    best_langs = np.full(len(lengths), None)
    best_counts = np.zeros((len(lengths), width), np.int64)
    for lang, lang_words in reversed(common.items()):
        counts = np.zeros_like(best_counts)
        for column, word in enumerate(lang_words):
            counts[:, column] = np.bincount(postings[word], minlength=len(lengths))
        is_best = counts.sum(axis=1) >= best_counts.sum(axis=1)
        best_langs[is_best], best_counts[is_best] = lang, counts[is_best]
    return best_langs, np.column_stack([best_counts, lengths - best_counts.sum(axis=1)])


def _character_histograms(texts: pa.Array) -> np.ndarray:
    """Count each text's characters by class.

    A run of digits counts as one digit so that a long number doesn't make a short text look like a table.
    """
    texts = pc.replace_substring_regex(texts, r"\d+", "0")
    code_points = np.frombuffer(
        unpack(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_lookup = np.zeros(int(code_points.max(initial=127)) + 1, np.uint8)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            _classify_character(chr(code_point))
        )
    bin_indices = (
        offsets_to_row_indices(lengths_to_offsets(pc.utf8_length(texts).to_numpy()))
        * len(CHARACTER_CLASSES)
        + class_lookup[code_points]
    )
    return np.bincount(
        bin_indices, minlength=len(texts) * len(CHARACTER_CLASSES)
    ).reshape(len(texts), -1)


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character.isupper():
        return "capital"
    if character in SYMBOLS.decode():
        return "symbol"
    return CLASS_OF_CATEGORY.get(unicodedata.category(character)[0], "other")
