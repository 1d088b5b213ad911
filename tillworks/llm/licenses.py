"""Detect license notices: retrieve candidate templates with MinHash LSH, then verify by exact containment.

Documents are split into shingle windows with 50% overlap. Templates are indexed with a window at every
offset, so any document window inside a copied template has a counterpart in the index. A copy that
retains the required fraction of a template's shingles retains roughly that fraction of each window's,
and the number of bands is chosen so that such windows collide with the target probability. Verbatim
copies always collide.

Broder, "On the Resemblance and Containment of Documents" (1997).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import typed_literal
from tillworks.llm.batches import (
    chunked_arrow_udf,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from tillworks.llm.columns import sanitize_text
from tillworks.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from tillworks.llm.words import HASH_MULTIPLIERS, TokenizedTexts, tokenize_alphanumeric

# Window sizes in shingles. Each template is indexed at the largest size it fills at any alignment.
WINDOW_SIZES = (1, 2, 4, 16)
# Caps the size of the broadcast index, which takes at most 12 bytes per word per band.
MAX_TEMPLATE_WORDS = 500_000
PREFILTER_BITS = 20
MATCHES_SCHEMA = (
    "array<struct<template: int, containment: double, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class LicenseScanSettings:
    """Matching and LSH settings. A match needs ``min_containment`` of a template's distinct ``shingle``-word shingles."""

    shingle: int = 3
    min_containment: float = 0.8
    band_rows: int = 3
    collision_probability: float = 0.999

    def __post_init__(self):
        if not (
            0.5 <= self.min_containment <= 1 and 0 < self.collision_probability < 1
        ):
            raise ValueError(
                "Containment must lie between 0.5 and 1, and the probability between 0 and 1."
            )

    def similarity(self, window_size: int) -> float:
        """Return the Jaccard similarity of two windows that share ``min_containment`` of their shingles."""
        num_shared = math.floor(window_size * self.min_containment + 0.5)
        return num_shared / (2 * window_size - num_shared)

    def bands(self, window_size: int) -> int:
        """Return the minimum number of LSH bands to reach ``collision_probability`` at the similarity threshold."""
        miss_probability = 1 - self.similarity(window_size) ** self.band_rows
        return (
            math.ceil(math.log(1 - self.collision_probability, miss_probability))
            if miss_probability
            else 1
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    scan: LicenseScanSettings = LicenseScanSettings(),
) -> DataFrame:
    """Return ``matches``, sorted ``licenses`` and the strictest ``terms`` for each row of ``documents`` (doc_id, text).

    Each match has a ``license``, ``terms``, ``containment``, and zero-based ``start`` and exclusive ``end``
    character offsets. Matching ignores case and punctuation but requires every number in the template, so
    a version is never guessed. Overlapping matches resolve to the closest template, with ties broken by
    template order. Null or empty text gives no matches and null terms. Duplicate rows and rows with null
    IDs each get their own result.
    """
    index = documents.sparkSession.sparkContext.broadcast(
        _build_template_index(templates, scan)
    )
    raw_matches = chunked_arrow_udf(
        partial(_find_matches, index=index, scan=scan), MATCHES_SCHEMA
    )(sanitize_text())
    labels = [
        {"license": template.license, "terms": template.terms} for template in templates
    ]
    match_expr = "struct(labels[it.template].license, labels[it.template].terms, it.containment, it.start, it.end)"
    return (
        documents.select("doc_id", raw_matches.alias("found"))
        .withColumn(
            "labels",
            typed_literal(labels, "array<struct<license: string, terms: string>>"),
        )
        .selectExpr("doc_id", f"transform(found, it -> {match_expr}) AS matches")
        .withColumn("licenses", F.expr("sort_array(array_distinct(matches.license))"))
        .withColumn(
            "terms",
            F.expr(f"try_element_at(array_intersect(array{TERMS}, matches.terms), -1)"),
        )
    )


def _build_template_index(
    templates: Sequence[LicenseTemplate], scan: LicenseScanSettings
) -> dict[str, Any]:
    """Build the LSH index: template ``words`` plus, per window size, sorted band keys, template IDs and a prefilter."""
    words = tokenize_alphanumeric(
        pa.array([template.text for template in templates], pa.string())
    )
    shingle_counts = np.diff(words.bounds) - scan.shingle + 1
    shingles = _hash_shingles(words, scan)
    if (
        len(words.ids) > MAX_TEMPLATE_WORDS
        or (shingle_counts < 1).any()
        or any(template.terms not in TERMS for template in templates)
    ):
        raise ValueError(
            f"Templates need known terms, a whole shingle each, and at most {MAX_TEMPLATE_WORDS} words."
        )
    window_sizes = np.array(
        [
            max(size for size in WINDOW_SIZES if size + _stride(size) - 1 <= count)
            for count in shingle_counts
        ]
    )
    tables = {}
    for window_size in set(window_sizes.tolist()):
        selected_ids = np.flatnonzero(window_sizes == window_size)
        starts = concat_ranges(
            words.bounds[selected_ids], shingle_counts[selected_ids] - window_size + 1
        )
        template_ids = np.repeat(
            selected_ids, shingle_counts[selected_ids] - window_size + 1
        ).astype(np.uint64)
        entries = np.hstack(
            [
                [keys, template_ids]
                for keys in _band_keys(shingles, starts, window_size, scan)
            ]
        )
        keys, template_ids = np.unique(entries, axis=1)
        prefilter = np.zeros(2**PREFILTER_BITS, bool)
        prefilter[keys >> 64 - PREFILTER_BITS] = True
        tables[window_size] = (keys.copy(), template_ids.astype(np.int32), prefilter)
    return {
        "words": to_list_array(
            words.vocabulary.take(words.ids), words.bounds
        ).to_pylist(),
        "tables": tables,
    }


def _stride(window_size: int) -> int:
    return max(window_size // 2, 1)


def _hash_shingles(words: TokenizedTexts, scan: LicenseScanSettings) -> np.ndarray:
    """Return a 32-bit hash of the shingle starting at each word, valid only where the shingle fits in its text."""
    return (words.shingles(scan.shingle)[scan.shingle - 1 :] >> 32).astype(np.uint32)


def _band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    window_size: int,
    scan: LicenseScanSettings,
) -> Iterator[np.ndarray]:
    """For each LSH band, yield one key per window that combines its ``band_rows`` MinHash values."""
    permuted = shingles[starts + np.arange(window_size)[:, None]]
    for band in range(scan.bands(window_size)):
        keys = np.full(len(starts), band, np.uint64)
        for _ in range(scan.band_rows):
            # Multiplying by an odd number gives a new permutation of the hashes.
            permuted *= HASH_MULTIPLIERS[1].astype(np.uint32)
            keys += permuted.min(axis=0)
            keys *= HASH_MULTIPLIERS[0]
        yield keys


def _find_candidates(
    words: TokenizedTexts, tables: dict[int, tuple], scan: LicenseScanSettings
) -> dict[int, dict[int, list[int]]]:
    """Return the starting word offsets of windows with a band collision, keyed by text and then template."""
    shingles = _hash_shingles(words, scan)
    shingle_counts = np.diff(words.bounds) - scan.shingle + 1
    collisions = [np.empty(0, np.int64)]
    for window_size, (index_keys, index_template_ids, prefilter) in tables.items():
        window_counts = np.maximum(
            (shingle_counts - window_size) // _stride(window_size) + 1, 0
        )
        starts = np.repeat(words.bounds[:-1], window_counts) + _stride(
            window_size
        ) * concat_ranges(np.zeros_like(window_counts), window_counts)
        for keys in _band_keys(shingles, starts, window_size, scan):
            prefilter_hits = np.flatnonzero(
                prefilter[(keys >> 64 - PREFILTER_BITS).view(np.int64)]
            )
            low, high = (
                np.searchsorted(index_keys, keys[prefilter_hits], side)
                for side in ("left", "right")
            )
            collisions.append(
                np.repeat(starts[prefilter_hits], high - low) << 32
                | index_template_ids[concat_ranges(low, high - low)]
            )
    starts, template_ids = np.divmod(np.unique(np.concatenate(collisions)), 2**32)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    candidates = defaultdict(lambda: defaultdict(list))
    for text_index, template_id, start in zip(
        text_indices.tolist(), template_ids.tolist(), starts.tolist()
    ):
        candidates[text_index][template_id].append(start)
    return candidates


def _verify_candidates(
    words: TokenizedTexts,
    text_index: int,
    hits: list[int],
    template_words: list[str],
    scan: LicenseScanSettings,
) -> Iterator[tuple[int, float, list[int]]]:
    """Yield (match score, containment, shared shingle positions) for each cluster of hits matching the template."""

    def iter_shingles(tokens: list[str]) -> Iterator[tuple[str, ...]]:
        return zip(*(tokens[offset:] for offset in range(scan.shingle)))

    template_shingles = set(iter_shingles(template_words))
    required_numbers = set(filter(str.isdigit, template_words))
    search_radius = math.ceil(len(template_words) / scan.min_containment)
    for cluster in np.split(
        hits, np.flatnonzero(np.diff(hits) > 2 * search_radius) + 1
    ):
        low, high = max(cluster[0] - search_radius, words.bounds[text_index]), min(
            cluster[-1] + search_radius, words.bounds[text_index + 1]
        )
        region = (
            words.vocabulary.take(words.ids[low:high])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        shared_by_position = {
            position: shingle
            for position, shingle in enumerate(iter_shingles(region), low)
            if shingle in template_shingles
        }
        shared_shingles = set(shared_by_position.values())
        if len(shared_shingles) / len(
            template_shingles
        ) >= scan.min_containment and required_numbers <= {
            word for shingle in shared_shingles for word in shingle
        }:
            yield 2 * len(shared_shingles) - len(template_shingles), len(
                shared_shingles
            ) / len(template_shingles), list(shared_by_position)


def _find_matches(
    texts: pa.Array, index: Broadcast, scan: LicenseScanSettings
) -> pa.Array:
    words, accepted = tokenize_alphanumeric(texts), []
    for text_index, candidates in _find_candidates(
        words, index.value["tables"], scan
    ).items():
        verified = [
            (-score, template_id, containment, positions)
            for template_id, hits in candidates.items()
            for score, containment, positions in _verify_candidates(
                words, text_index, hits, index.value["words"][template_id], scan
            )
        ]
        covered_positions = set()
        for _, template_id, containment, positions in sorted(verified):
            # A full match is certain, so it needs only one position not covered by a better match; a partial one needs over half.
            num_uncovered = len(set(positions) - covered_positions)
            if num_uncovered > (0 if containment == 1 else len(positions) / 2):
                accepted.append(
                    (
                        positions[0],
                        positions[-1] + scan.shingle - 1,
                        template_id,
                        containment,
                    )
                )
                covered_positions.update(positions)
    first_word, last_word, template_id, containment = (
        np.array(sorted(accepted)).reshape(-1, 4).T
    )
    start, end = words.spans(first_word.astype(np.int64), last_word.astype(np.int64))
    matches = to_struct_array(
        template=template_id.astype(np.int32),
        containment=containment,
        start=start,
        end=end,
    )
    return to_list_array(matches, np.searchsorted(first_word, words.bounds))
