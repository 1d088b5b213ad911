"""Find all maximal-scoring segments of a text from per-word scores in a single linear scan.

Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999).
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillworks.llm.batches import chunked_arrow_udf, to_list_array, to_struct_array
from tillworks.llm.words import tokenize_alphanumeric

SEGMENTS_SCHEMA = "n_words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"


class Lexicon(NamedTuple):
    """Positive per-word ``scores`` and a negative ``background`` score for out-of-vocabulary words."""

    scores: Mapping[str, float]
    background: float


class _CandidateSegment(NamedTuple):
    """A candidate segment spanning word positions ``first`` to ``last``.

    ``low`` and ``high`` are the cumulative scores before and after the segment. ``lower`` is the index of
    the nearest earlier candidate with a smaller ``low``.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def score_segments(
    text: Column, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> Column:
    """Compute a text's ``n_words`` and ``segments`` using ``lexicons[lexicon_index]``. Offsets are in characters."""
    return chunked_arrow_udf(partial(_scan, lexicons=lexicons), SEGMENTS_SCHEMA)(
        text, lexicon_index
    )


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of each maximal segment.

    ``hits`` are (position, score) pairs in ascending position order. Positions between hits score ``background``.
    """
    candidates: list[_CandidateSegment] = []
    total, prev_pos = 0.0, None
    for pos, score in hits:
        low = total if prev_pos is None else total + (pos - prev_pos - 1) * background
        first = pos
        total = low + score
        prev_pos = pos
        lower = len(candidates) - 1
        if score <= 0:
            continue
        while lower >= 0 and (
            candidates[lower].low >= low or candidates[lower].high < total
        ):
            predecessor = candidates[lower]
            if predecessor.low < low:
                first, low = predecessor.first, predecessor.low
                del candidates[lower:]
            lower = predecessor.lower
        candidates.append(_CandidateSegment(first, pos, low, total, lower))
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in candidates
    ]


def _scan(texts: pa.Array, choices: pa.Array, lexicons: Sequence[Lexicon]) -> pa.Array:
    words = tokenize_alphanumeric(texts)
    lexicon_words = pa.array(
        [word for lexicon in lexicons for word in lexicon.scores], pa.string()
    )
    positions = np.flatnonzero(
        pc.is_in(words.vocabulary, lexicon_words).to_numpy(zero_copy_only=False)[
            words.ids
        ]
    )
    hits = list(
        zip(positions.tolist(), words.vocabulary.take(words.ids[positions]).to_pylist())
    )
    spans = []
    for lexicon_index, (lo, hi) in zip(
        choices.to_pylist(), pairwise(np.searchsorted(positions, words.bounds))
    ):
        scores, background = lexicons[lexicon_index]
        spans += find_maximal_segments(
            ((pos, scores.get(word, background)) for pos, word in hits[lo:hi]),
            background,
        )
    first, last, log_odds = np.array(spans).reshape(-1, 3).T
    start, end = words.spans(first.astype(np.int64), last.astype(np.int64))
    segments = to_list_array(
        to_struct_array(start=start, end=end, log_odds=log_odds),
        np.searchsorted(first, words.bounds),
    )
    return to_struct_array(n_words=np.diff(words.bounds), segments=segments)
