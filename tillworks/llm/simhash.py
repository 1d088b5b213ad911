"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

The 64 bits are split into blocks. Fingerprints within ``max_distance`` bits differ in at most that many
blocks, so they match on some combination of the remaining blocks and share that combination's bucket. Only
distinct fingerprints are compared, skewed buckets are split into tiles, and each tile emits at most one edge
per fingerprint instead of every matching pair. The groups are exact regardless of blocking and tiling.

Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.literals import typed_literal
from tillworks.llm.batches import chunked_arrow_udf
from tillworks.llm.columns import document_key, sanitize_text
from tillworks.llm.components import EDGE_SCHEMA, connected_components, union_sets
from tillworks.llm.joins import (
    adaptive_left_join,
    select_distinct_documents,
    salted_left_join,
    anti_join_documents,
)
from tillworks.session import materialize

BITS, SEED = 64, 42
# Comparing against this many unrelated fingerprints costs about as much as shuffling into more buckets.
TARGET_BUCKET_SIZE = 256


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle`` and ``max_distance`` determine the groups; ``blocks`` and ``chunk`` only affect performance.

    ``blocks`` defaults to the smallest count that keeps unrelated fingerprints apart. Each bucket is split
    into chunks of about ``chunk`` fingerprints, and each pair of chunks forms one tile.
    """

    shingle: int = 4
    max_distance: int = 4
    blocks: int | None = None
    chunk: int = 1024

    def __post_init__(self):
        if (
            self.shingle < 1
            or self.chunk < 1
            or not 0 <= self.max_distance < (self.blocks or BITS) <= BITS
        ):
            raise ValueError(
                "Sizes must be positive, and there must be more blocks than differing bits."
            )


def group_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents`` (doc_id, text).

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each fingerprint bit is a majority vote over
    the shingles' XXH64 hashes, with ties giving 0. A short text forms a single shingle, and null or empty
    text has fingerprint 0. ``component_id`` is the minimum ID in the connected component of near duplicates,
    and is null only if all of its IDs are null. Duplicate rows each get the same result.
    """
    fingerprints, representatives = _find_duplicate_groups(documents, settings)
    grouped = salted_left_join(fingerprints, representatives, "fingerprint", "key")
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum ID. Null IDs sort last; the text breaks ties.

    Deduplication runs on keys only. Retained texts are shuffled only if their rows have exact duplicates.
    """
    fingerprints, representatives = _find_duplicate_groups(documents, settings)
    retained_keys = representatives.selectExpr(
        "keeper AS key", "true AS stays"
    ).distinct()
    key_counts = fingerprints.groupBy("key").count().join(retained_keys, "key", "left")
    duplicates = materialize(key_counts.filter("stays IS NULL OR count > 1"))
    return anti_join_documents(documents, duplicates).union(
        select_distinct_documents(documents, duplicates.filter("stays"))
    )


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Map each ``fingerprint`` to the minimum in its connected component, omitting self-mappings.

    The input must be materialized and contain distinct fingerprints.
    """
    masks = _block_masks(
        settings.blocks
        or _choose_block_count(fingerprints.count(), settings.max_distance),
        settings.max_distance,
    )
    masked = fingerprints.select(
        "fingerprint", F.explode(typed_literal(masks, "array<bigint>")).alias("mask")
    )
    buckets = masked.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint"
    )
    skewed = (
        buckets.groupBy("bucket")
        .agg(F.ceil(F.count("*") / settings.chunk).alias("chunks"))
        .filter("chunks > 1")
    )
    edges = (
        adaptive_left_join(buckets, skewed, "bucket", "fingerprint")
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), nvl(chunks, 1))"))
        .withColumn("other", F.expr("explode(sequence(0L, nvl(chunks, 1) - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(
            partial(_link_near_duplicates, max_distance=settings.max_distance),
            EDGE_SCHEMA,
        )
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _find_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's group representative key (``keeper``)."""
    fingerprint = chunked_arrow_udf(
        partial(_compute_fingerprints, shingle=settings.shingle), "bigint"
    )(sanitize_text())
    fingerprints = materialize(
        documents.select(
            document_key(documents).alias("key"), fingerprint.alias("fingerprint")
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(struct(key.doc_id IS NULL, key)) AS least")
        )
    )
    components = distinct.join(
        cluster_fingerprints(distinct, settings), "fingerprint", "left"
    )
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = components.groupBy("root").agg(
        F.min("least")["key"].alias("keeper")
    )
    return fingerprints, salted_left_join(
        components.drop("least"), representatives, "root", "fingerprint"
    ).drop("root")


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    candidates = range(max_distance + 1, BITS)
    return next(
        (
            n
            for n in candidates
            if n_fingerprints
            <= TARGET_BUCKET_SIZE * 2 ** (BITS * (1 - max_distance / n))
        ),
        BITS,
    )


def _block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for every combination of ``n_blocks - max_distance`` blocks."""
    block_bits = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_bits, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_near_duplicates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the minimum fingerprint of its connected component within the tile."""
    for tiles, fingerprints in _rebatch_by_tile(batches):
        bits = fingerprints.view(np.uint64)
        tile_ends = np.searchsorted(tiles, tiles, "right")
        roots = np.arange(len(bits))
        left = np.arange(len(bits))
        offset = 1
        while len(left := left[left + offset < tile_ends[left]]):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            union_sets(roots, matches, matches + offset)
            offset += 1
        has_parent = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            [fingerprints[has_parent], fingerprints[roots[has_parent]]],
            ["node", "parent"],
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into two-row (tiles, fingerprints) arrays so that no tile spans batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        combined = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            combined, [np.searchsorted(combined[0], combined[0, -1])]
        )
        yield complete
    yield pending
