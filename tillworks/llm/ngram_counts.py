"""For each token in a corpus, count how often the n-gram ending at that token occurs in the training set.

One row per n-gram would shuffle many times the corpus size, so documents are packed into blocks instead.
Each block deduplicates its n-grams into sorted 64-bit hashes and range-partitions them into one request
per shard. Each shard sums the counts from all blocks and responds with only the totals, in request order.
A block sends each n-gram once regardless of its frequency. Nothing is pruned and no vocabulary is broadcast.

With very many shards, each request would hold only one or two n-grams. The number of ranges per block is
therefore capped, and a relay stage merges one range from many blocks and forwards it as if it were a block.
"""

import math
from collections.abc import Callable, Iterator
from enum import IntEnum
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    pack,
    iter_chunk_slices,
    unpack,
)
from tillworks.llm.words import ngram_hashes, tokenize_whitespace

# Sentinel hash for the end-of-text token in a block's vocabulary.
END_HASH = np.uint64(1)
# Most counts are small, so each is stored in one byte. This value marks a count that overflows into large_counts.
LARGE_COUNT_THRESHOLD = 255
REQUEST_SCHEMA = "shard bigint, block bigint, role int, keys binary, counts binary, large_counts binary"
RESPONSE_SCHEMA = "shard bigint, block bigint, deleted boolean, types bigint, counts binary, large_counts binary"


class Role(IntEnum):
    """How a document is used in training. Documents are scored regardless of role."""

    TRAIN = 0
    TUNE = 1
    NONE = 2


def build_token_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows of (doc_id, role, text) into single-role blocks of about ``block_bytes`` of text.

    Each block holds its ``vocabulary`` as hashes, its ``tokens`` as vocabulary indices, and its documents'
    token offsets as ``bounds``. Materialize the result before use so that all readers see the same blocks.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"block bigint, role int, n_tokens bigint, doc_ids array<{id_type}>, "
    schema += "vocabulary binary, tokens binary, bounds binary"
    return documents.mapInArrow(partial(_build_blocks, block_bytes=block_bytes), schema)


def count_ngrams(
    blocks: DataFrame,
    order: int,
    num_shards: int,
    fan_out: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count all n-grams of one order and return the materialized shard responses.

    Each key list is split into at most ``fan_out`` ranges. Counts cover the TRAIN and TUNE documents.
    TUNE blocks get a second response, flagged ``deleted``, that covers only TRAIN documents. For each
    value of ``deleted``, ``types`` sums to the number of distinct n-grams.
    """

    def route_requests(asked: DataFrame, ranges: int) -> DataFrame:
        if ranges >= num_shards:
            return asked.groupBy("shard").applyInArrow(
                _process_requests, RESPONSE_SCHEMA
            )
        num_relays = math.ceil(num_shards / ranges)
        relay_key = F.expr(
            f"(shard * {num_relays} + pmod(xxhash64(block), {num_relays})) * {len(Role)} + role"
        )
        relay_groups = store(asked.withColumn("relay", relay_key)).groupBy("relay")
        next_ranges = ranges * min(num_relays, fan_out)
        responses = route_requests(
            relay_groups.applyInArrow(
                lambda group: _merge_requests(group, next_ranges), REQUEST_SCHEMA
            ),
            next_ranges,
        )
        return relay_groups.cogroup(store(responses).groupBy("block")).applyInArrow(
            _relay_responses, RESPONSE_SCHEMA
        )

    initial_ranges = min(num_shards, fan_out)
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_requests, order=order, ranges=initial_ranges), REQUEST_SCHEMA
    )
    return store(route_requests(requests, initial_ranges)).withColumn("n", F.lit(order))


def iter_token_counts(block: pa.Table, answers: pa.Table) -> Iterator[np.ndarray]:
    """Yield a block's per-token n-gram counts for each order. All ``answers`` must share one ``deleted`` value."""
    counts = _unpack_counts(
        answers.sort_by([("n", "ascending"), ("shard", "ascending")])
    )
    for keys in islice(_iter_ngram_keys(block), pc.max(answers["n"]).as_py()):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        yield counts[inverse]
        counts = counts[len(unique_keys) :]


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    buffers_by_role = {role.value: [] for role in Role}
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], max(block_bytes // 4, 1)):
            for role, buffer in buffers_by_role.items():
                if len(
                    role_rows := batch[chunk].filter(
                        pc.equal(batch[chunk]["role"], role)
                    )
                ):
                    buffer.append(role_rows)
                if sum(part.nbytes for part in buffer) >= block_bytes:
                    yield _block(next(block_ids), pa.concat_batches(buffer))
                    buffer.clear()
    yield from (
        _block(next(block_ids), pa.concat_batches(buffer))
        for buffer in buffers_by_role.values()
        if buffer
    )


def _block(block_id: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_whitespace(documents["text"])
    tokens = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    arrays = {
        "vocabulary": np.append(words.vocabulary_hashes(), END_HASH),
        # Byte-shuffle the token IDs (group bytes by position) so that the high bytes compress to almost nothing.
        "tokens": tokens.view(np.uint8).reshape(-1, tokens.itemsize).T.ravel(),
        "bounds": words.bounds + np.arange(len(words.bounds)),
    }
    metadata = {
        "block": [block_id],
        "role": documents["role"][:1],
        "n_tokens": [len(tokens)],
    }
    doc_ids = {"doc_ids": to_list_array(documents["doc_id"], [0, len(documents)])}
    return pa.record_batch(
        metadata
        | doc_ids
        | {name: pack(values, [0, len(values)]) for name, values in arrays.items()}
    )


def _iter_ngram_keys(block: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    tokens = (
        np.column_stack(unpack(block["tokens"])[0].reshape(4, -1))
        .view(np.int32)
        .ravel()
    )
    return ngram_hashes(
        unpack(block["vocabulary"], np.uint64)[0][tokens],
        unpack(block["bounds"], np.int64)[0],
    )


def _build_requests(
    batches: Iterator[pa.RecordBatch], order: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        keys, counts = np.unique(
            next(islice(_iter_ngram_keys(block), order - 1, None)), return_counts=True
        )
        yield pa.record_batch(
            _partition_keys(block["block"][0], block["role"][0], keys, counts, ranges)
        )


def _partition_keys(
    sender_id: pa.Scalar,
    role: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    ranges: int,
) -> dict:
    """Range-partition sorted keys and return request columns with one row per non-empty range."""
    shard_ids, starts = np.unique(
        ((keys >> 32) * ranges >> 32).astype(np.int64), return_index=True
    )
    offsets = np.append(starts, len(keys))
    metadata = {
        "shard": shard_ids,
        "block": pa.repeat(sender_id, len(shard_ids)),
        "role": pa.repeat(role, len(shard_ids)),
    }
    return metadata | {"keys": pack(keys, offsets)} | _pack_counts(counts, offsets)


def _process_requests(asked: pa.Table) -> pa.Table:
    (keys, offsets), counts = unpack(asked["keys"], np.uint64), _unpack_counts(asked)
    inverse = np.unique(keys, return_inverse=True)[1]
    roles = np.repeat(asked["role"].to_numpy(), np.diff(offsets))
    full_counts, train_counts = (
        np.bincount(inverse, counts * mask)
        for mask in (roles != Role.NONE, roles == Role.TRAIN)
    )
    tuning_requests = asked.filter(pc.equal(asked["role"], Role.TUNE.value))
    return pa.concat_tables(
        [
            _build_responses(
                asked, full_counts[inverse], False, np.count_nonzero(full_counts)
            ),
            _build_responses(
                tuning_requests,
                train_counts[inverse[roles == Role.TUNE]],
                True,
                np.count_nonzero(train_counts),
            ),
        ]
    )


def _merge_requests(asked: pa.Table, ranges: int) -> pa.Table:
    keys, inverse = np.unique(unpack(asked["keys"], np.uint64)[0], return_inverse=True)
    return pa.table(
        _partition_keys(
            asked["relay"][0],
            asked["role"][0],
            keys,
            np.bincount(inverse, _unpack_counts(asked)),
            ranges,
        )
    )


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    inverse = np.unique(unpack(asked["keys"], np.uint64)[0], return_inverse=True)[1]
    responses = []
    for deleted in answers["deleted"].unique().to_pylist():
        shard_responses = answers.filter(pc.equal(answers["deleted"], deleted)).sort_by(
            "shard"
        )
        responses.append(
            _build_responses(
                asked,
                _unpack_counts(shard_responses)[inverse],
                deleted,
                pc.sum(shard_responses["types"]).as_py(),
            )
        )
    return pa.concat_tables(responses)


def _build_responses(
    asked: pa.Table, totals: np.ndarray, deleted: bool, num_types: int
) -> pa.Table:
    """Build one response row per request with the totals for its keys. Only the first row carries ``num_types``."""
    routing_columns = {name: asked[name] for name in ("shard", "block")}
    metadata = {
        "deleted": np.full(len(asked), deleted),
        "types": num_types * (np.arange(len(asked)) == 0),
    }
    return pa.table(
        routing_columns
        | metadata
        | _pack_counts(
            totals, lengths_to_offsets(pc.binary_length(asked["counts"]).to_numpy())
        )
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    large_indices = np.flatnonzero(counts >= LARGE_COUNT_THRESHOLD)
    clipped_counts = np.minimum(counts, LARGE_COUNT_THRESHOLD).astype(np.uint8)
    large_counts = pack(
        counts[large_indices].astype(np.int64), np.searchsorted(large_indices, offsets)
    )
    return {"counts": pack(clipped_counts, offsets), "large_counts": large_counts}


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = unpack(table["counts"])[0].astype(np.int64)
    counts[counts == LARGE_COUNT_THRESHOLD] = unpack(table["large_counts"], np.int64)[0]
    return counts
