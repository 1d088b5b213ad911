import random

import pytest
import xxhash

from tests.llm.corpus import (
    SyntheticLanguage,
    to_multiset,
    lower,
    make_edge_case_rows,
    split_on_whitespace,
    table,
    with_conflicting_columns,
)
from tillworks.llm import joins
from tillworks.llm.components import connected_components
from tillworks.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)
from tillworks.session import setting


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches and disable partition coalescing so that no task sees a whole connected component."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 13):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            yield


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_on_whitespace(lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def reference_components(fingerprints):
    groups = {fp: {fp} for fp in fingerprints}
    for left in groups:
        for right in groups:
            if ((left ^ right) % 2**64).bit_count() <= 4 and right not in groups[left]:
                groups.update(
                    dict.fromkeys(merged := groups[left] | groups[right], merged)
                )
    return groups


def make_corpus():
    language = SyntheticLanguage()
    texts = [language.words(400) for _ in range(12)]
    near_duplicates = [
        [*words[:i], "edit", *words[i + 1 :]]
        for words in texts[:4]
        for i in range(0, 400, 40)
    ]
    return [
        *enumerate(
            " ".join(words) for words in [*near_duplicates, *texts, *[texts[5]] * 300]
        ),
        *make_edge_case_rows(),
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in make_corpus()]
    groups = reference_components([fp for _, fp in rows])
    member_ids = {
        fp: [
            doc_id
            for doc_id, other_fp in rows
            if other_fp in groups[fp] and doc_id is not None
        ]
        for fp in groups
    }
    actual_df = group_near_duplicates(
        with_conflicting_columns(table(spark, make_corpus()))
    )
    assert to_multiset(actual_df) == to_multiset(
        [(doc_id, fp, min(member_ids[fp], default=None)) for doc_id, fp in rows]
    )
    assert max(map(len, groups.values())) > 3


@pytest.mark.parametrize(
    "blocks, chunk, broadcast_bytes", [(None, 16, 0), (7, 1024, joins.BROADCAST_BYTES)]
)
def test_blocking_and_tiling_preserve_all_matches(
    spark, monkeypatch, small_batches, blocks, chunk, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)

    def flip_random_bits(bits, count, width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    centres = [rng.getrandbits(64) for _ in range(60)]
    neighbours = [
        flip_random_bits(centre, 4 + n % 2) for n, centre in enumerate(centres)
    ]
    groups = reference_components(
        map(
            signed,
            [
                *centres,
                *neighbours,
                *(flip_random_bits(centres[0], 5, 24) for _ in range(150)),
            ],
        )
    )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in groups], "fingerprint bigint"
    )
    actual_df = cluster_fingerprints(
        fingerprints_df, SimHashSettings(blocks=blocks, chunk=chunk)
    )
    assert to_multiset(actual_df) == to_multiset(
        [(fp, min(group)) for fp, group in groups.items() if fp != min(group)]
    )


def test_chain_and_star_graphs_each_form_one_component(spark, small_batches):
    chain = random.Random(3).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1500)
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in (*range(1001, 1500), 2000)
    ]
    assert to_multiset(
        connected_components(spark.createDataFrame(edges, "node bigint, parent bigint"))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (3, "other"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (None, "no id"), (None, "no id")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(3, "A  b c"), (3, "other"), (8, None), (None, "no id")]
    )


def test_empty_input(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
