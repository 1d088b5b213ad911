import random
import re

import pytest

from tests.llm.corpus import (
    SyntheticLanguage,
    to_multiset,
    lower,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support import get_query_plan
from tillworks.llm import joins
from tillworks.llm.decontamination import drop_contaminated, find_contamination


def brute_force_contamination(doc_rows, items, window):
    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - window, 0) + 1):
                ngram_index.setdefault(words[start : start + window], set()).add(
                    item_id
                )
    for doc_id, text in doc_rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), sorted(matched_item_ids - {None}), sorted(
            matched_positions
        )


def assert_matches_brute_force(spark, doc_rows, items, window=10, gram=5):
    docs = with_conflicting_columns(table(spark, doc_rows))
    results = find_contamination(
        docs, table(spark, items, "item_id text"), window, gram
    ).collect()
    assert all(
        left.end < right.start
        for row in results
        for left, right in zip(row.spans, row.spans[1:])
    )
    actual = [
        (*row[:3], [position for span in row.spans for position in range(*span)])
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(
        list(brute_force_contamination(doc_rows, items, window))
    )
    return results


def test_detects_ten_word_overlap_but_not_nine_at_any_offset(spark):
    language = SyntheticLanguage()
    item = [f"w{n}" for n in range(40)]
    overlaps = [(start, length) for start in range(30) for length in (9, 10)]
    texts = [
        [
            *language.words(start % 7),
            *item[start : start + length],
            *language.words(start % 3),
        ]
        for start, length in overlaps
    ]
    results = assert_matches_brute_force(
        spark,
        list(enumerate(", ".join(words).upper() for words in texts)),
        [(7, " ".join(item))],
    )
    assert {row.doc_id for row in results if row.spans} == {
        n for n, (_, length) in enumerate(overlaps) if length == 10
    }


@pytest.mark.parametrize(
    "window, gram, broadcast_bytes", [(10, 5, 0), (6, 2, joins.BROADCAST_BYTES)]
)
def test_handles_hash_ties_from_two_word_vocabulary(
    spark, monkeypatch, window, gram, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    doc_rows = [
        (n, " ".join(rng.choices("ab", (3, 1), k=rng.randrange(60))))
        for n in range(150)
    ]
    items = [
        (n, " ".join(rng.choices("ab", (3, 1), k=rng.randrange(8, 14))))
        for n in range(12)
    ]
    assert_matches_brute_force(spark, doc_rows, items, window, gram)


def test_edge_case_documents_and_benchmark_items(spark):
    doc_rows = make_edge_case_rows()
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, "two words"),
        (None, "same line same"),
        (10, "la " * 12),
    ]
    items += [
        (4, "École"),
        (5, "istanbul"),
        (6, doc_rows[-3][1]),
        (6, doc_rows[-3][1]),
        (8, doc_rows[-2][1]),
    ]
    assert_matches_brute_force(spark, doc_rows, [*items, (9, doc_rows[10][1][-300:])])


def test_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "a b c")])
    assert_matches_brute_force(spark, [(1, "a b c")], [])


def test_drops_only_contaminated_rows_without_python_udfs(spark):
    rows = [
        (1, "the secret answer"),
        (1, "clean"),
        (None, "The secret, answer!"),
        (None, None),
        (2, "x"),
        (2, "x"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    benchmark_df = table(spark, [(1, "the secret answer")], "item_id text")
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(
        docs.where("nvl(text, '') NOT LIKE '%secret%'")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_query_plan(find_contamination(docs, benchmark_df)),
    )
