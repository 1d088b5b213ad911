import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SyntheticLanguage,
    to_multiset,
    make_edge_case_rows,
    split_on_whitespace,
    table,
    with_conflicting_columns,
)
from tillworks.llm.quality import (
    BASE_COUNT_COLUMNS,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)

COLUMNS = "doc_id text lang"


def reference_base_counts(text):
    words = split_on_whitespace(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    lines = (text or "").split("\n")
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    duplicate_lines = sum(
        bool(split_on_whitespace(line)) and line in lines[:n]
        for n, line in enumerate(lines)
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        duplicate_lines,
        repeated_words,
    )
    return *counts, len(words) < 10 or 100 * repeated_words > 20 * len(words)


@pytest.fixture(scope="module")
def cases():
    """Map each case name to its (text, language). The "junk" cases are deliberately corrupted."""
    lang_one = SyntheticLanguage()
    lang_two = SyntheticLanguage("é ou ai zé qué ph on eau ch vi", 1)
    return {
        **{f"first {n}": (lang_one.prose(100 + 9 * n), "one") for n in range(40)},
        **{f"second {n}": (lang_two.prose(200 + 9 * n), "two") for n in range(20)},
        **{
            f"junk copy {n}": (" | ".join(f"BUY NOW {i}" for i in range(40)), "two")
            for n in range(60)
        },
        "wrong language": (lang_two.prose(300), "one"),
        "no language": (lang_two.prose(300), None),
        "language without reference": (
            SyntheticLanguage("xy zz qu wv", 2).prose(300).upper(),
            "rare",
        ),
        "too short to test": ("A1 B2 C3 D4 E5 F6 G7 H8 I9 J0", "one"),
        "junk symbols": ("$$$ ".join(lang_one.words(200)), "one"),
        "junk capitals": (lang_one.prose(200).upper(), "one"),
        "junk menu": (" | ".join(lang_one.words(200)), None),
        "junk keywords": (" ".join(lang_one.vocabulary[500:900]), "one"),
        "junk repeats": (lang_one.prose(9) + f" {lang_one.prose(9)}" * 20, "one"),
        "junk stub": (lang_one.prose(9), "one"),
    }


def test_drops_only_low_quality_documents_when_duplicates_dominate(spark, cases):
    docs = with_conflicting_columns(
        table(spark, [(n, *case) for n, case in enumerate(cases.values())], COLUMNS)
    )
    results = {list(cases)[row.doc_id]: row for row in evaluate_quality(docs).collect()}
    assert {name for name, row in results.items() if not row.kept} == {
        name for name in cases if name.startswith("junk")
    }
    assert (
        results["wrong language"].reference_lang
        == results["no language"].reference_lang
        == "two"
    )
    assert (
        results["junk keywords"].character_distance
        < 0.17
        < results["junk keywords"].word_distance
    )
    assert (
        results["too short to test"][-2:]
        == results["language without reference"][-2:]
        == (None, None)
    )
    passing_ids = [row.doc_id for row in results.values() if row.kept]
    assert to_multiset(drop_low_quality(docs)) == to_multiset(
        docs.filter(F.col("doc_id").isin(passing_ids))
    )


def test_base_counts_match_brute_force(spark):
    filler = [f"w{n}" for n in range(40)]
    boundary_texts = [
        " ".join([*"abcde", *filler[:count], *"abcde"]) for count in (39, 40)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *boundary_texts,
                " ".join(filler[:9]),
                " ".join(filler[:10]),
                "a a a a a a b",
            ]
        ),
    ]
    quality_df = evaluate_quality(table(spark, [(*row, None) for row in rows], COLUMNS))
    expected = [(doc_id, *reference_base_counts(text)) for doc_id, text in rows]
    assert to_multiset(
        quality_df.select("doc_id", *BASE_COUNT_COLUMNS, "base_failed")
    ) == to_multiset(expected)
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(
            *(
                jensen_shannon_distance(F.lit(left), F.lit(right))
                for left, right in pairs
            )
        )
        .first()
    )
    assert tuple(distances) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_empty_input(spark):
    assert evaluate_quality(table(spark, [], COLUMNS)).collect() == []
