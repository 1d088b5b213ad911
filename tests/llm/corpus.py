"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "item_id": pa.int64(),
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "toxic": pa.int32(),
}
# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "scan",
    "score",
    "fingerprint",
    "keeper",
    "size",
    "shard",
    "slot",
    "part",
    "role",
    "kept",
    "count",
    "c0",
    "token_ids",
    "rule",
    "host",
    "lines",
    "position",
    "_salt",
    "_word",
    "_bits",
    "with.dot",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "ÉCOLE école İstanbul ΣΑΣ K 漢字 😀😀 a b c d e\x1cf g\x85h\x00i",
    "it's a <|endoftext|> test, isn't it?\r\n\r\n  #1 & *2* | <3> 100%$",
    "same line\nsame line\n\n\nsame line\r\n same line",
    "x" * 50_000,
    "la " * 5_000,
)


class SyntheticLanguage:
    """Text generator with a syllable-based vocabulary and Zipf-distributed word frequencies."""

    def __init__(
        self, syllables: str = "ta ri mo ne su ka li po de wu ba ge", seed: int = 0
    ):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(parts)
            for n in (1, 2, 3)
            for parts in product(syllables.split(), repeat=n)
        ]
        self._weights = list(
            accumulate(1 / (rank + 2) for rank in range(len(self.vocabulary)))
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def prose(self, count: int) -> str:
        words = self.words(count)
        return " ".join(
            " ".join(words[start : start + 9]).capitalize() + "."
            for start in range(0, count, 9)
        )


def table(spark, rows, columns="doc_id text", partitions=3):
    """Create a DataFrame from tuples. Columns are strings unless listed in ``COLUMN_TYPES``."""
    rows, names = list(rows), columns.split()
    arrays = {
        name: pa.array([row[i] for row in rows], COLUMN_TYPES.get(name, pa.string()))
        for i, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(partitions)


def make_edge_case_rows(first_id=1000):
    """Return rows covering the edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    language = SyntheticLanguage(seed=99)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, language.prose(60_000), language.prose(40)], first_id
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], language.prose(30)),
        (None, language.prose(30)),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset for order-insensitive comparison."""
    return Counter(
        repr(tuple(row)) for row in (rows if isinstance(rows, list) else rows.collect())
    )


def lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return [word.decode() for word in (text or "").encode().split()]
