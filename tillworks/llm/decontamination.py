"""Find benchmark passages in training documents by winnowing, with built-in functions only.

A window of ``window`` words holds several grams of ``gram`` words, and its fingerprint is the least of
their hashes. Equal windows have equal fingerprints, so no shared span of that length can be missed.
Neighbouring windows mostly share their least gram, so by default two words in seven yield a fingerprint.
Only documents with a fingerprint of the benchmark are read again, to extend the hits word for word.

Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import ascii_lower, document_key, sanitize_text
from tillworks.llm.joins import adaptive_left_join, anti_join_documents
from tillworks.operators.filters import prefilter_by_keys
from tillworks.session import materialize

# a to z, digits, and everything beyond ASCII.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]++"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """For each row of ``documents`` (doc_id, text), what it shares with ``benchmark`` (item_id, text).

    Every ``window`` consecutive words of an item are looked for, and a shorter item as a whole. Returns
    ``doc_id``, ``n_words``, the sorted ``item_ids`` found, and the ``spans`` that they cover as word
    offsets from 0 (start, exclusive end). A null or empty text has no words and matches nothing. An item
    id is listed once; an item with a null id covers words but isn't listed. Repeated rows and null ids
    of documents each get their own result, and an empty benchmark leaves all of them clean.
    """
    return _compute_contamination(documents, benchmark, window, gram).select(
        "key.doc_id", "n_words", "item_ids", "spans"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows in which ``find_contamination`` finds nothing."""
    return anti_join_documents(
        documents,
        _compute_contamination(documents, benchmark, window, gram).filter(
            "size(spans) > 0"
        ),
    )


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    if not 1 <= gram <= window:
        raise ValueError("A gram has at least one word, and no more than a window.")
    texts = documents.select(document_key(documents).alias("key"), sanitize_text())
    passages = materialize(_extract_passages(benchmark, window))
    lengths = sorted(passages.select(F.collect_set("length")).first()[0]) or [window]
    # Items below the window's length are found by a second, narrower winnowing that fits the shortest.
    widths = sorted({lengths[0], window})

    probed = materialize(
        _probe_fingerprints(
            texts, _passage_fingerprints(passages, widths, gram), widths, gram
        )
    )
    candidates = _expand_hits(texts, probed.filter("hit"), lengths, window - gram)
    found = probed.filter("is_first").join(
        _verify_candidates(candidates, passages), "key", "left"
    )
    return found.selectExpr(
        "key",
        "n_words",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(spans, array()) AS spans",
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _array_slice_sql(array: str, start: str, count: int) -> str:
    """SQL that lists elements from an index on. Inside a lambda, ``slice`` would copy the whole array."""
    return ", ".join(f"get({array}, {start} + {step})" for step in range(count))


def _extract_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Each window of each item: its ``item_id``, its words as one ``passage``, and their number."""
    starts = f"sequence(0, greatest(size(words) - {window}, 0))"
    windows = f"transform({starts}, i -> concat_ws(' ', {_array_slice_sql('words', 'i', window)}))"
    return (
        benchmark.select("item_id", sanitize_text())
        .select("item_id", _extract_words())
        .selectExpr(
            "item_id",
            f"least(size(words), {window}) AS length",
            f"explode({windows}) AS passage",
        )
        .filter("passage != ''")
        .distinct()
    )


def _winnow(rows: DataFrame, widths: Sequence[int], gram: int) -> DataFrame:
    """Add ``marks``: per width and word, the fingerprint of the window from there, if it selects a new gram.

    Of equal grams the last is selected. So the choice changes when the gram that enters is the least,
    or when the one that leaves was less than all others.
    """
    rows = rows.withColumn("hashes", F.expr("transform(words, word -> xxhash64(word))"))
    marks = []
    for width in widths:
        grams, size = f"grams_{width}", min(gram, width)
        last = width - size
        folded = " ^ ".join(
            [
                "hash",
                *(
                    f"shiftleft(get(hashes, i + {step}), {step})"
                    for step in range(1, size)
                ),
            ]
        )
        lows = (
            f"transform({grams}, (_, i) -> least({_array_slice_sql(grams, 'i', last + 1)}))"
            if last
            else grams
        )
        is_new = f"i + {width} <= size(hashes) AND (i = 0 OR {grams}[i + {last}] = low OR {grams}[i - 1] < low)"
        rows = rows.withColumn(
            grams, F.expr(f"transform(hashes, (hash, i) -> {folded})")
        )
        marks.append(F.expr(f"transform({lows}, (low, i) -> IF({is_new}, low, NULL))"))
    return rows.withColumn("marks", F.concat(*marks))


def _passage_fingerprints(
    passages: DataFrame, widths: Sequence[int], gram: int
) -> DataFrame:
    """The fingerprint of each passage under the greatest width that fits it."""
    marked = _winnow(
        passages.selectExpr("length", "split(passage, ' ') AS words"), widths, gram
    )
    return marked.selectExpr(
        "nvl(get(marks, length), marks[0]) AS fingerprint", "true AS hit"
    ).distinct()


def _probe_fingerprints(
    texts: DataFrame, fingerprints: DataFrame, widths: Sequence[int], gram: int
) -> DataFrame:
    """The ``start`` of each window whose fingerprint is a ``hit``, and one row per text that ``is_first``."""
    marks = (
        _winnow(texts.select("key", _extract_words()), widths, gram)
        .selectExpr("key", "bigint(size(words)) AS n_words", "marks")
        .selectExpr("key", "n_words", "posexplode_outer(marks) AS (place, mark)")
        .filter("mark IS NOT NULL OR nvl(place, 0) = 0")
        .selectExpr("key", "n_words", "place", "nvl(mark, 0) AS fingerprint")
    )
    return (
        adaptive_left_join(marks, fingerprints, "fingerprint", "key")
        .selectExpr(
            "key",
            "n_words",
            "place % n_words AS start",
            "nvl(place, 0) = 0 AS is_first",
            "hit",
        )
        .filter("is_first OR hit")
    )


def _expand_hits(
    texts: DataFrame, hits: DataFrame, lengths: Sequence[int], reach: int
) -> DataFrame:
    """The passages of a text that hold a hit's gram, which stays selected for at most ``reach`` more windows."""
    starts = f"array_distinct(flatten(transform(collect_set(start), i -> sequence(i, i + {reach}))))"
    suspects = hits.groupBy("key").agg(F.expr(f"{starts} AS starts"))
    passages = (
        f"transform(filter(starts, i -> i + {length} <= size(words)), i -> "
        f"struct(i AS start, i + {length} AS end, concat_ws(' ', {_array_slice_sql('words', 'i', length)}) AS passage))"
        for length in lengths
    )
    return (
        prefilter_by_keys(texts, hits, ["key"])
        .dropDuplicates(["key"])
        .join(suspects, "key")
        .select("key", "starts", _extract_words())
        .selectExpr("key", f"inline(concat({', '.join(passages)}))")
    )


def _verify_candidates(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """Per text, the items whose passages it really holds, and the merged spans of those passages."""
    items = passages.groupBy("passage").agg(F.collect_set("item_id").alias("items"))
    starts = "filter(covered, (word, i) -> NOT get(covered, i - 1) <=> word - 1)"
    lasts = "filter(covered, (word, i) -> NOT get(covered, i + 1) <=> word + 1)"
    spans = f"zip_with({starts}, {lasts}, (start, last) -> struct(start AS start, last + 1 AS end))"
    return (
        adaptive_left_join(candidates, items, "passage", "key")
        .filter("items IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(items)))) AS item_ids"
            ),
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(sequence(start, end - 1))))) AS covered"
            ),
        )
        .selectExpr("key", "item_ids", f"{spans} AS spans")
    )
