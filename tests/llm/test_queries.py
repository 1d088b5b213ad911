"""Integration tests for the queries and the pipeline on a realistic corpus."""

import hashlib
import os
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, table, with_conflicting_columns
from tests.support import assert_matches_arrow, duckdb_rows
from tillworks.llm import queries, statements


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (queries.url_verdicts, statements.URL_VERDICTS),
    ],
    ids=["benchmark_overlap", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_arrow(query(spark, sample_dir), duckdb_rows(sample_dir, sql))


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    texts = dict(
        queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    )
    for doc_id, *actual in queries.token_digests(spark, sample_dir).collect():
        ids = tokenizer.encode(texts.pop(doc_id), add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert actual == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]
    assert not texts


def test_toxicity_recall_and_precision_on_held_out_labels(spark):
    sf_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = queries.toxicity_scores(spark, sf_dir).join(
        queries.read_corpus(spark, sf_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, scored_df.filter("held_out").select("toxic", "predicted").collect())
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    labels_df = queries.read_corpus(spark, sample_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")
    pass_rates = dict(
        verdicts_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    encoded_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    docs = queries.read_corpus(spark, sample_dir)
    input_rows = set(docs.collect())
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / name))
        output_rows = set(stage_df.collect())
        assert (
            stage_df.dtypes == docs.dtypes
            and output_rows < input_rows
            and len(output_rows) > 0.7 * len(input_rows)
        )
        input_rows = output_rows
    assert len({row.text for row in input_rows}) == len(input_rows)
    assert sorted(
        row.doc_id for row in encoded_df.select("doc_id").collect()
    ) == sorted(row.doc_id for row in input_rows)


@pytest.mark.parametrize(
    "rows, sizes",
    [([], [0] * 5), (make_edge_case_rows(), [16, 7, 12, 16, 16])],
    ids=["empty", "odd"],
)
def test_each_stage_handles_edge_case_input(spark, sample_dir, rows, sizes):
    docs = with_conflicting_columns(
        table(spark, [(*row, None, None) for row in rows], "doc_id text lang source")
    )
    results = [stage(spark, docs, sample_dir) for _, stage in corpus_pipeline.STAGES]
    assert [len(result.collect()) for result in results] == sizes
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
