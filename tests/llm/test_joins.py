import pytest

from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tillworks.llm import joins
from tillworks.llm.columns import document_key

KEY_FILTER = "doc_id IS NULL OR doc_id % 2 = 1"


@pytest.fixture(scope="module")
def documents(spark):
    return with_conflicting_columns(table(spark, make_edge_case_rows()))


@pytest.fixture(
    params=[joins.BROADCAST_BYTES, 0], ids=["broadcast", "too large to broadcast"]
)
def any_size(request, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", request.param)


def select_filtered_keys(documents):
    return documents.filter(KEY_FILTER).select(document_key(documents).alias("key"))


def test_anti_join_drops_only_matching_documents(documents, any_size):
    remaining_df = joins.anti_join_documents(documents, select_filtered_keys(documents))
    assert remaining_df.dtypes == documents.dtypes and to_multiset(
        remaining_df
    ) == to_multiset(documents.filter(f"NOT ({KEY_FILTER})"))


def test_select_distinct_documents_removes_duplicates(documents):
    assert to_multiset(
        joins.select_distinct_documents(documents, select_filtered_keys(documents))
    ) == to_multiset(documents.filter(KEY_FILTER).distinct())


def test_adaptive_join_with_skewed_key_matches_left_join(spark, any_size):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 50, 1)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "hex(id) AS name")
    actual_df = joins.adaptive_left_join(skewed_df, lookup_df, "key", "id")
    expected_df = skewed_df.join(lookup_df, "key", "left")
    assert to_multiset(actual_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )
