"""Find stored order lines that no longer exist upstream. Merges never delete, so they still count as sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.staging import DOCUMENT_CODE, LINE_REVENUE, VALID_LINE
from tillworks.operators.filters import prefilter_by_keys
from tillworks.operators.versions import latest_per_key
from tillworks.session import materialize
from tillworks.sources import feeds

DOCUMENT_KEY = ["source_system", "document_code"]


def find_stale_lines(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Return stored lines whose latest document version is cancelled or no longer lists them as sold."""
    invoices = _get_latest_documents(
        pages, feeds.INVOICES, "invoiceDetails", feeds.INVOICE_SOURCE
    )
    slips = _get_latest_documents(pages, feeds.SLIPS, "orderDetails", feeds.SLIP_SOURCE)
    documents = materialize(invoices.union(slips))
    stored_lines = prefilter_by_keys(
        orders.withColumn("document_code", F.expr(DOCUMENT_CODE)),
        documents,
        DOCUMENT_KEY,
    )
    exists_in_source = F.expr("line_no > 0 AND get(sold, line_no - 1)") & (
        F.col("order_id") == feeds.line_id("document_code", "line_no")
    )
    return (
        stored_lines.join(documents, DOCUMENT_KEY)
        .withColumn(
            "line_no", F.expr("try_cast(substring_index(order_id, '_', -1) AS int)")
        )
        .filter(F.col("cancelled") | ~exists_in_source.eqNullSafe(True))
        .selectExpr(
            "order_id",
            "document_code",
            "IF(cancelled, 'cancelled', 'line_gone') AS reason",
            f"CAST(IF({VALID_LINE}, {LINE_REVENUE}, NULL) AS decimal(38,4)) AS revenue",
        )
    )


def _get_latest_documents(
    pages: DataFrame, feed: feeds.Feed, details_field: str, source_system: str
) -> DataFrame:
    sort_columns = ["fetched_at", "page_id", "record_no"]
    documents = feed.records(feed.parse(pages)).select(
        *sort_columns,
        F.lit(source_system).alias("source_system"),
        F.col("code").alias("document_code"),
        F.expr(f"record.status <=> {feeds.STATUS_CANCELLED} AS cancelled"),
        F.transform(f"record.{details_field}", feeds.is_sold).alias("sold"),
    )
    return latest_per_key(documents, DOCUMENT_KEY, sort_columns).drop(*sort_columns)
