"""Parse landed point-of-sale API responses: JSON pages of up to 100 records each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import clean, strip
from tillworks.functions.times import parse_feed_time
from tillworks.operators.filters import deduplicate_by_key
from tillworks.schemas import FEED_PAGES, TableSpec

UNREADABLE_PAGES = TableSpec("unreadable_pages", FEED_PAGES.columns, key=("page_id",))

PAGE_COLUMNS = ("page_id", "source_system", "entity_name", "fetched_at", "page_offset")
POLL_KEY = ("source_system", "entity_name", "fetched_at")
COMMON_FIELDS = "id bigint, code string, modifiedDate string"
BODY_HASH_EXPR = "string(xxhash64(body))"
CORRUPT_RECORD_COLUMN = "trouble"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def parse_pages(
    pages: DataFrame, record_fields: str = COMMON_FIELDS, are_distinct: bool = False
) -> DataFrame:
    """Parse each distinct page into its reported ``total`` and its ``records`` with the given schema.

    Malformed pages have null ``records`` and are the only ones that retain ``body``. A non-object
    element of the data array becomes a record with no field values.
    """
    return _parse_page_bodies(
        pages if are_distinct else deduplicate_by_key(pages, ["page_id"]), record_fields
    )


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Return the raw pages that are not valid JSON with a ``data`` array."""
    return parsed.filter("records IS NULL").select(*FEED_PAGES.columns)


def page_records(parsed: DataFrame) -> DataFrame:
    """Explode pages into one row per ``record``, with page metadata, position, ``code`` and modification time."""
    records = parsed.selectExpr(
        "* EXCEPT (body, total, records)", "posexplode(records) AS (record_no, record)"
    )
    return records.withColumns(
        {
            "record_no": F.expr("record_no + 1"),
            "code": clean("record.code"),
            "modified_at": parse_feed_time(strip("record.modifiedDate")),
        }
    )


def audit_polls(pages: DataFrame) -> DataFrame:
    """Reconcile each poll's record count with the total reported by the API.

    If an offset was fetched more than once, its latest readable page is used.
    """
    # Deduplicate after counting records to avoid shuffling page bodies.
    page_counts = (
        _parse_page_bodies(pages, COMMON_FIELDS)
        .selectExpr(*PAGE_COLUMNS, "total", "array_size(records) AS records")
        .distinct()
    )
    offset_counts = page_counts.groupBy(*POLL_KEY, "page_offset").agg(
        F.expr("count(*) AS pages"),
        F.expr("count_if(records IS NULL) AS unreadable_pages"),
        F.expr(
            "max_by(records, page_id) FILTER (WHERE records IS NOT NULL) AS records"
        ),
        F.expr("max_by(total, page_id) FILTER (WHERE records IS NOT NULL) AS total"),
    )
    poll_counts = offset_counts.groupBy(*POLL_KEY).agg(
        F.expr("sum(pages) AS pages"),
        F.expr("sum(unreadable_pages) AS unreadable_pages"),
        F.expr("coalesce(sum(records), 0) AS records"),
        F.expr("max(total) AS announced_total"),
    )
    return poll_counts.withColumn("complete", F.expr("records <=> announced_total"))


def _parse_page_bodies(pages: DataFrame, record_fields: str) -> DataFrame:
    # Wrap each parse in a generator so it runs once per page, regardless of downstream filters.
    typed = pages.withColumn(
        "typed",
        F.explode(
            F.array(
                _parse_with_checksum(
                    f"total bigint, data array<struct<{record_fields}>>"
                )
            )
        ),
    )
    # The parser reports type mismatches the same way as syntax errors. Retry with strings, which accept any value.
    string_fallback = F.when(
        F.col(f"typed.{CORRUPT_RECORD_COLUMN}").isNotNull(),
        _parse_with_checksum("total string, data array<string>"),
    )
    parsed = typed.withColumn("loose", F.explode(F.array(string_fallback)))
    typed_page = _extract_valid_page("typed")
    fallback_page = _extract_valid_page("loose")
    fallback_records = F.transform(
        fallback_page["data"],
        lambda text: F.when(
            text.startswith("{"), F.from_json(text, record_fields, STRICT_JSON_OPTIONS)
        ),
    )
    return (
        parsed.withColumn(
            "total",
            F.coalesce(typed_page["total"], fallback_page["total"].try_cast("bigint")),
        )
        .withColumn("records", F.coalesce(typed_page["data"], fallback_records))
        .withColumn("body", F.expr("IF(records IS NULL, body, NULL)"))
        .drop("typed", "loose")
    )


def _parse_with_checksum(page_fields: str) -> Column:
    """Parse the body as the first element of a ``values`` array whose second element holds its checksum.

    Spark's parser ignores anything after the first JSON value. It reaches the checksum only if the body
    is one complete value, and the body's content cannot spoof its own checksum.
    """
    wrapped_json = F.concat(
        F.lit('{"values":['),
        "body",
        F.lit(',{"seal":"'),
        F.expr(BODY_HASH_EXPR),
        F.lit('"}]}'),
    )
    return F.from_json(
        wrapped_json,
        f"values array<struct<{page_fields}, seal string>>, {CORRUPT_RECORD_COLUMN} string",
        STRICT_JSON_OPTIONS,
    )


def _extract_valid_page(parsed: str) -> Column:
    is_valid = f"{parsed}.{CORRUPT_RECORD_COLUMN} IS NULL AND get({parsed}.values, 1).seal = {BODY_HASH_EXPR}"
    return F.expr(f"IF({is_valid}, {parsed}.values[0], NULL)")
