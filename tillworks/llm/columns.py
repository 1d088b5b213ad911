"""Column expressions shared by the text operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text_col: str = "text") -> Column:
    """Convert a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(
        F.make_valid_utf8(F.col(text_col).cast("string")), F.lit("")
    ).alias(text_col)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key(documents_df: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a text hash, so joins also work for null or duplicate IDs."""
    return F.struct(
        documents_df["doc_id"].alias("doc_id"),
        F.xxhash64(documents_df["text"]).alias("text_hash"),
    )


def fold(num_folds: int) -> Column:
    """Assign a document's fold as the CRC-32 of its ID string modulo ``num_folds``. Return null for a null ID."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
