"""DataFrame helpers shared by all operators: the word pattern, text sanitization, row keys and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def row_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Keys sort by ``doc_id``, nulls last."""
    # Match the type a stored key has when read back. A type mismatch would make joins lose their partitioning.
    stored_type = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"
    return struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(stored_type)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key`` hashes, prefiltering so most tasks send no rows."""
    hash_range = 2**40
    key_hash = pmod(xxhash64(key), lit(hash_range))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * hash_range))
        .orderBy(key_hash)
        .limit(max_rows)
    )
