"""Split a DataFrame in two without shuffling its rows, so that only one part needs expensive processing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from skyledger.functions import ColumnOrName

# These limits bound the data broadcast or collected. Whatever their values, every row is in exactly one part.
_SLOTS = 1 << 28
_MOST_BUSY_KEYS = 1000

_ROWS_OF_A_BUSY_KEY = 100_000


def _bitmap_slot(keys: Sequence[ColumnOrName]) -> tuple[Column, Column]:
    """Return a key's bitmap slot as the index of its 64-bit word and its bit mask within that word."""
    slot = pmod(xxhash64(*keys), lit(_SLOTS)).cast("int")
    return shiftright(slot, 6), call_function(
        "shiftleft", lit(1).cast("bigint"), slot % 64
    )


def split_by_key_bitmap(
    df: DataFrame, keys: Sequence[ColumnOrName], lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may match a row of ``lookup_df`` and rows that definitely do not.

    Keys are hashed into a fixed-size bitmap, and the bits set by ``lookup_df`` are broadcast as 64-bit words. Hash
    collisions put false positives in the first part, so it still needs an exact join. The false positive rate is about
    0.4% per million lookup keys.
    """
    key_types = (field.dataType for field in df.select(*keys).schema)
    lookup_keys = [
        col(name).try_cast(data_type)
        for name, data_type in zip(lookup_df.columns, key_types, strict=True)
    ]
    (lookup_word_index, lookup_mask), (word_index, mask) = _bitmap_slot(
        lookup_keys
    ), _bitmap_slot(keys)
    bitmap = broadcast(
        lookup_df.groupBy(lookup_word_index.alias("_word")).agg(
            bit_or(lookup_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a hot ``key`` value (too frequent for a single task) and all other rows."""
    hot_key_counts = df.groupBy(key).count().filter(col("count") > _ROWS_OF_A_BUSY_KEY)
    hot_keys = {
        value
        for value, _ in hot_key_counts.orderBy(desc("count"), key)
        .limit(_MOST_BUSY_KEYS)
        .collect()
    }
    is_hot = when(col(key).isNull(), None in hot_keys).otherwise(
        col(key).isin(sorted(hot_keys - {None}))
    )
    return df.filter(is_hot), df.filter(~is_hot)
