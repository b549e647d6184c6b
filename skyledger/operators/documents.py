"""Strict JSON parsing in the JVM that, unlike ``from_json``, distinguishes missing, null and wrongly typed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from skyledger.functions import ColumnOrName

_SURROGATE = r"u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
# Matches from the end of the previous match through the next unpaired surrogate, consuming one escape at a time.
_UP_TO_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|\\{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    Spark inlines a plain projection into every downstream filter that uses it, which would repeat the computation.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``document``, or null if it is not exactly one well-formed JSON object.

    Duplicate keys keep their last value. Spark supports this only through the session setting
    ``spark.sql.variant.allowDuplicateKeys``, which this function enables. Unpaired surrogate escapes are replaced with
    U+FFFD. Spark's parser is limited to 1,000 levels of nesting, so deeper documents are treated as malformed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Keys that differ only in unpaired surrogates would encode to identical bytes, which a variant cannot store.
    cleaned = when(
        text.contains("\\u"), regexp_replace(text, _UP_TO_LONE_SURROGATE, r"$1\\ufffd")
    ).otherwise(text)
    # The parser ignores trailing content after the first value. Wrap the text in an array, followed by a sentinel
    # that it cannot contain, to force the parser to consume the entire input.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), cleaned, lit(","), sentinel.cast("string"), lit("]"))
    parsed = when(text.rlike(r"\A\s*\{"), try_parse_json(wrapped))
    is_fully_parsed = try_variant_get("_parsed", "$[1]", "bigint") == sentinel
    document = when(is_fully_parsed, try_variant_get("_parsed", "$[0]", "variant"))
    return with_computed_once(df.withColumn("_parsed", parsed), document=document).drop(
        "_parsed"
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name of a variant, or SQL null if the value is missing.

    The name is one of ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    types_by_prefix = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
    }
    type_map = map_from_arrays(
        lit(list(types_by_prefix)), lit(list(types_by_prefix.values()))
    )
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
