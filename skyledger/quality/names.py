"""City name diagnostics: key collisions between places and spelling variants of the same place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct

from skyledger.functions.decimals import TOTAL_TYPE, sum_or_zero
from skyledger.functions.keys import city_key
from skyledger.functions.text import match_name
from skyledger.schemas import PLACE_COLUMNS
from skyledger.sources.scratch import materialize


def find_key_conflicts(staged: DataFrame) -> DataFrame:
    """Return keys shared by multiple places, with distinct attribute counts and the mart inflation from join fan-out."""
    places = staged.groupBy(*PLACE_COLUMNS).agg(
        count("*").alias("hours"), F.sum("precipitation_mm").alias("precipitation")
    )
    duplicate_count = count("*") - 1
    conflicts = places.groupBy(city_key("city_name").alias("city_key")).agg(
        count("*").alias("dimension_rows"),
        count_distinct("city_name").alias("spellings"),
        count_distinct("country").alias("countries"),
        count_distinct("latitude", "longitude").alias("positions"),
        count_distinct("timezone").alias("timezones"),
        F.sum("hours").alias("staged_rows"),
        (F.sum("hours") * duplicate_count).alias("surplus_facts"),
        (sum_or_zero("precipitation") * duplicate_count)
        .cast(TOTAL_TYPE)
        .alias("surplus_precipitation_mm"),
    )
    return conflicts.filter("dimension_rows > 1")


def map_name_variants(raw: DataFrame) -> DataFrame:
    """Map each city name to its ``canonical_name``: the most frequent variant, with ties broken by ascending name."""
    named_rows = raw.filter(col("city_name").isNotNull())
    variants = materialize(
        named_rows.groupBy("city_name")
        .agg(count("*").alias("raw_rows"))
        .withColumn("match_name", match_name("city_name"))
    )
    canonical_names = variants.groupBy("match_name").agg(
        min_by("city_name", struct(-col("raw_rows"), "city_name")).alias(
            "canonical_name"
        ),
        count("*").alias("variants"),
    )
    matched = variants.join(canonical_names, "match_name")
    return matched.select(
        "city_name", "match_name", "canonical_name", "variants", "raw_rows"
    )
