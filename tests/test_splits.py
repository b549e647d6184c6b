"""Test that splitting a DataFrame never drops or duplicates rows, regardless of split granularity."""

from skyledger.operators import splits
from tests.compare import assert_same_rows, tuples


def test_bitmap_split_includes_hash_collisions_in_candidates(spark, monkeypatch):
    monkeypatch.setattr(splits, "_SLOTS", 8)
    df = spark.range(100).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(3).selectExpr("int(id)")
    candidate_rows, unmatched_rows = map(
        tuples, splits.split_by_key_bitmap(df, ["id"], keys_df)
    )
    assert {(1,), (2,)} < set(candidate_rows) and unmatched_rows
    assert_same_rows(candidate_rows + unmatched_rows, df)


def test_hot_key_split_selects_only_frequent_keys_including_null(spark, monkeypatch):
    df = spark.range(12).selectExpr(
        "CASE WHEN id < 5 THEN NULL WHEN id < 10 THEN 0 ELSE id END AS id"
    )
    assert [split_df.count() for split_df in splits.split_hot_keys(df, "id")] == [0, 12]
    monkeypatch.setattr(splits, "_ROWS_OF_A_BUSY_KEY", 4)
    hot_df, cold_df = splits.split_hot_keys(df, "id")
    assert_same_rows(hot_df, [(None,), (0,)] * 5)
    assert_same_rows(cold_df, [(10,), (11,)])


def test_bitmap_split_has_low_false_positive_rate_for_large_key_set(spark):
    candidates_df, unmatched_df = splits.split_by_key_bitmap(
        spark.range(990_000, 1_020_000), ["id"], spark.range(1_000_000)
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 1000000)", "count_if(id >= 1000000)"
    ).first()
    assert true_positives == 10_000 and false_positives < 200
    assert unmatched_df.count() == 20_000 - false_positives
