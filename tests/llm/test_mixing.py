"""Test apportionment against sequential seat allocation, and source mixes against their targets."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from skyledger.llm import mixing, queries
from skyledger.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from skyledger.llm.mixing import MixConfig, plan_mix
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
    words_of,
)


def test_sainte_lague_matches_sequential_highest_quotient_allocation():
    rng = random.Random(0)
    for _ in range(40):
        votes, caps = rng.choices([0, 1, 1, 2, 16, 44, 1024], k=5), rng.choices(
            [0, 3, 40], k=5
        )
        seats = [0] * 5
        for total_seats in range(60):
            assert (
                apportion_sainte_lague(
                    np.array(votes, float), total_seats, np.array(caps)
                ).tolist()
                == seats
            )
            if eligible := [
                party
                for party in range(5)
                if votes[party] and seats[party] < caps[party]
            ]:
                seats[
                    max(
                        eligible,
                        key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                    )
                ] += 1


def test_capped_allocation_redistributes_excess():
    weights = np.array([5.0, 2, 1, 0])
    caps = np.array([10, 50, 1000, 1000])
    assert allocate_capped_shares(100, weights, caps).tolist() == [10, 50, 40, 0]
    assert allocate_capped_shares(5000, weights, caps).tolist() == [10, 50, 1000, 0]


def make_skewed_rows():
    rng = random.Random(0)
    sources = rng.choices(["hot", "hot", "hot", "b", "É", "", None], k=400)
    rows = [
        document(seed, generate_text(seed, rng.randrange(300)), source=source)
        for seed, source in enumerate(sources)
    ]
    rows += [
        document(doc_id, text, None, "b")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 500)
    ]
    return [
        *rows,
        document(600, generate_text(600, 30_000), source="hot"),
        document(601, "", source="wordless"),
    ]


def test_shards_meet_quotas_and_sum_to_planned_amounts(spark, many_partitions):
    weights = {"hot": 1, "b": 9, "É": 0.5, None: 0.2, "wordless": 3}
    mix = plan_mix(
        documents(spark, make_skewed_rows()),
        MixConfig(weights, block_words=16, shard_words=4096),
    )
    amounts, segments = (
        df.toPandas().fillna({"source": "?"}) for df in (mix.amounts(), mix.segments())
    )
    by_source = amounts.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum"}
    )
    assert ((by_source.taken - by_source.target).abs() <= 16).all() and (
        amounts.taken <= 2 * amounts["size"]
    ).all()
    assert (
        by_source.target["b"] == 2 * by_source["size"]["b"] and by_source.taken[""] == 0
    )
    assert by_source.target["hot"] == pytest.approx(5 * by_source.target["?"])

    quotas = (
        mix.quotas.toPandas()
        .fillna({"source": "?"})
        .set_index(["shard", "source"])
        .blocks
    )
    assert (
        segments.groupby(["shard", "source"]).n_words.sum().to_dict()
        == (16 * quotas).to_dict()
    )
    assert set(quotas.groupby("shard").sum().iloc[:-1]) == {256}
    assert np.ptp(quotas.sort_index()[:, "hot"].iloc[:-1]) <= 2
    sampled_word_counts = amounts[amounts.taken > 0].set_index("doc_id").taken
    assert (
        segments.groupby("doc_id").n_words.sum().to_dict()
        == sampled_word_counts.to_dict()
    )
    assert (
        segments.first_word + segments.n_words <= segments.text.map(words_of).map(len)
    ).all()

    expected_copies = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in amounts.itertuples()
        if row.size
    }
    assert Counter(row.doc_id for row in mix.documents().collect()) == Counter(
        expected_copies
    )
    assert (amounts.taken % amounts["size"] > 0).groupby(
        amounts.source
    ).sum().max() <= 2


def test_mix_is_deterministic_per_seed_regardless_of_row_order_and_partitioning(spark):
    rows = [
        *make_skewed_rows(),
        *[document(None, generate_text("again"), source="b")] * 30,
    ]

    def collect_amounts(df, seed):
        return tuples(
            plan_mix(
                df, MixConfig({"hot": 1, "b": 1}, volume=0.2, seed=seed), ["doc_id"]
            ).amounts()
        )

    baseline = collect_amounts(documents(spark, rows), seed=1)
    assert_same_rows(
        baseline,
        collect_amounts(documents(spark, reversed(rows)).repartition(7), seed=1),
    )
    assert len(baseline) == len(rows) and set(baseline) != set(
        collect_amounts(documents(spark, rows), seed=2)
    )


def test_handles_small_input_conflicting_columns_and_empty_input(spark):
    df = with_conflicting_columns(
        documents(
            spark, [document(1, "a b", source="x"), document(2, "c d e f", source=None)]
        )
    )
    mix = plan_mix(df, queries.MIX_CONFIG)
    amounts_df = mix.amounts().select(
        "doc_id", "row", "size", "source_size", "target", "taken"
    )
    assert_same_rows(amounts_df, [(1, "mine", 2, 2, 4.0, 4), (2, "mine", 4, 4, 5.0, 5)])
    assert_same_rows(mix.documents(), df.unionAll(df.where("doc_id = 1")))
    empty_mix = plan_mix(documents(spark, []), queries.MIX_CONFIG)
    assert (
        empty_mix.amounts().collect()
        == empty_mix.documents().collect()
        == empty_mix.segments().collect()
        == []
    )


def test_rejects_invalid_weights_and_too_many_sources(spark, monkeypatch):
    with pytest.raises(ValueError, match="finite weight"):
        MixConfig({"a": -1}).weigh(["a"])
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        plan_mix(documents(spark, make_skewed_rows()), queries.MIX_CONFIG)


def test_query_meets_capped_weighted_targets(spark, data_dir):
    merged = (
        stored(data_dir, "documents")
        .to_pandas()
        .merge(queries.source_mix(spark, data_dir).toPandas(), "outer")
    )
    assert (merged["size"] == merged.text.map(words_of).map(len)).all() and (
        merged.taken <= 2 * merged["size"]
    ).all()
    by_source = merged.groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"}
    )
    weights = np.resize([5, 2, 1], len(by_source))
    target_per_weight = (by_source.target / weights).max()
    assert (by_source["size"] == by_source.source_size).all()
    assert by_source.target.sum() == pytest.approx(1.5 * merged["size"].sum())
    assert by_source.target.tolist() == pytest.approx(
        np.minimum(target_per_weight * weights, 2 * by_source["size"]).tolist()
    )
    assert by_source.taken.tolist() == pytest.approx(
        by_source.target.tolist(), rel=0.01
    )
