"""Test ProbMinHash against exact similarity, and duplicate clusters against all-pairs comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import near_duplicates, queries
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from skyledger.llm.probminhash import Bags
from tests.compare import assert_same_rows, connected_components
from tests.llm.corpus import (
    document,
    documents,
    documents_from_texts,
    generate_text,
    load_document_texts,
    with_conflicting_columns,
    words_of,
)


def shingle_weights(text):
    words = words_of((text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left, right):
    x, y = (
        np.array([bag.get(shingle, 0) for shingle in {**left, **right}])
        for bag in (left, right)
    )
    return sum(
        1 / np.maximum(x / x[index], y / y[index]).sum()
        for index in np.flatnonzero(x * y)
    )


def expected_duplicate_clusters(texts):
    bags = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }

    def are_near_duplicates(left, right):
        shared_weight = sum(
            weight for shingle, weight in left.items() if shingle in right
        )
        return (
            shared_weight > 0.7 * sum(left.values())
            and similarity(left, right) >= 0.8 - 1e-9
        )

    clusters = connected_components(
        texts,
        [(a, b) for a, b in candidate_pairs if are_near_duplicates(bags[a], bags[b])],
    )
    return [
        (doc_id, min(cluster), len(cluster))
        for cluster in clusters
        for doc_id in cluster
    ]


def perturb_text(text, num_edits, seed):
    rng = random.Random(str(seed))
    words = words_of(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(("xa", "xe", "xi"))
    return " ".join(words)


def test_signatures_approximate_exact_similarity_and_upper_bounds_hold():
    base = generate_text("base", 150)
    line = generate_text("line", 10)
    texts = [
        base,
        perturb_text(base, 2, 0),
        perturb_text(base, 12, 1),
        f"{base} {line}",
        base + f" {line}" * 400,
        line,
        "",
        "a b",
    ]
    bags = Bags.of(pa.array(texts), 5)
    signatures = bags.signatures(4096)
    bounds = bags.upper_bounds(range(len(texts)), range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        exact = similarity(shingle_weights(texts[left]), shingle_weights(texts[right]))
        assert bags.similarity(left, right) == pytest.approx(exact)
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            exact, abs=0.03
        )
        assert bounds[left, right] >= exact - 1e-4
    assert (Bags.of(pa.array(texts[4:5]), 5).signatures(4096) == signatures[4]).all()
    assert SimilarityConfig().miss_probability() < 1e-5


def test_finds_all_duplicates_in_large_buckets_spanning_many_tiles(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_LEADER_TILE", 2000)
    monkeypatch.setattr(near_duplicates, "_REMAINDER_TILE", 4000)
    shared_prefix = generate_text("passage", 100)
    template = generate_text("unseen", 100)
    chain = [generate_text("chain", 80)]
    for step in range(40):
        chain.append(perturb_text(chain[-1], 1, step))
    texts = [
        *chain,
        *(perturb_text(template, 1 + seed % 3, seed) for seed in range(150)),
        *(
            f"{shared_prefix} {generate_text(seed // 2, 30)} {seed}"
            for seed in range(80)
        ),
        *[generate_text("copied")] * 200,
        *(generate_text(seed) for seed in range(30)),
    ]
    random.Random(0).shuffle(texts)
    assert_same_rows(
        find_duplicate_clusters(documents_from_texts(spark, texts)),
        expected_duplicate_clusters(dict(enumerate(texts))),
    )


def make_edge_case_rows():
    long_text = generate_text("long", 200_000)
    words = words_of(generate_text("edge", 104))
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one",
        long_text,
        perturb_text(long_text, 500, 0),
    ]
    # Sharing 80 of 100 shingles exactly meets the similarity threshold; 79 falls below it.
    texts += [" ".join(part) for part in (words, words[:84], words[21:])]
    rows = [
        *enumerate(texts),
        (20, generate_text(1)),
        (20, generate_text(1)),
        (20, generate_text(2)),
        (None, generate_text(2)),
        (None, generate_text(3)),
    ]
    return [document(doc_id, text, None, None) for doc_id, text in rows]


def test_clusters_edge_case_rows(spark):
    clusters = [
        (0, 1, 2),
        (3, 4),
        (5,),
        (6, 7),
        (8, 9),
        (10,),
        (20, 20),
        (20, None),
        (None,),
    ]
    expected = [
        (doc_id, cluster[0], len(cluster)) for cluster in clusters for doc_id in cluster
    ]
    assert_same_rows(
        find_duplicate_clusters(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected_df = with_conflicting_columns(
        documents(spark, (rows[index] for index in (0, 3, 5, 6, 8, 10, 11, 13, 15)))
    )
    assert deduplicated_df.columns == expected_df.columns
    assert_same_rows(deduplicated_df, expected_df)


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []


def test_query_clusters_match_brute_force(spark, data_dir):
    expected = [
        row[:2] for row in expected_duplicate_clusters(load_document_texts(data_dir))
    ]
    assert_same_rows(queries.near_duplicate_classes(spark, data_dir), expected)
