import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ledgerwatch.llm import tiles
from ledgerwatch.llm.hashing import random_table
from ledgerwatch.llm.hyperminhash import Sketches, expected_collisions, sketch
from ledgerwatch.llm.near_duplicates import (
    PartitionSizes,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_text,
    make_texts_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, large_data_paths


def build_sketches(hash_sets):
    return Sketches(
        [sketch(np.sort(hashes)) for hashes in hash_sets], list(map(len, hash_sets))
    )


def brute_force_clusters(rows):
    tokens = {doc_id: text.split() for doc_id, text in rows}
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for n, w in tokens.items()
    }
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                n: low if label == high else label for n, label in component.items()
            }
    return [(n, len(shingles[n]), label, n == label) for n, label in component.items()]


def make_edge_case_corpus():
    """Build near-threshold variants, a transitive chain, shared-passage texts, and short texts."""
    rng = random.Random(1)
    base_words = words(120, "base")
    chain_words = words(400, "chain")
    docs = []
    for _ in range(90):
        edit_positions = set(rng.sample(range(120), rng.randint(1, 5)))
        docs.append(
            [
                str(rng.random()) if n in edit_positions else w
                for n, w in enumerate(base_words)
            ]
        )
    docs += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    docs += [words(60, "passage") + words(8 + n % 20, n) for n in range(60)]
    docs += [words(length, seed) for seed in "abcdefgh" for length in (5, 6, 7, 8, 10)]
    rng.shuffle(docs)
    return list(enumerate(" ".join(tokens) for tokens in docs + docs[:10]))


@pytest.mark.parametrize("size", [20, 400, 20_000])
def test_jaccard_estimates_are_unbiased_across_set_sizes(size):
    def estimate_jaccard(seed):
        hashes = random_table(size, seed)
        pair = build_sketches([hashes[: size * 8 // 10], hashes[size * 2 // 10 :]])
        return pair.jaccard(0, np.array([1]))[0], np.mean(
            pair.registers[0] == pair.registers[1]
        )

    estimates, register_match_rates = np.array(
        [estimate_jaccard(seed) for seed in range(100)]
    ).T
    assert estimates.mean() == pytest.approx(0.6, abs=0.01) and estimates.std() < 0.04
    assert register_match_rates.mean() == pytest.approx(0.6, abs=0.015)


def test_collisions_between_disjoint_sets_match_expected_rate():
    disjoint_sketches = build_sketches(
        [random_table(3000, seed) for seed in range(200)]
    )
    collisions = [
        (left == right).sum()
        for left, right in combinations(disjoint_sketches.registers, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        expected_collisions(3000, np.array([3000]))[0], rel=0.1
    )


def test_tiles_cover_each_candidate_pair_once_and_have_bounded_size(spark):
    members = [(1, node, 1, node >= 30) for node in range(200)]
    members += [(2, 0, 9, False), (2, 1, 9, True)]
    schema = "group bigint, node bigint, weight bigint, in_core boolean"
    nodes_by_tile = defaultdict(list)
    for row in tiles.assign_tiles(
        spark.createDataFrame(members, schema), 10, 100
    ).collect():
        nodes_by_tile[row.tile].append((row.node, row.side))
    pairs = (
        pair
        for nodes in nodes_by_tile.values()
        for pair in combinations(sorted(nodes), 2)
    )
    pair_counts = Counter(
        (a, b) for (a, a_side), (b, b_side) in pairs if a_side + b_side in (0, 3)
    )
    assert pair_counts == Counter(
        [(0, 1), *(pair for pair in combinations(range(200), 2) if pair[0] < 30)]
    )
    assert max(map(len, nodes_by_tile.values())) < 40


def test_groups_match_brute_force(spark):
    rows = make_edge_case_corpus()
    result = find_near_duplicate_groups(make_texts_df(spark, rows))
    assert_same_rows(result.drop("text_hash"), brute_force_clusters(rows))


def test_groups_match_brute_force_with_split_oversized_and_salted_buckets(spark):
    rows = make_edge_case_corpus()
    with large_data_paths(spark):
        sizes = PartitionSizes(block_nodes=5, block_shingles=400, crowd=6)
        result = find_near_duplicate_groups(
            make_texts_df(spark, rows[::-1]), sizes=sizes
        )
    assert_same_rows(result.drop("text_hash"), brute_force_clusters(rows))


LONG_TEXT = generate_text(100_000, "long")
EDGE_CASES = [
    ((1, None), (0, 1, True)),
    ((2, ""), (0, 2, True)),
    ((3, " \n"), (0, 3, True)),
    ((4, "Two\tWORDS"), (1, 4, True)),
    ((4, "Two\tWORDS"), (1, 4, True)),
    ((None, "two words"), (1, 4, False)),
    ((None, "alone"), (1, None, True)),
    ((5, "É"), (1, 5, True)),
    ((6, "é"), (1, 6, True)),
    ((7, "a b c d e f g"), (3, 7, True)),
    ((8, "a b c d e f g h"), (4, 7, False)),
    ((9, "x " * 50), (1, 9, True)),
    ((10, LONG_TEXT), (99_996, 10, True)),
    ((11, f"{LONG_TEXT} end"), (99_997, 10, False)),
    ((12, f"{LONG_TEXT} {generate_text(40_000, 1)}"), (139_996, 12, True)),
]


def test_handles_edge_case_rows(spark):
    result = find_near_duplicate_groups(
        make_texts_df(spark, [row for row, _ in EDGE_CASES])
    ).drop("text_hash")
    assert_same_rows(
        result, [(doc_id, *expected) for (doc_id, _), expected in EDGE_CASES]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [row for row, _ in EDGE_CASES[:9]] + [(20, "same ID"), (20, "same id")]
    result = drop_near_duplicates(
        with_clashing_columns(make_texts_df(spark, rows), "kept")
    )
    assert_same_rows(
        result.select("doc_id"), [(n,) for n in (1, 2, 3, 4, None, 5, 6, 20)]
    )
    assert_clashing_columns_survive(result)
