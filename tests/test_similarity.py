import random
from itertools import combinations

import pytest

from ledgerwatch.operators import similarity
from tests.support import assert_same_rows, transactions, make_tx


@pytest.fixture
def check(spark, monkeypatch):
    """Provide a function that checks results against brute force and returns the candidate pair count."""
    candidate_counts = []
    original_count_shared = similarity._count_shared

    def count_shared_spy(candidates, members):
        candidate_counts.append(candidates.count())
        return original_count_shared(candidates, members)

    def compare_with_brute_force(counterparty_sets: list[set]) -> int:
        by_wallet = {
            f"w{i:04}": counterparties
            for i, counterparties in enumerate(counterparty_sets)
        }
        rows = [
            make_tx(counterparty, w, sender=w, recipient=str(counterparty))
            for w in by_wallet
            for counterparty in by_wallet[w]
        ]
        rows += [
            make_tx("odd", wallet, sender=None, recipient=wallet)
            for wallet in by_wallet
        ]
        expected = [
            (a, b, len(by_wallet[a] & by_wallet[b]), jaccard)
            for a, b in combinations(
                (w for w in by_wallet if len(by_wallet[w]) >= 5), 2
            )
            if (
                jaccard := len(by_wallet[a] & by_wallet[b])
                / len(by_wallet[a] | by_wallet[b])
            )
            >= 0.5
        ]
        assert expected
        assert_same_rows(
            similarity.find_similar_wallets(transactions(spark, rows)), expected
        )
        return candidate_counts[-1]

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    return compare_with_brute_force


def test_overlapping_sets_of_varying_size_match_brute_force(
    check, either_size, monkeypatch
):
    monkeypatch.setattr(similarity, "CHUNK_SIZE", 4)
    rng = random.Random(1)
    counterparty_pools = [rng.sample(range(60), size) for size in (5, 6, 9, 14, 25)]
    samples = [
        {n for n in rng.choice(counterparty_pools) if rng.random() < 0.8}
        for _ in range(80)
    ]
    check([sample | {"exchange", f"own{rng.randrange(200)}"} for sample in samples])


def test_exchanges_shared_by_all_wallets_generate_no_candidate_pairs(check):
    counterparty_sets = [{"x", "y", "z", f"own{i}", f"other{i}"} for i in range(300)]
    assert check([*counterparty_sets, counterparty_sets[0]]) == 1


def test_longer_signatures_prune_most_candidates_from_popular_counterparties(
    check, monkeypatch
):
    rng = random.Random(1)
    counterparty_sets = [
        set(rng.sample(range(60), rng.randrange(5, 9))) for _ in range(1500)
    ]
    monkeypatch.setattr(similarity, "CROWDING", len(counterparty_sets))
    baseline_candidate_count = check(counterparty_sets)
    monkeypatch.setattr(similarity, "CROWDING", 1)
    assert check(counterparty_sets) < baseline_candidate_count / 20


def test_identical_counterparty_sets_return_all_pairs(check):
    assert check([set(range(8))] * 70) == 70 * 69 // 2
