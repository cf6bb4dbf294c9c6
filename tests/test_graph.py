import random
from collections import Counter, defaultdict
from itertools import combinations

from ledgerwatch.graph import tracing
from ledgerwatch.graph.clusters import cluster_addresses, connected_components
from ledgerwatch.graph.communities import address_communities
from ledgerwatch.graph.rank import compute_pagerank
from ledgerwatch.plans.catalog import get_all_queries
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    data_dir,
    run_sql,
    settings,
    transactions,
    make_tx,
)

EDGE_CASE_EDGES = [
    ("self", "self"),
    ("lonely", None),
    (None, None),
    ("", "é"),
    ("é", ""),
    ("", "é"),
]


def transfers(spark, edges):
    rows = [make_tx(i, sender=src, recipient=dst) for i, (src, dst) in enumerate(edges)]
    # Duplicate the first transfer under a second observed wallet.
    return transactions(
        spark, [*rows, make_tx(0, "other", sender=edges[0][0], recipient=edges[0][1])]
    )


def generate_random_edges(num_edges, num_nodes):
    rng = random.Random(1)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def reference_page_rank(edges, iterations):
    weights = Counter(
        (src, dst) for src, dst in edges if None not in (src, dst) and src != dst
    )
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes - set(out_weights)) / len(nodes)
        )
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores.items()


def test_clusters_match_reference_union_find(spark, either_size):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(40)]
    star = [(f"s{i}", "hub") for i in range(50)]
    edges = generate_random_edges(60, 100) + chain + star + EDGE_CASE_EDGES
    cluster_by_address = {}
    for src, dst in (edge for edge in edges if None not in edge):
        merged = cluster_by_address.get(src, {src}) | cluster_by_address.get(dst, {dst})
        cluster_by_address |= dict.fromkeys(merged, merged)
    expected = [
        (address, min(cluster), len(cluster))
        for address, cluster in cluster_by_address.items()
    ]
    assert_same_rows(cluster_addresses(transfers(spark, edges)), expected)


def test_connected_components_span_partitions_and_batches(spark):
    nodes = random.Random(1).sample(range(-5000, 5000), 600)
    chains = [nodes[:400], nodes[400:598], nodes[598:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    random.Random(2).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        membership_df, node_count = connected_components(edges_df, portion_edges=25)
    components = defaultdict(list)
    for node, root in membership_df.collect():
        components[root].append(node)
    assert node_count == 600 and all(
        root in members for root, members in components.items()
    )
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, chains))


def test_pagerank_matches_reference(spark):
    edges = generate_random_edges(80, 40) + EDGE_CASE_EDGES
    assert_same_rows(
        compute_pagerank(transfers(spark, edges)), reference_page_rank(edges, 20)
    )


def test_pagerank_matches_reference_with_salted_hub(spark, as_if_huge):
    edges = generate_random_edges(40, 40) + [("hub", f"n{i}") for i in range(30)]
    assert_same_rows(
        compute_pagerank(transfers(spark, edges), iterations=3),
        reference_page_rank(edges, 3),
    )


def test_tracing_follows_transfers_in_chronological_order(spark):
    rows = [
        make_tx(1, time=ago(days=7), sender="seed", recipient="a"),
        make_tx(2, time=ago(days=3), sender="a", recipient="b"),
        make_tx(3, time=ago(days=3), sender="b", recipient="c"),
        make_tx(4, time=ago(days=1), sender="seed", recipient="c"),
        make_tx(5, time=ago(days=2), sender="c", recipient="d"),
        make_tx(6, time=ago(days=4), sender="b", recipient="too early"),
        make_tx(7, sender="d", recipient="seed"),
        make_tx(8, sender="seed", recipient="nothing moved", amount="0"),
        make_tx(9, time=ago(seconds=-1), sender="seed", recipient="too late"),
    ]
    seeds_df = spark.createDataFrame([("seed",), ("idle",)], "wallet string")
    days_ago = {"seed": 7, "idle": 7, "a": 7, "b": 3, "c": 3, "d": 2}
    expected = [
        (address, ago(days=days), address in ("seed", "idle"))
        for address, days in days_ago.items()
    ]
    assert_same_rows(
        tracing.trace_funds(transactions(spark, rows), seeds_df, NOW), expected
    )


def test_tracing_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls, original_advance = [], tracing._advance
    monkeypatch.setattr(tracing, "STEPS_WITHOUT_SHORTCUTS", 1)
    monkeypatch.setattr(
        tracing, "_advance", lambda *args: calls.append(1) or original_advance(*args)
    )
    # Hop 250 predates the previous hop, so the chain breaks there.
    timestamps = [
        ago(days=6) if hop == 250 else ago(days=5, minutes=-(hop // 3))
        for hop in range(300)
    ]
    rows = [
        make_tx(i, time=ts, sender=f"c{i}", recipient=f"c{i + 1}")
        for i, ts in enumerate(timestamps)
    ]
    reached_df = tracing.trace_funds(
        transactions(spark, rows), spark.sql("SELECT 'c0' wallet"), NOW
    )
    expected = [(f"c{hop + 1}", ts, False) for hop, ts in enumerate(timestamps[:250])]
    assert_same_rows(reached_df, [("c0", ago(days=7), True), *expected])
    assert len(calls) <= 16


def test_detects_communities_despite_shared_exchange_hub(spark, either_size):
    cliques = [{f"{prefix}{i}" for i in range(8)} for prefix in "abcde"]
    edges = [pair for clique in cliques for pair in combinations(sorted(clique), 2)]
    edges += [
        (member, "exchange") for clique in cliques for member in clique
    ] + EDGE_CASE_EDGES
    communities = defaultdict(set)
    rows = address_communities(transfers(spark, edges)).collect()
    for row in rows:
        communities[row.community_id].add(row.address)
    assert all(row.community_id == min(communities[row.community_id]) for row in rows)
    assert all(row.community_size == len(communities[row.community_id]) for row in rows)
    assert sorted(
        (members - {"exchange"} for members in communities.values()), key=sorted
    ) == [
        {"", "é"},
        *cliques,
    ]


def test_communities_have_high_modularity_and_do_not_depend_on_partitioning(spark):
    def detect_communities(num_partitions):
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": num_partitions,
        }
        with settings(spark, conf):
            rows = get_all_queries()["address_communities"](
                spark, data_dir("sf0.01")
            ).collect()
        return {row.address: row.community_id for row in rows}

    community_by_address = detect_communities("3")
    assert community_by_address == detect_communities("8")
    edges_sql = """SELECT from_address, to_address, 1 + ln(count(DISTINCT tx_id))
        FROM wallet_transactions WHERE from_address <> to_address GROUP BY ALL"""
    internal_weight, strengths = 0, Counter()
    for sender, recipient, weight in run_sql(edges_sql, data_dir("sf0.01")):
        internal_weight += (
            2
            * weight
            * (community_by_address[sender] == community_by_address[recipient])
        )
        strengths[community_by_address[sender]] += weight
        strengths[community_by_address[recipient]] += weight
    null_model_weight = (
        sum(strength**2 for strength in strengths.values()) / strengths.total()
    )
    assert (internal_weight - null_model_weight) / strengths.total() > 0.55
