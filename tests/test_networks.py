"""Tests comparing the graph jobs with single-machine reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations

from tests import plain
from tests.support import assert_same_rows, group_rows, collect_rows
from tillstream.operators import graphs
from tillstream.operators.similarity import find_similar_sets
from tillstream.plans import networks


def is_alert(row: dict) -> bool:
    return plain.is_finite(row["amount"]) and row["amount"] > 1000


def build_adjacency(edges) -> dict[tuple, set]:
    graph = defaultdict(set)
    for a, b in edges:
        graph[a].add(b)
        graph[b].add(a)
    return graph


def compute_distances(graph: dict, source: tuple) -> dict[tuple, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph.get(node, set()) - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def build_user_card_graph(data) -> tuple[list[dict], dict]:
    rows = [
        row
        for row in data["processed_transactions"]
        if row["user_id"] and row["credit_card_num"]
    ]
    return rows, build_adjacency(
        (("user", row["user_id"]), ("card", row["credit_card_num"])) for row in rows
    )


def get_fraud_users(data, rows: list[dict]) -> set[str]:
    fraud_ids = {
        label["transaction_id"]
        for label in data["fraud_labels"]
        if label["confirmed_fraud"]
    }
    return {
        row["user_id"]
        for row in rows
        if row["user_id"] and row["transaction_id"] in fraud_ids
    }


def test_card_sharing_rings(data):
    rows, graph = build_user_card_graph(data)
    alert_counts = Counter(row["user_id"] for row in rows if is_alert(row))
    expected = []
    for user in {row["user_id"] for row in rows}:
        component = compute_distances(graph, ("user", user))
        users = [name for kind, name in component if kind == "user"]
        if len(users) > 1:
            ring_stats = {
                "ring_users": len(users),
                "ring_cards": len(component) - len(users),
                "ring_alerts": sum(alert_counts[u] for u in users),
            }
            expected.append(
                {"user_id": user, "ring_id": min(users, key=str.encode)} | ring_stats
            )
    assert_same_rows(data.run(networks.card_sharing_rings), expected)


def test_hops_from_fraud(data):
    graph = build_user_card_graph(data)[1]
    nearest = {}
    for source in get_fraud_users(data, data["processed_transactions"]):
        for (kind, user), distance in compute_distances(
            graph, ("user", source)
        ).items():
            if kind == "user":
                nearest[user] = min(
                    nearest.get(user, (distance // 2, source)), (distance // 2, source)
                )
    expected = [
        {"user_id": user, "hops": hops, "nearest_source": source}
        for user, (hops, source) in nearest.items()
    ]
    assert_same_rows(data.run(networks.hops_from_fraud), expected)


def test_risk_propagation(data):
    rows = [
        row
        for row in data["processed_transactions"]
        if row["user_id"] and row["merchant"]
    ]
    weights = Counter(
        (("user", row["user_id"]), ("merchant", row["merchant"])) for row in rows
    )
    weights += Counter({(b, a): weight for (a, b), weight in weights.items()})
    weighted_degree = {
        node: sum(weights[edge] for edge in edges)
        for node, edges in group_rows(weights, lambda e: e[0]).items()
    }
    sources = get_fraud_users(data, rows)
    risk = initial_risk = {
        node: (node[0] == "user" and node[1] in sources) / len(sources)
        for node in weighted_degree
    }
    for _ in range(20):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += risk[src] * weight / weighted_degree[src]
        risk = {
            node: 0.15 * initial_risk[node] + 0.85 * contributions[node]
            for node in weighted_degree
        }
    expected = [
        {"kind": kind, "node": node, "risk": value}
        for (kind, node), value in risk.items()
    ]
    assert_same_rows(data.run(networks.risk_propagation), expected)


def compute_core_numbers(graph: dict[tuple, set]) -> dict[tuple, int]:
    remaining, core, cores = set(graph), 0, {}
    while remaining:
        peeled = {node for node in remaining if len(graph[node] & remaining) <= core}
        cores |= dict.fromkeys(peeled, core)
        remaining, core = remaining - peeled, core + (not peeled)
    return cores


def test_alert_network_cores(data):
    rows = [
        row
        for row in data["processed_transactions"]
        if row["credit_card_num"] and row["merchant"] and is_alert(row)
    ]
    graph = build_adjacency(
        (("card", row["credit_card_num"]), ("merchant", row["merchant"]))
        for row in rows
    )
    expected = [
        {"kind": kind, "node": node, "degree": len(graph[kind, node]), "core": core}
        for (kind, node), core in compute_core_numbers(graph).items()
    ]
    assert_same_rows(data.run(networks.alert_network_cores), expected)


def test_core_numbers_converge_quickly_on_long_chains_and_cycles(
    spark, tiny_groups, monkeypatch
):
    def make_chain_edges(
        prefix: str, length: int, width: int, cyclic: bool
    ) -> list[tuple[str, str]]:
        endpoints = (
            (n, (n + k) % length if cyclic else n + k)
            for n in range(length)
            for k in range(width)
        )
        return [
            (f"{prefix}{card}", f"{prefix}{merchant}") for card, merchant in endpoints
        ]

    edges = (
        make_chain_edges("path", 200, 2, False)
        + make_chain_edges("strip", 200, 3, False)
        + make_chain_edges("ring", 50, 2, True)
    )
    edges += (
        make_chain_edges("tube", 50, 3, True)
        + [("ring0", "path200")]
        + [(f"tube{n}", "hub") for n in range(40)]
    )
    send_calls = []
    original_send = graphs.BipartiteGraph.send
    monkeypatch.setattr(
        graphs.BipartiteGraph,
        "send",
        lambda *args: send_calls.append(1) or original_send(*args),
    )
    with graphs.two_sided_graph(
        spark.createDataFrame(edges, "card string, shop string"), "card", "shop"
    ) as graph:
        cores_df = graph.nodes.join(
            graphs.core_numbers(graph, "card", patience=2), "id"
        )
    expected = compute_core_numbers(
        build_adjacency((("card", card), ("shop", shop)) for card, shop in edges)
    )
    assert {(row.kind, row.node): row.core for row in cores_df.collect()} == expected
    assert len(send_calls) < 30


def find_similar_pairs(sets: dict[str, set]) -> dict[tuple, tuple]:
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b): (overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if 2 * overlap >= union_size
    }


def assert_high_recall(rows: list[dict], expected: dict) -> None:
    actual = {
        (a, b): (overlap, similarity)
        for a, b, overlap, similarity in (row.values() for row in rows)
    }
    assert expected and len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected)


def test_similar_merchants(data):
    rows_by_merchant = group_rows(
        (r for r in data["processed_transactions"] if r["merchant"] and r["user_id"]),
        lambda r: r["merchant"],
    )
    customers = {
        merchant: {row["user_id"] for row in rows}
        for merchant, rows in rows_by_merchant.items()
    }
    expected = find_similar_pairs(
        {merchant: users for merchant, users in customers.items() if len(users) >= 10}
    )
    assert_high_recall(data.run(networks.similar_merchants), expected)


def test_recall_stays_high_with_members_common_to_all_sets(spark):
    common_members = {f"common{n}" for n in range(4)}
    sets = {
        f"set{n}": common_members
        | {f"own{n // 2}-{k}" for k in range(4)}
        | {f"sole{n}-{k}" for k in range(4)}
        for n in range(300)
    }
    members_df = spark.createDataFrame(
        [(name, member) for name, members in sets.items() for member in members],
        "name string, member string",
    )
    assert_high_recall(
        collect_rows(find_similar_sets(members_df, 0.5)), find_similar_pairs(sets)
    )
