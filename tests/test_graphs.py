"""Test connected components, shortest paths and absorption probabilities against brute force."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np

from haulview.operators.components import connected_components
from haulview.operators.paths import shortest_paths
from haulview.plain_sql import load_statement
from haulview.reports.lanes import fastest_city_connections
from haulview.reports.networks import (
    MOVEMENT_LINKS,
    linked_request_groups,
    ownership_networks,
)
from haulview.reports.process import status_outcome_odds
from tests.support import (
    ago,
    assert_same_rows,
    collect_rows_by_key,
    collect_rows,
    run_duckdb_query,
    write_source_tables,
)


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component, using union by size."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if a in components and b in components and components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def compute_shortest_paths(edge_costs):
    """Return the minimum ``(cost, hops)`` for each reachable pair, using Floyd-Warshall."""
    best = {pair: (cost, 1) for pair, cost in edge_costs.items()}
    nodes = {node for pair in edge_costs for node in pair}
    for via, a, b in itertools.product(nodes, repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            candidate = tuple(map(sum, zip(best[a, via], best[via, b], strict=True)))
            best[a, b] = min(best.get((a, b), candidate), candidate)
    return best


def test_connected_components_handles_long_chains_hubs_and_many_iterations(spark):
    rng = random.Random(0)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(3000)]
    chain = nodes[:1500]
    star = nodes[1500:2400]
    rest = nodes[2400:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += [(rng.choice(rest), rng.choice(rest)) for _ in range(300)] + [
        (rest[0], None)
    ]

    edges_df = spark.createDataFrame(edges + edges[:50], "x long, y long")
    labels = collect_rows_by_key(
        connected_components(edges_df, edges_per_task=150), "node"
    )

    expected = {
        node: component
        for node, component in find_connected_components(nodes, edges).items()
        if len(component) > 1
    }
    assert labels.keys() == expected.keys()
    for node, component in expected.items():
        assert (
            labels[node]["component"]
            == labels[min(component)]["component"]
            in component
        )


def test_shortest_paths_minimize_cost_then_hops_at_any_length(spark):
    edge_costs = {(n, n + 1): 1 for n in range(20)} | {
        (0, 20): 21,
        (3, 7): 4,
        (20, 0): 5,
        (30, 31): 2,
    }
    rows = [(*pair, cost) for pair, cost in edge_costs.items()]
    paths_df = shortest_paths(
        spark.createDataFrame(rows, "origin long, destination long, cost long")
    )
    assert {
        (a, b): (cost, hops) for a, b, cost, hops in paths_df.collect()
    } == compute_shortest_paths(edge_costs)


def test_fastest_city_connections(spark, folder):
    rows = run_duckdb_query(
        folder, load_statement("haulview.reports", "lane_driving_times")
    )
    lanes = {
        (row["from_city_id"], row["to_city_id"]): row["direct_seconds"] for row in rows
    }
    expected = [
        (*pair, *path, lanes.get(pair))
        for pair, path in compute_shortest_paths(lanes).items()
    ]
    assert sorted(fastest_city_connections(spark, folder).collect()) == sorted(expected)


def test_ownership_networks(spark, folder):
    registry = run_duckdb_query(
        folder, "SELECT kind, id, owner_id, holder_id FROM registry"
    )
    edges = [
        (r["owner_id"], r["holder_id"])
        for r in registry
        if r["kind"] in ("vehicles", "trailers")
    ]
    networks = find_connected_components(
        (row["id"] for row in registry if row["kind"] == "people"), edges
    )
    expected = [
        (
            person_id,
            min(network),
            len(network),
            sum(not network.isdisjoint(edge) for edge in edges),
        )
        for person_id, network in networks.items()
    ]
    assert sorted(ownership_networks(spark, folder).collect()) == sorted(expected)


def test_linked_request_groups(spark, folder):
    requests = {
        row["id"]: row for row in run_duckdb_query(folder, "SELECT * FROM requests")
    }
    first_request_by_key = {}
    edges = [
        (request_id, first_request_by_key.setdefault((column, row[column]), request_id))
        for request_id, row in requests.items()
        for column in MOVEMENT_LINKS
        if row[column] is not None
    ]
    expected = [
        (
            request_id,
            min(group),
            len(group),
            sum(requests[n]["load_weight"] or 0 for n in group),
        )
        for request_id, group in find_connected_components(requests, edges).items()
    ]
    assert sorted(linked_request_groups(spark, folder).collect()) == sorted(expected)


def test_outcome_odds_match_markov_chain_absorption_probabilities(spark, folder):
    transitions = run_duckdb_query(
        folder,
        """
        SELECT transport_company_id, requeststatatusold_id AS a, event.requeststatus_id AS b
        FROM status_events AS event JOIN requests ON requests.id = request_id
        WHERE a <> b AND a NOT IN (13, 15)
        """,
    )
    counts_by_carrier = defaultdict(Counter)
    for transition in transitions:
        counts_by_carrier[transition["transport_company_id"]][
            transition["a"], transition["b"]
        ] += 1

    expected = []
    for carrier, counts in counts_by_carrier.items():
        states = sorted({13, 15, *itertools.chain(*counts)})
        count_matrix = np.array([[counts[a, b] for b in states] for a in states])
        outgoing_counts = count_matrix.sum(axis=1)
        transition_matrix = (count_matrix + np.diag(outgoing_counts == 0)) / np.maximum(
            outgoing_counts, 1
        )[:, None]
        absorption_probs = np.linalg.matrix_power(transition_matrix, 2**16)
        expected += [
            {
                "transport_company_id": carrier,
                "status_id": state,
                "move_count": int(outgoing_counts[index]),
                "p_delivered": float(absorption_probs[index, states.index(13)]),
                "p_cancelled": float(absorption_probs[index, states.index(15)]),
            }
            for index, state in enumerate(states)
            if outgoing_counts[index]
        ]
    assert_same_rows(collect_rows(status_outcome_odds(spark, folder)), expected)


def test_outcome_odds_are_zero_for_statuses_in_closed_cycle(spark, tmp_path):
    transitions = [(1, 13), (1, 2), (1, 2), (1, 9), (2, 3), (3, 2), (13, 1)]
    events = [
        {
            "id": n,
            "request_id": 1,
            "requeststatatusold_id": a,
            "requeststatus_id": b,
            "created_at": ago(),
        }
        for n, (a, b) in enumerate(transitions)
    ]
    folder = write_source_tables(
        tmp_path, requests=[{"id": 1, "created_at": ago()}], status_events=events
    )
    assert status_outcome_odds(spark, folder).orderBy("status_id").collect() == [
        (None, 1, 4, 0.25, 0.0),
        (None, 2, 1, 0.0, 0.0),
        (None, 3, 1, 0.0, 0.0),
    ]
