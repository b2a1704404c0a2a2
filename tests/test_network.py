import json
from functools import partial
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from farelens.operators import fixed_point, neighbours, network
from farelens.operators.facts import build_facts, compute_route_sums
from farelens.operators.fixed_point import solve_fixed_point
from farelens.plans import network as jobs
from tests.builders import (
    Ticket,
    to_arrow_table,
    index_by_key,
    make_daily_ticket,
    table,
    tickets,
    copy_tables,
)
from tests.compare import assert_same_rows


def test_fixed_point_converges_on_slowly_mixing_graph(spark):
    cycle = [(node, (node + 1) % 3, 0.99) for node in range(3)]
    edges = [*cycle, (3, 4, 0.85), (4, 3, 0.85), (5, 0, 0.5), (5, 6, 0.4)]
    base_values = [1.0, 0.0, -2.0, 5.0, 1.0, 1.0, 1.0, 3.0]
    matrix = np.eye(len(base_values))
    for source, target, weight in edges:
        matrix[target, source] -= weight
    solution_df = solve_fixed_point(
        table(spark, "node int, base double", enumerate(base_values)),
        table(spark, "source int, target int, weight double", edges),
    )
    assert [value for _, value in sorted(solution_df.collect())] == pytest.approx(
        np.linalg.solve(matrix, base_values), abs=1e-6
    )


def test_cheapest_routing_can_have_more_than_minimum_hops(spark, settings):
    fares = {"HA": 93, "AB": 93, "BC": 93, "HC": 993, "CD": 93, "DH": 93, "XH": 93}
    tickets_df = tickets(
        spark,
        *(make_daily_ticket(*leg, "ZZ", 5, fare) for leg, fare in fares.items()),
        make_daily_ticket("D", "E", "ZZ", 0.5),
    )
    assert_same_rows(
        network.find_cheapest_routings(build_facts(tickets_df, settings))
        .drop("carrier")
        .collect(),
        [
            ("H", "H", 0.0, 0, None),
            ("H", "A", 100.0, 1, 100.0),
            ("H", "B", 200.0, 2, None),
            ("H", "C", 300.0, 1, 1000.0),
            ("H", "D", 400.0, 2, None),
        ],
    )


def test_balanced_traffic_is_not_adjusted(spark):
    tickets_df = tickets(
        spark,
        *(
            make_daily_ticket(*leg, "ZZ", pax)
            for leg, pax in {"AB": 7, "BC": 3, "CA": 3, "BA": 4}.items()
        ),
    )
    balanced = index_by_key(
        network.balance_airport_flows(compute_route_sums(tickets_df), fittings=2),
        "origin",
        "dest",
    )
    assert [row.adjustment for row in balanced.values()] == pytest.approx([1] * 4)


def test_suggests_metros_from_short_routes_and_common_neighbours(
    spark, small, tmp_path
):
    short_routes = [
        Ticket(f"C{i}", f"C{i + 1}", "AA", 2**i, miles=50) for i in range(6)
    ]
    # P and Q have distances within tolerance to all ten reference airports (their common neighbours).
    # R exceeds the tolerance for one of them, and S is connected to only nine.
    offsets_by_airport = {
        "P": [0] * 10,
        "Q": [50, -50] * 5,
        "R": [0] * 9 + [51],
        "S": [0] * 9,
    }
    reference_routes = [
        Ticket(f"W{i}", airport, "AA", 1, miles=500 + 133 * i + offset)
        for airport, offsets in offsets_by_airport.items()
        for i, offset in enumerate(offsets)
    ]
    tied_routes = [Ticket("X", "Y", "AA", miles=40), Ticket("Y", "X", "AA", miles=60)]
    data_dir = copy_tables(
        small,
        tmp_path,
        tickets=to_arrow_table(short_routes + reference_routes + tied_routes),
    )

    suggestions = index_by_key(
        jobs.suggest_metro_areas(spark, data_dir, str(tmp_path / "draft")), "airport"
    )

    assert [
        suggestions[airport].near_count for airport in ("C0", "C1", "P", "R", "S", "X")
    ] == [1, 2, 1, 0, 0, 0]
    (output_file,) = tmp_path.glob("draft/**/metro_areas.json")
    assert json.loads(output_file.read_text()) == {
        "Metro areas": {"C5": [f"C{n}" for n in range(7)], "P": ["P", "Q"]}
    }


def make_random_distances(num_airports, density, side_length):
    """Generate route distances for airports placed at random in a square.

    Pairs more than 60 miles apart are connected with probability ``density``; closer pairs are never connected.
    """
    rng = np.random.default_rng(7)
    coordinates = {
        f"A{i:03}": rng.uniform(0, side_length, 2) for i in range(num_airports)
    }
    distances = {
        (x, y): float(np.rint(np.linalg.norm(coordinates[x] - coordinates[y])))
        for x, y in combinations(coordinates, 2)
    }
    return [
        (*pair, miles)
        for pair, miles in distances.items()
        if miles > 60 and rng.random() < density
    ]


def assert_finds_nearby_pairs(spark, distances, min_common_neighbours):
    adjacency = {}
    for x, y, miles in distances:
        adjacency.setdefault(x, {})[y] = adjacency.setdefault(y, {})[x] = miles
    expected = []
    for x, y in combinations(sorted(adjacency), 2):
        diffs = [
            abs(adjacency[x][neighbour] - adjacency[y][neighbour])
            for neighbour in adjacency[x].keys() & adjacency[y].keys()
        ]
        if (
            y not in adjacency[x]
            and len(diffs) >= min_common_neighbours
            and max(diffs) <= 50
        ):
            expected.append((x, y))
    assert expected
    distances_df = table(
        spark, "airport_x string, airport_y string, miles double", distances
    )
    assert_same_rows(
        neighbours._infer_nearby_pairs(
            distances_df, 50, min_common_neighbours
        ).collect(),
        expected,
    )
    return expected


@pytest.mark.parametrize(("flown", "min_witnesses"), [(0.04, 1), (0.4, 10)])
def test_finds_nearby_pairs_without_common_hubs(spark, flown, min_witnesses):
    assert_finds_nearby_pairs(
        spark, make_random_distances(80, flown, 600), min_witnesses
    )


def test_dense_network_prunes_candidate_pairs_before_full_comparison(spark):
    distances = make_random_distances(200, 0.8, 1500)
    with mock.patch.object(
        neighbours, "_undisputed", wraps=neighbours._undisputed
    ) as comparison_spy:
        nearby_pairs = assert_finds_nearby_pairs(spark, distances, 10)
    assert comparison_spy.call_args.args[0].count() <= 2 * len(nearby_pairs)


@pytest.mark.parametrize(
    "operator",
    [network.airport_centrality, partial(network.balance_airport_flows, fittings=2)],
)
def test_result_is_unchanged_when_skewed_hub_is_split_across_tasks(
    spark, monkeypatch, operator
):
    spokes = [
        make_daily_ticket(*leg, "AA", pax)
        for pax, spoke in enumerate("BCDEF", 1)
        for leg in (f"A{spoke}", f"{spoke}A")
    ]
    sums_df = compute_route_sums(
        tickets(spark, *spokes, make_daily_ticket("B", "C", "AA", 7))
    )
    expected = operator(sums_df).collect()
    for module in (network, fixed_point):
        monkeypatch.setattr(module, "LINKS_PER_TASK", 2)
    assert_same_rows(operator(sums_df).collect(), expected)
