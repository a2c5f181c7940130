"""Tests for the network analyses against simple reference implementations."""

import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from stocklane.operators.components import connected_components
from stocklane.operators.network import propagation
from stocklane.operators.network.product_networks import (
    compute_delay_exposure,
    find_store_pools,
    supply_depth,
)
from stocklane.plans.network.queries import (
    network_delay_exposure,
    network_fastest_routes,
)
from stocklane.plans.statements import load_statement
from stocklane.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.tables import create_df, shipment, write_tables


def make_lane_shipment(origin, destination, **overrides):
    return shipment(from_store_id=origin, to_store_id=destination, **overrides)


def compute_reference_exposures(tables, carry_over=0.5) -> list[tuple]:
    """Compute the expected delay exposure by solving each product's linear system directly."""
    events = run_sql(
        tables,
        """SELECT product_id, to_store_id, from_store_id, is_late FROM {{dated_shipments}}
           WHERE year = 2025 AND product_id || to_store_id || is_late IS NOT NULL""",
    )
    networks = defaultdict(lambda: defaultdict(list))
    for product, store, origin, is_late in events:
        networks[product][store].append((origin, is_late))

    expected = []
    for product, inbound in networks.items():
        stores, coefficients = list(inbound), np.eye(len(inbound))
        late_shares = [
            np.mean([is_late for _, is_late in inbound[store]]) for store in stores
        ]
        for row, store in enumerate(stores):
            for origin, is_late in inbound[store]:
                if not is_late and origin in inbound:
                    coefficients[row, stores.index(origin)] -= carry_over / len(
                        inbound[store]
                    )
        solution = zip(stores, late_shares, np.linalg.solve(coefficients, late_shares))
        expected += [
            (product, store, len(inbound[store]), share, exposure)
            for store, share, exposure in solution
        ]
    return expected


@pytest.fixture(scope="module")
def two_networks(tmp_path_factory):
    p1_events = [
        make_lane_shipment(None, "D1", is_late=1),
        make_lane_shipment("D1", "S3"),
        make_lane_shipment("S3", "S2"),
        make_lane_shipment("S2", "S1"),
        make_lane_shipment("S1", "S3"),
    ]
    p1_events += [
        make_lane_shipment("S1", "S1"),
        make_lane_shipment("S1", "S1", is_late=1),
        make_lane_shipment("S5", "S4"),
        make_lane_shipment("S1", "unlisted"),
    ]
    p2_events = [
        make_lane_shipment("S4", "S3", product_id="P2", is_late=1),
        make_lane_shipment(None, "S4", product_id="P2"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("networks"), fact_logistics_events=p1_events + p2_events
    )


def test_supply_depth_handles_cycles_and_unreachable_nodes(spark, two_networks):
    depths_df = supply_depth(
        Warehouse(spark, two_networks).table("fact_logistics_events")
    )
    assert {("P1", "unlisted", 5), ("P1", "S4", None), ("P2", "S3", 2)} <= set(
        depths_df.collect()
    )
    assert_matches_sql(depths_df, two_networks, load_statement("product_supply_depth"))


def test_store_pools_are_undirected_components_per_product(spark, two_networks):
    warehouse = Warehouse(spark, two_networks)
    pools_df = find_store_pools(
        warehouse.table("fact_logistics_events"), warehouse.table("dim_store")
    )
    assert {("P1", "S3", "S1", 3), ("P1", "S5", "S4", 2), ("P2", "S4", "S3", 2)} <= set(
        pools_df.collect()
    )
    assert_matches_sql(pools_df, two_networks, load_statement("transfer_pools"))


def test_delay_exposure_handles_cycles(spark, two_networks):
    warehouse = Warehouse(spark, two_networks)
    exposure_df = compute_delay_exposure(
        warehouse.table("fact_logistics_events"), warehouse.dates, 2025, 0.2
    )
    assert_rows(exposure_df, compute_reference_exposures(two_networks, 0.2))


@pytest.mark.parametrize("dataset", ["sample", "rough", "empty"])
def test_delay_exposure_matches_linear_system_solution(spark, datasets, dataset):
    assert_rows(
        network_delay_exposure(spark, datasets[dataset]),
        compute_reference_exposures(datasets[dataset]),
    )


def test_slowly_converging_cycle_does_not_rescan_converged_networks(spark):
    acyclic_edges = [
        (str(product), *lane)
        for product in range(100)
        for lane in ((None, "a", 1.0), ("a", "b", 0.5))
    ]
    cyclic_edges = [
        ("slow", None, "a", 1.0),
        ("slow", "a", "b", 0.1),
        ("slow", "b", "a", 0.1),
    ]
    edges_df = create_df(
        spark,
        "product_id string, from_store_id string, to_store_id string, weight double",
        acyclic_edges + cyclic_edges,
    )
    with patch.object(
        propagation, "_passed_on", wraps=propagation._passed_on
    ) as step_spy:
        sums_df = propagation.propagate_weighted_sums(edges_df)
    expected = [(product, store, weight) for product, _, store, weight in acyclic_edges]
    assert_rows(
        sums_df, [*expected, ("slow", "a", 1 / 0.99), ("slow", "b", 0.1 / 0.99)]
    )
    _, last_edges_df = step_spy.call_args.args
    assert spark.read.parquet(*last_edges_df.inputFiles()).count() == 2


def test_supply_depth_has_no_limit(spark):
    chain = [
        ("P", str(node - 1) if node > 1 else None, str(node)) for node in range(1, 3001)
    ]
    shipments_df = create_df(
        spark, "product_id string, from_store_id string, to_store_id string", chain
    )
    assert_rows(
        supply_depth(shipments_df), [("P", str(node), node) for node in range(1, 3001)]
    )


def test_supply_depth_matches_bfs_regardless_of_partitioning(spark):
    rng, stores = random.Random(5), "abcdefghijklmn"
    edges = [
        (str(rng.randrange(40)), rng.choice([None, *stores]), rng.choice(stores))
        for _ in range(900)
    ]
    depths = {
        (product, store): None
        for product, *endpoints in edges
        for store in endpoints
        if store
    }
    frontier = {(product, None) for product, *_ in edges}
    for depth in range(1, 16):
        frontier = {
            (p, store)
            for p, origin, store in edges
            if (p, origin) in frontier and not depths[p, store]
        }
        depths |= dict.fromkeys(frontier, depth)
    shipments_df = create_df(
        spark, "product_id string, from_store_id string, to_store_id string", edges
    ).repartition(5)
    assert_rows(
        supply_depth(shipments_df), [(*node, depth) for node, depth in depths.items()]
    )


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (9000, 9000),
    ]
    expected = [(node, 0) for node in range(1, 1000)] + [
        (node, 2000) for node in (*range(2001, 2500), 5000)
    ]
    assert_rows(connected_components(create_df(spark, "a int, b int", edges)), expected)


def test_multi_hop_route_can_be_faster_than_direct_lane(spark, make_tables):
    stores = [{"store_id": node, "is_dc": int(node == 0)} for node in range(12)]
    events = [
        make_lane_shipment(node, node + 1, transit_days_actual=1) for node in range(10)
    ]
    events += [
        make_lane_shipment(0, 10, transit_days_actual=days) for days in (20, 30, 0)
    ] + [make_lane_shipment(10, 0), make_lane_shipment(11, 0)]
    routes_df = network_fastest_routes(
        spark, make_tables(dim_store=stores, fact_logistics_events=events)
    )
    intermediate_routes = [
        ("0", str(node), node, node, 1 if node == 1 else None) for node in range(1, 10)
    ]
    assert_rows(routes_df, [*intermediate_routes, ("0", "10", 10, 1, 25)])
