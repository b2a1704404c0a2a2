import math
import random
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.operators import uncertainty
from farelens.operators.lookup import LookupTable, join_lookup
from farelens.operators.quantiles import compute_exact_quantiles
from tests.builders import Ticket, table, tickets
from tests.compare import assert_same_rows, connect_duckdb, get_physical_plan


@pytest.mark.parametrize("max_slice_rows", [1000, 5])
def test_exact_quantiles_match_full_sort(spark, max_slice_rows):
    rng = random.Random(5)
    groups = {
        "wide": [
            (
                rng.choice((-1, 1)) * 10 ** rng.uniform(-30, 30),
                rng.randint(1, 900) / 100,
            )
            for _ in range(500)
        ],
        "narrow": [(100 + rng.random() / 1000, 1.0) for _ in range(500)],
        "clustered": [(100 + rng.random() / 1e6, 0.3) for _ in range(300)]
        + [(101.0, 0.7)] * 100,
        "on_the_limits": [(float(value), 0.1) for value in range(-2, 8)],
        "single": [(0.0, 3.0)],
    }
    levels = {"low": 0.1, "third": 0.3, "median": 0.5, "top": 1.0}
    expected = []
    for name, points in groups.items():
        values = sorted(value for value, _ in points)
        cum_weights = list(
            accumulate(Fraction(str(weight)) for _, weight in sorted(points))
        )
        thresholds = [
            Fraction(str(level)) * cum_weights[-1] for level in levels.values()
        ]
        expected.append(
            (
                name,
                *(
                    next(
                        v
                        for v, cum_weight in zip(values, cum_weights)
                        if cum_weight >= threshold
                    )
                    for threshold in thresholds
                ),
            )
        )
    df = table(
        spark,
        "name string, x double, w double",
        [(n, *p) for n, points in groups.items() for p in points],
    )
    actual_df = compute_exact_quantiles(
        df, ["name"], "x", levels, "w", max_slice_rows=max_slice_rows
    ).select("name", *levels)
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_skewed_key_when_too_large_to_broadcast(spark, how):
    records_df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "string(id) AS label")
    salted_df = LookupTable.of(lookup_df, broadcast_bytes=100).attach(
        records_df, ["key"], how, rows_per_task=200
    )
    assert "salt" in get_physical_plan(salted_df)
    assert_same_rows(
        salted_df.collect(), records_df.join(lookup_df, "key", how).collect()
    )
    assert "salt" not in get_physical_plan(join_lookup(records_df, lookup_df, ["key"]))


def test_bootstrap_resamples_duplicates_independently_regardless_of_row_order(spark):
    duplicate_counts = {"FEW": 25, "MANY": 2000}
    tickets_df = tickets(
        spark,
        *(
            Ticket(origin, "B", "AA", 1, fare, 100, line_no=fare)
            for origin, n in duplicate_counts.items()
            for fare in (100, 300) * n
        ),
    )
    intervals = uncertainty.bootstrap_yield_intervals(tickets_df).collect()
    assert_same_rows(
        uncertainty.bootstrap_yield_intervals(
            tickets_df.repartition(5, F.rand(1))
        ).collect(),
        intervals,
    )
    for row in intervals:
        assert row.yield_high - row.yield_low == pytest.approx(
            3.92 / math.sqrt(2 * duplicate_counts[row.origin]), rel=0.25
        )
