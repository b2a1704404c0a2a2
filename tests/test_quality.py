import re

import pytest
from pyspark.sql import functions as F

from farelens import partitioning
from farelens.operators import quality
from farelens.sources.tables import SCHEMAS
from tests.builders import Ticket, table, tickets
from tests.compare import assert_same_rows, get_max_partition_rows, get_physical_plan


def test_diff_of_large_reissued_delivery_has_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 50)
    old_rows = [Ticket("A", "B", "AA", market_fare=fare) for fare in [*range(500), 0]]
    new_rows = [
        Ticket("A", "B", "AA", market_fare=fare, source_id=2)
        for fare in [-0.0, *range(500, 999)]
    ]
    unchanged_rows = [
        Ticket(None, "B", None, None, source_id=source_id) for source_id in (1, 2)
    ]

    diff_df = quality.diff_reissued_deliveries(
        tickets(spark, *old_rows, *new_rows, *unchanged_rows),
        table(spark, SCHEMAS["ticket_sources"], [(1, "first.csv", None)]),
    )

    assert_same_rows(
        diff_df.select("market_fare", "old_count", "new_count").collect(),
        [
            (0.0, 2, 1),
            *(
                (float(fare), int(fare < 500), int(fare >= 500))
                for fare in range(1, 999)
            ),
        ],
    )
    assert get_max_partition_rows(diff_df) <= 100


def get_repartition_counts(df):
    """Return the partition count of each explicitly sized repartition in the physical plan."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    ("size", "partitions"), [(1000, 100), (2000, 200), (5000, 200), (7000, 700)]
)
def test_duplicate_count_scales_shuffle_partitions_with_input_size(
    spark, monkeypatch, size, partitions
):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 10)
    monkeypatch.setattr(partitioning, "KEY_COUNTERS", 16)

    result_df = quality.count_duplicate_records(
        tickets(spark, *(Ticket("A", "B", "AA", market_fare=n) for n in range(size)))
    )

    assert (
        get_repartition_counts(result_df)
        == [max(partitions, spark.sparkContext.defaultParallelism)] * 2
    )
    assert not re.search(
        r"REPARTITION_BY_NUM.*\n.*Aggregate|Union", get_physical_plan(result_df)
    )


def test_duplicate_count_avoids_skew_on_hot_record_and_line_keys(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 50)
    original_spread = partitioning.spread
    shuffled_dfs = []

    def spread_spy(*args):
        shuffled_dfs.append(original_spread(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(partitioning, "spread", spread_spy)
    unique_rows = [Ticket("A", "B", "AA", 1, fare) for fare in range(500)]
    hot_record_rows = [Ticket("A", None, "AA", 2, fare) for fare in (0.0, -0.0)] * 200
    hot_line_rows = [Ticket("B", "A", "AA", 3, line_no=7)] * 300

    result_df = quality.count_duplicate_records(
        tickets(spark, *unique_rows, *hot_record_rows, *hot_line_rows)
    )

    assert result_df.collect() == [(1, 1200, 901, 502, 2200, 1303, 505, 400)]
    assert [get_max_partition_rows(df) <= 100 for df in shuffled_dfs] == [True, True]


@pytest.mark.parametrize("rows_per_partition", [1, 2, 1000])
def test_duplicate_count_handles_null_keys_and_conflicting_lines(
    spark, monkeypatch, rows_per_partition
):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", rows_per_partition)
    null_ticket = Ticket(
        None,
        None,
        None,
        None,
        None,
        None,
        source_id=2,
        ticket_year=None,
        ticket_quarter=None,
    )
    tickets_df = tickets(
        spark,
        *(Ticket("A", "B", "AA", passengers, line_no=1) for passengers in (1, 1, 4)),
        *(Ticket("A", "B", "aa", 2, fare, line_no=-1) for fare in (0.0, -0.0)),
        *[null_ticket] * 3,
        Ticket("A", "B", "AA", source_id=None),
    ).withColumn("line_no", F.expr("nullif(line_no, -1)"))

    assert sorted(quality.count_duplicate_records(tickets_df).collect()) == [
        (1, 5, 2, 3, 10, 6, 7, 2),
        (2, 3, 3, 1, 0, 0, 0, 3),
    ]
    assert quality.count_duplicate_records(tickets(spark)).isEmpty()
