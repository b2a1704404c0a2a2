from datetime import datetime
from unittest import mock

import pytest

from farelens.operators.incremental import CurrentQuarters, RouteTotals
from farelens.sources.tables import SCHEMAS
from farelens.sources.versioned import UpsertTable, VersionStore
from tests.builders import Ticket, table, tickets
from tests.compare import assert_same_rows


def patch_commit_to_fail():
    return mock.patch(
        "farelens.sources.filesystem.publish_file", side_effect=InterruptedError
    )


def test_merge_is_idempotent_across_replays_and_failed_commits(spark, tmp_path):
    first_ticket = Ticket("A", "B", "AA", 9, 900)
    second_batch = [
        first_ticket,
        Ticket("A", "B", "AA", 18, None, source_id=2),
        Ticket("A", "C", "AA", 54, 270, source_id=2),
        Ticket("A", "B", "99", source_id=3),
    ]
    store = RouteTotals(spark, str(tmp_path))
    assert store.read().isEmpty()
    assert store.merge(tickets(spark, first_ticket))
    with patch_commit_to_fail(), pytest.raises(InterruptedError):
        store.merge(tickets(spark, *second_batch))
    assert_same_rows(
        store.read().collect(),
        [("A", "B", "AA", 740.0, 1, 1, 9.0, 900.0, 90, 1.0, 100.0)],
    )

    restarted_store = RouteTotals(spark, str(tmp_path))
    assert restarted_store.merge(tickets(spark, *second_batch))
    assert not restarted_store.merge(tickets(spark, *second_batch))
    assert_same_rows(
        restarted_store.read().collect(),
        [
            ("A", "B", "AA", 740.0, 2, 2, 27.0, 900.0, 270, 1.0, 900 / 27),
            ("A", "C", "AA", 740.0, 1, 1, 54.0, 270.0, 270, 2.0, 10.0),
        ],
    )


def test_period_is_overwritten_only_by_newer_delivery(spark, tmp_path):
    received_at = {
        1: datetime(2023, 6, 1),
        2: datetime(2023, 9, 1),
        3: datetime(2023, 7, 1),
        4: datetime(2023, 7, 1),
    }
    sources_df = table(
        spark,
        SCHEMAS["ticket_sources"],
        [(source_id, "file.csv", ts) for source_id, ts in received_at.items()],
    )
    store = CurrentQuarters(spark, str(tmp_path))

    def apply_delivery(*rows):
        return store.apply(tickets(spark, *rows), sources_df)

    def read_stored_rows():
        return sorted(
            (row.period_quarter, row.source_id, row.dest)
            for row in store.read().collect()
        )

    original = Ticket("A", "OLD", "AA")
    assert apply_delivery(
        original,
        Ticket("A", "OTHER", "AA", source_id=2, ticket_year=None, ticket_quarter=2),
    )
    corrected = Ticket("A", "NEW", "AA", source_id=3)
    with patch_commit_to_fail(), pytest.raises(InterruptedError):
        apply_delivery(corrected)
    assert read_stored_rows() == [(1, 1, "OLD"), (2, 2, "OTHER")]

    assert apply_delivery(corrected)
    assert not apply_delivery(
        original, corrected, Ticket("A", "UNLISTED", "AA", source_id=9)
    )
    assert read_stored_rows() == [(1, 3, "NEW"), (2, 2, "OTHER")]

    assert apply_delivery(Ticket("A", "B", "99", source_id=4))
    assert read_stored_rows() == [(2, 2, "OTHER")]


def test_upsert_table_keeps_latest_rows_across_compactions(spark, tmp_path):
    schema = "key string, amount int"
    store = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {"a": 3}, {None: 4}]
    ):
        assert store.upsert(table(spark, schema, changes.items()), batch_id)
        expected |= changes
        assert dict(store.read().collect()) == expected
    assert not store.upsert(table(spark, schema, [("a", 9)]), 3)
    assert {path.split("/")[-4] for path in store.read().inputFiles()} == {
        "version=2",
        "version=3",
    }


def test_concurrent_commit_of_same_version_fails(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.commit() as staging_path:
        spark.range(1).write.parquet(f"{staging_path}/numbers")
        store.save(numbers=spark.range(2))
    assert store.read_latest(numbers="id bigint")["numbers"].count() == 2
