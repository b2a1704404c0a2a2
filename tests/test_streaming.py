import random
from dataclasses import replace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from farelens.plans.facts import BUILD_FACTS_SQL, FACT_COLUMNS
from farelens.sources.tables import read_default_settings, stream_tickets
from farelens.sources.versioned import VersionStore
from farelens.streaming.facts import LiveFacts
from farelens.streaming.flow_alerts import LiveFlowAlerts
from farelens.streaming.market_leaders import LiveMarketLeaders
from farelens.streaming.quarter_traffic import LiveQuarterTraffic
from farelens.streaming.ticket_ingest import TicketIngest
from tests.builders import HEADER, Ticket, to_arrow_table
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, landing):
    """Return a helper that writes a ticket file to the landing directory and runs a live table on all available data."""

    def write_and_process(live_table, rows):
        pq.write_table(rows, landing / f"{len(list(landing.iterdir()))}.parquet")
        live_table.start(stream_tickets(spark, str(landing))).awaitTermination()
        return live_table.read()

    return write_and_process


def patch_to_fail_after_table_commit(live_table):
    """Inject a failure after the table commit but before the stream commit, so the micro-batch is replayed."""

    def store_and_fail(*args, store=live_table.store):
        store(*args)
        raise InterruptedError

    return mock.patch.object(live_table, "store", store_and_fail)


def test_live_facts_match_batch_facts_after_restart(spark, odd, root, deliver):
    rows = pq.read_table(f"{odd}/tickets.parquet")
    rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    live_table = LiveFacts(spark, root, read_default_settings(spark, odd))
    assert live_table.read().isEmpty()
    with patch_to_fail_after_table_commit(live_table), pytest.raises(
        StreamingQueryException
    ):
        deliver(live_table, rows[:4000])
    assert_matches_sql(
        deliver(live_table, rows[4000:]).select(*FACT_COLUMNS), odd, BUILD_FACTS_SQL
    )


def test_alerts_are_retracted_by_return_traffic_or_late_first_line(
    spark, root, deliver
):
    def ingest_and_get_alerts(*rows):
        return sorted(
            (row.source_id, row.route)
            for row in deliver(live_table, to_arrow_table(rows)).collect()
        )

    live_table = LiveFlowAlerts(spark, root)
    one_way_tickets = [
        Ticket("A", "B", "AA", 46, source_id=source_id) for source_id in (1, 2, 3)
    ]
    assert ingest_and_get_alerts(*one_way_tickets) == [
        (1, "A-B"),
        (2, "A-B"),
        (3, "A-B"),
    ]
    longer_quarter_ticket = Ticket(
        None, "B", "--", source_id=2, ticket_quarter=3, line_no=1
    )
    assert ingest_and_get_alerts(Ticket("B", "A", None, 40), longer_quarter_ticket) == [
        (3, "A-B")
    ]


def test_leader_change_leaves_no_stale_rows(spark, root, deliver):
    live_table = LiveMarketLeaders(spark, root)
    deliver(
        live_table,
        to_arrow_table([Ticket("A", dest, "ZZ", 10, 3000) for dest in "BCD"]),
    )
    leaders_df = deliver(
        live_table,
        to_arrow_table([Ticket("A", "B", "AA", 10, 1000), Ticket("A", "C", "ZZ", -10)]),
    )
    assert_same_rows(
        leaders_df.collect(),
        [("A", "B", 20.0, 2, "AA", 0.5, 0.5), ("A", "D", 10.0, 1, "ZZ", 1.0, 1.0)],
    )


def test_compaction_preserves_rows_while_stream_is_running(spark, landing, root):
    live_table = LiveMarketLeaders(spark, root)
    live_table.sums, live_table.leaders = replace(
        live_table.sums, compact_every=2
    ), replace(live_table.leaders, compact_every=2)
    for index, dest in enumerate("BCDB"):
        pq.write_table(
            to_arrow_table([Ticket("A", dest, "ZZ", 10)]), landing / f"{index}.parquet"
        )
    query = live_table.start(
        stream_tickets(spark, str(landing), files_per_batch=1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(live_table.read().select("dest", "passenger_sum").collect()) == {
        "B": 20,
        "C": 10,
        "D": 10,
    }


@pytest.mark.parametrize("live_table", [LiveFlowAlerts, LiveMarketLeaders])
def test_single_ticket_reads_one_bucket_and_writes_one_row_per_table(
    spark, tmp_path, root, deliver, live_table
):
    instance = live_table(spark, root)
    deliver(
        instance,
        to_arrow_table(
            Ticket("A", f"D{index}", "AA", 90, source_id=index % 20)
            for index in range(60)
        ),
    )
    with mock.patch.object(
        VersionStore, "read", autospec=True, side_effect=VersionStore.read
    ) as read_spy:
        assert (
            deliver(instance, to_arrow_table([Ticket("A", "D1", "AA")])).count() == 60
        )
    *batch_buckets, all_buckets = (
        {path.rsplit("/", 1)[1] for path in call.args[1]}
        for call in read_spy.call_args_list
    )
    assert len(set().union(*batch_buckets)) == 1 < len(all_buckets)
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("store/*/version=1/**/part-*.parquet")
    ] == [1, 1]


def test_late_tickets_are_aggregated_by_ticket_quarter(spark, settings, root, deliver):
    live_table = LiveQuarterTraffic(spark, root, settings)
    deliver(
        live_table,
        to_arrow_table(
            [
                Ticket("A", "B", "AA", 1, 100),
                Ticket("A", "B", "ZZ", 2, None, ticket_quarter=2),
            ]
        ),
    )
    late_tickets = [
        Ticket("A", "C", "AA", 2, 50, source_id=2),
        Ticket("A", "C", "AA", ticket_quarter=5),
    ]
    assert_same_rows(
        deliver(live_table, to_arrow_table(late_tickets)).collect(),
        [
            (2023, 1, "A", "AA", 2, 30.0, 1500.0, 1920.0),
            (2023, 2, "A", "ZZ", 1, 20.0, 0.0, 140.0),
        ],
    )


def test_each_file_is_ingested_exactly_once_using_its_own_header(spark, landing, root):
    ingest = TicketIngest(spark, root)
    assert ingest.read().records().isEmpty()
    (landing / "first.csv").write_text(
        f"{HEADER}\n2023,1,A,B,NA,1,100,740\nsee remark\n"
    )
    with patch_to_fail_after_table_commit(ingest), pytest.raises(
        StreamingQueryException
    ):
        ingest.start(str(landing)).awaitTermination()

    (landing / "second.csv").write_text(
        ",".join(reversed(HEADER.split(","))) + "\n\n500,200,2,07,D,C,2,2023\n"
    )
    (landing / "third.csv").write_text("YEAR\n2023\n")
    ingest.start(str(landing)).awaitTermination()
    loaded = ingest.read()
    assert_same_rows(
        loaded.records().drop("file_id").collect(),
        [
            (2, 2023, 1, "A", "B", "NA", 1.0, 100.0, 740.0),
            (3, 2023, 2, "C", "D", "07", 2.0, 200.0, 500.0),
        ],
    )
    assert [row.line_text for row in loaded.quarantine().collect()] == ["see remark"]
    assert [
        row.file_path.rsplit("/")[-1] for row in loaded.rejected_files().collect()
    ] == ["third.csv"]


def test_rejects_batch_limit_that_could_split_a_file(spark, landing, root):
    file_id_by_dir = F.xxhash64(F.regexp_extract("file_path", ".*/", 0))
    with pytest.raises(ValueError, match="files_per_batch"):
        TicketIngest(spark, root, file_id_by_dir).start(str(landing), files_per_batch=1)
