"""Test telemetry ingestion with synthetic spans, some deliberately malformed."""

from datetime import timedelta
from unittest import mock

from hearthbook.sources import catalog
from hearthbook.sources.store import StoredTable
from hearthbook.streaming.monitoring import telemetry_ingest_stream
from hearthbook.streaming.runner import TriggerConfig
from tests.builders import EARLIER_TS, request
from tests.support import append_input_file, sorted_rows, write_tables


def test_volume_accumulates_across_batches_with_empty_duplicate_and_malformed_input(
    spark, store, tmp_path
):
    data_dir = write_tables(tmp_path / "data")
    assert telemetry_ingest_stream(spark, data_dir, store_dir=store.folder).isEmpty()

    late_span = request(at=EARLIER_TS, delay=timedelta(minutes=11))
    spans = [
        late_span,
        late_span,
        request(at=EARLIER_TS, delay=timedelta(minutes=10)),
        {**late_span, "record_attributes": '{"cut'},
    ]
    spans += [
        {**late_span, column: None}
        for column in ("event_ts", "received_at", "span_record", "record_attributes")
    ]
    for num_batches in (1, 2):
        append_input_file(data_dir, "agent_spans", spans)
        assert set(
            sorted_rows(
                telemetry_ingest_stream(spark, data_dir, store_dir=store.folder)
            )
        ) == {
            (
                EARLIER_TS.date(),
                "LENDING_AGENT",
                5 * num_batches,
                4 * num_batches,
                3 * num_batches,
                0,
            ),
            (
                EARLIER_TS.date(),
                None,
                2 * num_batches,
                2 * num_batches,
                2 * num_batches,
                2 * num_batches,
            ),
            (None, "LENDING_AGENT", num_batches, num_batches, 0, 0),
        }


def test_batch_is_merged_into_stored_volume_with_one_shuffle(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data", agent_spans=[request()])
    append_input_file(data_dir, "agent_spans", [request()])
    plans, original_rewrite = [], StoredTable.rewrite

    def rewrite_and_capture_plan(table, transform, label):
        plans.append(
            transform(table.read())._jdf.queryExecution().executedPlan().toString()
        )
        return original_rewrite(table, transform, label)

    with mock.patch.object(StoredTable, "rewrite", rewrite_and_capture_plan):
        telemetry_ingest_stream(
            spark,
            data_dir,
            store_dir=store.folder,
            schedule=TriggerConfig(files_per_batch=1),
        )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]


def test_ingested_spans_are_not_reread(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        agent_spans=[request(), {**request(), "record_attributes": None}],
    )
    with mock.patch.object(
        StoredTable, "read", autospec=True, side_effect=StoredTable.read
    ) as read_spy:
        telemetry_ingest_stream(spark, data_dir, store_dir=store.folder)
    assert {call.args[0].spec.name for call in read_spy.call_args_list} == {
        catalog.SPAN_VOLUME.name
    }
    assert [
        store.table(spec).read().count()
        for spec in (catalog.TYPED_SPANS, catalog.SPAN_QUARANTINE)
    ] == [1, 1]
