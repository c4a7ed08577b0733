"""Physical plans: filters reach the scan, dimensions are broadcast, no Python on KPI paths."""

from callpulse.plans import kpi


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(kpi.run_metrics_snapshot(spark, small_dir))
    assert "PushedFilters: [GreaterThanOrEqual(ended_at" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(kpi.run_queue_kpis(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "customer_phone" not in scan and "ivr_path" not in scan


def test_dimension_is_broadcast(spark, small_dir):
    plan = _plan(kpi.run_queue_sla_compliance(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_series_has_no_python(spark, small_dir):
    from callpulse.operators.series import kpi_series
    from callpulse.sources.tables import read_table
    plan = _plan(kpi_series(read_table(spark, small_dir, "call_history"), "as_seen"))
    assert "Python" not in plan


def test_messages_are_decoded_once(spark, small_dir):
    from callpulse.operators import ingest
    from callpulse.sources.tables import read_table
    spark.catalog.clearCache()  # what other tests have cached would show in the plans
    messages, agents, queues = (read_table(spark, small_dir, name) for name in ("call_messages", "agents", "queues"))
    decoded = ingest.decode_messages(messages)
    batches = ingest.decode_batches(read_table(spark, small_dir, "event_batches"))
    for job in (ingest.validate_calls(ingest.normalize_calls(decoded)), ingest.classify_messages(messages, agents, queues),
                ingest.accepted_batch_events(batches)):
        assert job._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_realtime_time_filter_is_pushed_to_the_scan(spark, small_dir):
    from callpulse.plans import realtime
    plan = _plan(realtime.run_agent_states(spark, small_dir))
    assert "LessThanOrEqual(arrived_at" in plan


def test_revisions_join_no_series(spark):
    from callpulse.operators import series
    # Made-up calls, every fifth stored late.
    calls = spark.range(400).selectExpr(
        "timestamp_seconds(1793664000 + id * 37) ended_at", "timestamp_seconds(1793664005 + id * 37 + if(id % 5 = 0, 400, 0)) created_at",
        "concat('q', id % 3) queue_id", "if(id % 4 = 0, 'abandoned', 'completed') status", "concat('a', id % 7) agent_id",
        "int(id % 50) wait_seconds", "100 talk_seconds", "5 hold_seconds", "9 wrap_up_seconds", "id % 3 = 0 sla_met",
        "id % 2 = 0 is_first_call_resolution", "int(id % 5) customer_rating", "id / 400 sentiment_score").localCheckpoint()
    args = {"first_tick": "2026-11-03T00:00:00Z", "last_tick": "2026-11-03T06:00:00Z"}
    found = series.revisions_of_calls(calls, **args)
    assert "FullOuter" not in found._jdf.queryExecution().optimizedPlan().toString()
    expected = series.kpi_revisions(series.kpi_series(calls, "as_seen", **args), series.kpi_series(calls, "restated", **args))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())) != []
