"""Each job against an independent SQL statement of its result (DuckDB)."""

import pytest

from callpulse.plans import dimensions, history_reports, kpi, reads, realtime, series, store
from tests.helpers import duck, same_rows

CASES = [
    ("calls_in_window", kpi.run_calls_in_window, kpi.CALLS_IN_WINDOW_SQL),
    ("queue_kpis", kpi.run_queue_kpis, kpi.QUEUE_KPIS_SQL),
    ("status_counts", kpi.run_status_counts, kpi.STATUS_COUNTS_SQL),
    ("agent_call_counts", kpi.run_agent_call_counts, kpi.AGENT_CALL_COUNTS_SQL),
    ("derive_sla_met", kpi.run_derive_sla_met, kpi.DERIVE_SLA_MET_SQL),
    ("queue_sla_compliance", kpi.run_queue_sla_compliance, kpi.QUEUE_SLA_COMPLIANCE_SQL),
    ("agent_scorecard", kpi.run_agent_scorecard, kpi.AGENT_SCORECARD_SQL),
    ("latest_metrics", reads.run_latest_metrics, reads.LATEST_METRICS_SQL),
    ("latest_queue_metrics", reads.run_latest_queue_metrics, reads.LATEST_QUEUE_METRICS_SQL),
    ("status_distribution", reads.run_status_distribution, reads.STATUS_DISTRIBUTION_SQL),
    ("agent_leaderboard", reads.run_agent_leaderboard, reads.AGENT_LEADERBOARD_SQL),
    ("top_agents", reads.run_top_agents, reads.TOP_AGENTS_SQL),
    ("recent_global_metrics", reads.run_recent_global_metrics, reads.RECENT_GLOBAL_METRICS_SQL),
    ("queue_call_shares", reads.run_queue_call_shares, reads.QUEUE_CALL_SHARES_SQL),
    ("health_bands", reads.run_health_bands, reads.HEALTH_BANDS_SQL),
    ("status_shares", reads.run_status_shares, reads.STATUS_SHARES_SQL),
    ("queue_health", reads.run_queue_health, reads.QUEUE_HEALTH_SQL),
    ("snapshot_integrity", reads.run_snapshot_integrity, reads.SNAPSHOT_INTEGRITY_SQL),
    ("kpi_revisions", series.run_kpi_revisions, series.KPI_REVISIONS_SQL),
    ("current_realtime", realtime.run_current_realtime, realtime.CURRENT_REALTIME_SQL),
    ("realtime_trend", realtime.run_realtime_trend, realtime.REALTIME_TREND_SQL),
    ("late_calls_by_day", series.run_late_calls_by_day, series.LATE_CALLS_BY_DAY_SQL),
    ("storage_delay_by_day", series.run_storage_delay_by_day, series.STORAGE_DELAY_BY_DAY_SQL),
    ("kpi_series_restated", series.run_kpi_series_restated, series.KPI_SERIES_RESTATED_SQL),
    ("kpi_series_as_seen", series.run_kpi_series_as_seen, series.KPI_SERIES_AS_SEEN_SQL),
    ("expire_metrics", store.run_expire_metrics, store.EXPIRE_METRICS_SQL),
    ("queue_wait_distribution", history_reports.run_queue_wait_distribution,
     history_reports.QUEUE_WAIT_DISTRIBUTION_SQL),
    ("ingest_latency", history_reports.run_ingest_latency, history_reports.INGEST_LATENCY_SQL),
    ("active_agents", dimensions.run_active_agents, dimensions.ACTIVE_AGENTS_SQL),
    ("active_queues", dimensions.run_active_queues, dimensions.ACTIVE_QUEUES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, name, job, sql):
    ok, detail = same_rows(job(spark, small_dir), duck(small_dir), sql)
    assert ok, detail
