"""Physical plans: broadcast lookup, partition pruning, no Python evaluation."""

from __future__ import annotations

import tempfile
from datetime import date

from meterline.operators import metrics as M
from meterline.plans import jobs
from meterline.plans import trips as P
from meterline.sources import archive as A
from meterline.tables import table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_lookup_is_broadcast(spark, sf_small):
    plan = _plan(M.zone_performance(P.kept_trips(spark, sf_small)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_no_python_evaluation_in_core_jobs(spark, sf_small):
    for df in (
        M.zone_performance(P.kept_trips(spark, sf_small)),
        jobs.split_upload_batches(spark, sf_small),
        jobs.quarantine_bad_messages(spark, sf_small),
        jobs.profile_trip_columns(spark, sf_small),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_message_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(M.zone_performance(P.kept_trips(spark, sf_small)))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan


def test_archive_date_range_prunes_partitions(spark, sf_small):
    root = tempfile.mkdtemp(prefix="run-archive-")
    A.run_archive(spark, table_path(sf_small, "trip_messages"), P.zones(spark, sf_small), root)
    df = A.read_archive(spark, f"{root}/archive", start=date(2025, 8, 1), end=date(2025, 8, 3))
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "event_date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    dates = {r.event_date for r in df.select("event_date").distinct().collect()}
    assert dates and all(date(2025, 8, 1) <= d <= date(2025, 8, 3) for d in dates)
    everything = A.read_archive(spark, f"{root}/archive")
    assert everything.count() == P.kept_trips(spark, sf_small).count()


def test_rewriting_archive_dates_replaces_only_those(spark, sf_small):
    path = tempfile.mkdtemp(prefix="run-rewrite-") + "/archive"
    kept = P.kept_trips(spark, sf_small)
    A.write_archive(kept, path)
    total = A.read_archive(spark, path).count()
    one_day = kept.filter("event_date = date'2025-08-02'")
    A.write_archive(one_day, path)
    assert A.read_archive(spark, path).count() == total
