"""Jobs without reference SQL, checked against plain Python computations."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterline.operators import summaries as Q
from meterline.plans import jobs
from meterline.plans import trips as P
from meterline.sources import messages as MS


def _micros(series) -> np.ndarray:
    s = pd.to_datetime(series)
    if s.dt.tz is None:
        s = s.dt.tz_localize("UTC")
    return (s - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(microseconds=1)


def late_counts_by_brute_force(pdf: pd.DataFrame, step_seconds: int = 1800, delay_seconds: int = 7200) -> dict:
    """Per window start (micros): (trips, late trips), from columns e (event
    micros) and a (arrival micros)."""
    step = step_seconds * 1_000_000
    pdf = pdf.copy()
    pdf["wend"] = (pdf.e // step) * step + step
    # Largest event time among trips with a strictly earlier arrival.
    per_arrival = pdf.groupby("a").e.max().sort_index()
    prior = per_arrival.cummax().shift(1)
    pdf["m"] = pdf.a.map(prior)
    pdf["late"] = pdf.wend <= pdf.m - delay_seconds * 1_000_000
    pdf["wstart"] = pdf.wend - step
    exp = pdf.groupby("wstart").agg(total=("e", "size"), late=("late", "sum"))
    return {int(k): (int(r.total), int(r.late)) for k, r in exp.iterrows()}


def report_by_micros(report) -> dict:
    rows = report.select(F.unix_micros("window_start").alias("w"), "total_trips", "late_trips").collect()
    return {r.w: (r.total_trips, r.late_trips) for r in rows}


def test_late_trip_report_matches_brute_force(spark, sf_medium):
    kept = P.kept_trips(spark, sf_medium)
    got = report_by_micros(Q.late_trip_report(kept))
    pdf = kept.select(
        F.unix_micros("event_time").alias("e"), F.unix_micros("kafka_timestamp").alias("a")
    ).toPandas()
    assert got == late_counts_by_brute_force(pdf)
    assert sum(v[1] for v in got.values()) > 0


def test_repeated_trip_messages_matches_brute_force(spark, sf_medium):
    parsed = MS.parse_trips(P.messages(spark, sf_medium), keep=["partition", "offset"]).toPandas()
    fields = list(parsed.columns[:20])
    readable = parsed[parsed[fields].notna().any(axis=1)]
    keyed = readable[fields].astype(str).agg("|".join, axis=1)
    counts = Counter(keyed)
    expected = sorted(c for c in counts.values() if c >= 2)
    got = jobs.repeated_trip_messages(spark, sf_medium).collect()
    assert sorted(r.copies for r in got) == expected
    assert all(r.distinct_offsets <= r.copies and r.first_seen <= r.last_seen for r in got)


def _py_json(text):
    try:
        return json.loads(text), True
    except (ValueError, TypeError):
        return None, False


def test_split_upload_batches_matches_python(spark, sf_medium):
    uploads = P.upload_batches(spark, sf_medium).toPandas()
    expected = {}
    for u in uploads.itertuples():
        value, ok = _py_json(u.payload)
        if u.endpoint == "/trips" and ok and isinstance(value, list):
            elems = value
        elif u.endpoint == "/trip" and ok and isinstance(value, dict):
            elems = [value]
        else:
            continue
        for i, e in enumerate(elems):
            if isinstance(e, dict) and "VendorID" in e:
                key = "None" if e["VendorID"] is None else str(e["VendorID"])
            else:
                key = ""
            expected[(u.upload_id, i)] = (key, e)
    got = jobs.split_upload_batches(spark, sf_medium).collect()
    assert len(got) == len(expected)
    for r in got:
        key, elem = expected[(r.upload_id, r.element_index)]
        assert bytes(r.key).decode() == key
        parsed = json.loads(bytes(r.value).decode())
        if isinstance(elem, dict):
            assert set(parsed) == set(elem)
            for k, v in elem.items():
                if isinstance(v, float) and math.isnan(v):
                    continue
                assert parsed[k] == v, (k, parsed[k], v)
        else:
            assert parsed == elem
    accepted = jobs.upload_acceptance_counts(spark, sf_medium).agg(F.sum("accepted")).first()[0]
    assert accepted == len(got)


def test_publish_round_trip(spark, sf_small):
    prepared = P.month_trips(spark, sf_small)
    messages = MS.trip_messages_from_records(prepared)
    assert messages.count() == prepared.count()
    decoded = MS.parse_trips(messages.withColumn("topic", F.lit("t")))
    original = MS.records_as_trips(prepared).drop("kafka_timestamp")
    left = sorted((tuple(r) for r in decoded.drop("kafka_timestamp").collect()), key=_null_last)
    right = sorted((tuple(r) for r in original.collect()), key=_null_last)
    assert left == right


def test_arrival_delay_in_range(spark, sf_small):
    prepared = P.month_trips(spark, sf_small)
    stamped = prepared.withColumn(
        "arrival", MS.arrival_time("tpep_dropoff_datetime", "store_and_fwd_flag", prepared.columns)
    )
    delay = F.unix_seconds("arrival") - F.unix_seconds("tpep_dropoff_datetime")
    flagged = F.upper("store_and_fwd_flag") == "Y"
    stats = stamped.agg(
        F.min(F.when(flagged, delay)).alias("lo"),
        F.max(F.when(flagged, delay)).alias("hi"),
        F.max(F.when(~flagged | F.col("store_and_fwd_flag").isNull(), F.abs(delay))).alias("other"),
    ).first()
    assert 120 <= stats.lo <= stats.hi <= 1200
    assert stats.other == 0


def _null_last(row):
    return tuple((1, 0) if v is None else (0, v) for v in row)


def test_page_trips_matches_python_sort(spark, sf_small):
    records = P.trip_records(spark, sf_small)
    cols = records.columns
    order = [cols.index("tpep_dropoff_datetime")] + [i for i, c in enumerate(cols) if c != "tpep_dropoff_datetime"]
    rows = [tuple(r) for r in records.collect()]
    rows.sort(key=lambda r: _null_last([r[i] for i in order]))
    got = [tuple(r) for r in jobs.page_trips(spark, sf_small, offset=150, size=40).collect()]
    assert got == rows[150:190]
    assert jobs.page_trips(spark, sf_small, offset=10**7, size=5).count() == 0


def test_profile_matches_pandas(spark, sf_small):
    records = P.trip_records(spark, sf_small)
    pdf = records.toPandas()
    prof = {r.column_name: r for r in jobs.profile_trip_columns(spark, sf_small).collect()}
    assert list(prof) == list(pdf.columns)
    for c in pdf.columns:
        r = prof[c]
        assert r.rows == len(pdf)
        assert r.non_null == int(pdf[c].notna().sum())
        if r.data_type in ("int", "bigint", "double"):
            v = pdf[c].dropna().astype(float)
            v = v[~np.isnan(v)]
            assert r.mean == pytest.approx(v.mean(), rel=1e-9)
            assert r.stddev == pytest.approx(v.std(ddof=1), rel=1e-9)
            assert r.min == v.min() and r.max == v.max()
            s = np.sort(v.values)
            n = len(s)
            tol = max(1, math.ceil(0.001 * n))
            for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
                ranks = np.nonzero(s == q)[0] + 1
                assert any(abs(rank - math.ceil(p * n)) <= tol for rank in ranks), (c, p, q)
        else:
            assert r.mean is None and r.q25 is None


def test_quarantine_matches_python(spark, sf_medium):
    msgs = P.messages(spark, sf_medium).select("offset", "partition", "value").toPandas()
    got = [r.reason for r in jobs.quarantine_bad_messages(spark, sf_medium).collect()]
    names = [n for n, _ in MS.TRIP_FIELDS]
    expected = Counter()
    for m in msgs.itertuples():
        if m.value is None:
            expected["null value"] += 1
            continue
        value, ok = _py_json(bytes(m.value).decode("utf-8", "replace"))
        if not ok:
            expected["malformed"] += 1
        elif not isinstance(value, dict):
            expected["not an object"] += 1
        elif not any(value.get(n) is not None for n in names):
            # An object without any trip field present; objects whose
            # fields are all of the wrong type are rare and not modelled here.
            expected["no trip fields"] += 1
    assert Counter(got) == expected


def test_backfill_slices(spark, sf_small):
    out = jobs.backfill_slices(spark, sf_small, slice_seconds=3600).toPandas()
    micros = _micros(out.timestamp).values
    assert np.array_equal(out.slice.values, micros // (3600 * 1_000_000))
    assert len(out) == P.messages(spark, sf_small).count()


def _is_quantile(values: np.ndarray, v: float, p: float, accuracy: int = 10000) -> bool:
    """v is a data value whose rank is p*n within the sketch's rank error
    (n/accuracy, plus one rank for the discrete definition)."""
    n = len(values)
    slack = n / accuracy + 1
    return v in set(values.tolist()) and (values < v).sum() - slack <= p * n <= (values <= v).sum() + slack


def _check_delay_profile(profile, pdf: pd.DataFrame) -> None:
    rows = {r.store_and_fwd_flag: r for r in profile.collect()}
    groups = dict(tuple(pdf.groupby(pdf.flag.fillna("<null>"), dropna=False)))
    assert set(rows) == {None if k == "<null>" else k for k in groups}
    for key, g in groups.items():
        r = rows[None if key == "<null>" else key]
        d = g.delay.dropna().to_numpy()
        assert r.messages == len(g) and r.timed_messages == len(d)
        if len(d) == 0:
            assert r.min_delay_sec is None and r.p50_delay_sec is None
            continue
        assert math.isclose(r.min_delay_sec, d.min()) and math.isclose(r.max_delay_sec, d.max())
        for p, got in zip(Q.DELAY_QUANTILES, [r.p25_delay_sec, r.p50_delay_sec, r.p75_delay_sec, r.p99_delay_sec]):
            assert _is_quantile(d, got, p), (key, p, got)


def test_arrival_delay_profile_small_rows(spark):
    from datetime import datetime

    t = datetime(2025, 8, 1, 12, 0, 0)
    rows = [
        ("N", t, datetime(2025, 8, 1, 12, 0, 1)),
        ("N", t, datetime(2025, 8, 1, 12, 0, 1)),
        ("N", t, datetime(2025, 8, 1, 12, 0, 3)),
        ("N", t, datetime(2025, 8, 1, 11, 59, 59)),
        ("Y", t, datetime(2025, 8, 1, 12, 10, 0)),
        ("Y", None, datetime(2025, 8, 1, 12, 10, 0)),
        (None, t, datetime(2025, 8, 1, 12, 0, 0)),
        ("y", None, None),
    ]
    df = spark.createDataFrame(
        rows, "store_and_fwd_flag string, tpep_dropoff_datetime timestamp, kafka_timestamp timestamp"
    )
    got = {r.store_and_fwd_flag: r for r in Q.arrival_delay_profile(df).collect()}
    assert got["N"].messages == 4 and got["N"].min_delay_sec == -1.0 and got["N"].max_delay_sec == 3.0
    assert got["N"].p50_delay_sec == 1.0
    assert got["Y"].messages == 2 and got["Y"].timed_messages == 1 and got["Y"].p99_delay_sec == 600.0
    assert got[None].max_delay_sec == 0.0
    assert got["y"].timed_messages == 0 and got["y"].p25_delay_sec is None


def test_arrival_delay_profile_matches_brute_force(spark, sf_medium):
    parsed = P.parsed_trips(spark, sf_medium)
    pdf = parsed.select(
        F.col("store_and_fwd_flag").alias("flag"),
        ((F.unix_micros("kafka_timestamp") - F.unix_micros("tpep_dropoff_datetime")) / 1e6).alias("delay"),
    ).toPandas()
    _check_delay_profile(jobs.arrival_delay_profile(spark, sf_medium), pdf)
