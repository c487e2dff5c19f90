"""Loading the project's tables and turning them into enriched trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import rules as R
from meterline.operators.enrich import enrich_trips
from meterline.sources.messages import parse_trips, read_messages, records_as_trips
from meterline.sources.trips import filter_month, read_trips
from meterline.sources.zones import read_zones
from meterline.tables import read_table, table_path


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip topic (table trip_messages) as a batch DataFrame."""
    return read_messages(spark, table_path(tables_dir, "trip_messages"))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup (table taxi_zones)."""
    return read_zones(spark, table_path(tables_dir, "taxi_zones"))


def parsed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into trip fields plus broker time."""
    return parse_trips(messages(spark, tables_dir))


def kept_trips(
    spark: SparkSession,
    tables_dir: str,
    rules: R.TripRules = R.CURRENT,
    *,
    with_borough: bool = False,
) -> DataFrame:
    """Messages parsed, cleaned and enriched under ``rules`` (batch read)."""
    return enrich_trips(
        parsed_trips(spark, tables_dir), zones(spark, tables_dir), rules, with_borough=with_borough
    )


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly trip files (table trip_records)."""
    return read_trips(spark, table_path(tables_dir, "trip_records"))


def month_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip-file rows whose drop-off lies in their file's month, plus ``month``."""
    return filter_month(trip_records(spark, tables_dir))


def file_trips_enriched(spark: SparkSession, tables_dir: str, rules: R.TripRules = R.CURRENT) -> DataFrame:
    """Prepared trip-file rows enriched as messages are; broker time = drop-off."""
    return enrich_trips(records_as_trips(month_trips(spark, tables_dir)), zones(spark, tables_dir), rules)


def metric_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed of keyed metric rows (table metric_updates)."""
    return read_table(spark, tables_dir, "metric_updates")


def upload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies posted to the ingestion gateway (table upload_batches)."""
    return read_table(spark, tables_dir, "upload_batches")
