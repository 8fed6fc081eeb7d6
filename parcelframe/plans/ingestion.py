"""Ingestion and snapshot jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.session import job_dir, source_tag
from parcelframe.sources import ingest
from parcelframe.sources.csv_snapshot import csv_round_trip
from parcelframe.sources.tables import read_table, table_path


def ingest_property_records(spark: SparkSession, base_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Validate and normalize raw property records into a written table."""
    return ingest.ingest_properties(spark, table_path(base_dir, "property_records"),
                                    out_path or job_dir(spark, "ingest", "property_records",
                                                      source_tag(base_dir)))


def ingest_estimate_errors(spark: SparkSession, base_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Parse sale dates of raw estimate rows, quarantining unreadable ones."""
    return ingest.ingest_estimates(spark, table_path(base_dir, "estimate_errors"),
                                   out_path or job_dir(spark, "ingest", "estimate_errors",
                                                     source_tag(base_dir)))


def entity_csv_snapshot(spark: SparkSession, base_dir: str,
                        out_path: str | None = None) -> DataFrame:
    """Save property records as a headed CSV folder and read them back with their schema."""
    props = read_table(spark, base_dir, "property_records")
    return csv_round_trip(props, out_path or job_dir(spark, "snapshots", "property_records_csv",
                                                 source_tag(base_dir)))
