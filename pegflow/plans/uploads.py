"""Validation, parsing and KPIs for manually edited report files uploaded by users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pegflow.operators import uploads
from pegflow.sources.raw import read_source


def upload_validation(spark: SparkSession, source: str) -> DataFrame:
    """Check that each upload contains all four report files and that each file has data."""
    return uploads.validate_uploads(read_source(spark, source, "report_uploads"))


def upload_daily_load(spark: SparkSession, source: str) -> DataFrame:
    """Parse metrics from uploaded daily reports, coercing invalid dates to null and invalid numbers to 0."""
    return uploads.parse_daily_upload_metrics(
        read_source(spark, source, "report_uploads")
    )


def upload_wallet_load(spark: SparkSession, source: str) -> DataFrame:
    """Parse uploaded wallet reports, coercing invalid numbers to 0 and invalid booleans to false."""
    return uploads.parse_wallet_uploads(read_source(spark, source, "report_uploads"))


def upload_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the four headline KPIs and their week-over-week change within each valid upload."""
    return uploads.upload_kpis(read_source(spark, source, "report_uploads"))
