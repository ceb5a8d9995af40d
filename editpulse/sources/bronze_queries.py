"""Reports over the bronze_lines table: the scanned records and per-file quality."""

from pyspark.sql import DataFrame

from editpulse.sources.bronze import quality_report, scan_bronze_lines
from editpulse.sources.tables import read_table


def read_bronze_lines(spark, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_lines")


def bronze_scan_query(spark, folder: str) -> DataFrame:
    """Every non-blank bronze line with the fixed bronze schema applied."""
    return scan_bronze_lines(read_bronze_lines(spark, folder))


def bronze_quality_report_query(spark, folder: str) -> DataFrame:
    """Unreadable and unusable lines per bronze file."""
    return quality_report(read_bronze_lines(spark, folder))
