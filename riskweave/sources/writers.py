"""Writers of flat tables (CSV with a header) and nested results (JSON Lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """A flat table as CSV part files with a header row and quoted fields."""
    (df.write.mode("overwrite").option("header", True).option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Nested results (alerts, entity risk, profiles, metrics) as JSON Lines part files."""
    df.write.mode("overwrite").json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
