"""The product-to-sector dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulso import config


def product_dimension(spark: SparkSession, rows=config.PRODUCT_SECTORS) -> DataFrame:
    """Product-to-sector rows as a DataFrame (producto, sector)."""
    return spark.createDataFrame([tuple(r) for r in rows], "producto string, sector string")
