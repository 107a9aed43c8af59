"""Raw tables are read with their declared schemas only."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from orderlens.sources.raw import SchemaMismatch, read_raw


def test_a_type_mismatch_fails_the_read(spark, sf_small):
    path = tempfile.mkdtemp(prefix="orderlens-src-") + "/purchase_logs.parquet"
    good = read_raw(spark, f"{sf_small}/purchase_logs.parquet", "purchase_logs")
    good.withColumn("service_fee", F.col("service_fee").cast("double")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="service_fee"):
        read_raw(spark, path, "purchase_logs")
    good.drop("customer_key").write.parquet(path + "2")
    with pytest.raises(SchemaMismatch, match="customer_key"):
        read_raw(spark, path + "2", "purchase_logs")
