"""Readers: declared schemas, NaN handling, other file formats and JDBC reader options."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ratecraft import jobs
from ratecraft.sources.jdbc import Slicing, custom_schema, jdbc_options
from ratecraft.sources.schemas import SNAPSHOT, TABLES
from ratecraft.sources.tables import Tables, read_table


def test_nan_becomes_null(spark):
    folder = tempfile.mkdtemp(prefix="ratecraft-src-")
    rows = [(1, None, None, None, float("nan"), 1, 1, float("nan"), 2.0)]
    spark.createDataFrame(rows, SNAPSHOT).write.parquet(folder + "/t")
    r = read_table(spark, folder + "/t", SNAPSHOT).collect()[0]
    assert r.net_room_revenue is None and r.cf_occ is None and r.cf_adr_by_room == 2.0


def test_wrong_column_type_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="ratecraft-src-")
    spark.createDataFrame([("x", "y")], "company_id string, considered_date string").write.parquet(folder + "/t")
    with pytest.raises(Exception):
        read_table(spark, folder + "/t", SNAPSHOT).collect()


def test_orc_tables_give_the_same_prices(spark):
    folder = tempfile.mkdtemp(prefix="ratecraft-src-")
    parquet = Tables(spark, data_dir("sf0.001"))
    for name in TABLES:
        parquet.read(name).write.orc(os.path.join(folder, f"{name}.orc"))
    orc = Tables(spark, folder, fmt="orc")
    from ratecraft.config import PricingConfig
    from ratecraft.plans import pricing as pr
    cfg = PricingConfig()
    a = pr.dynamic_prices_from_tables(orc, cfg)
    b = jobs.dynamic_prices(spark, data_dir("sf0.001"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jdbc_options_declare_types_and_slices():
    # The address and user name are made up for the test; no connection is opened.
    opts = jdbc_options("jdbc:postgresql://db.example/pricing", "hotel_booking_room_analysis", SNAPSHOT,
                        {"user": "reader", "fetchsize": 10000},
                        Slicing("company_id", "0", "1000", 16))
    assert opts["customSchema"] == custom_schema(SNAPSHOT)
    assert "created_date TIMESTAMP_NTZ" in opts["customSchema"]
    assert opts["dbtable"].startswith("(SELECT company_id, considered_date")
    assert (opts["partitionColumn"], opts["numPartitions"], opts["fetchsize"]) == ("company_id", "16", "10000")


def test_declared_schema_types(spark):
    df = Tables(spark, data_dir("sf0.001")).snapshots
    assert dict(df.dtypes)["created_date"] == "timestamp_ntz"
    assert df.filter(F.col("company_id").isNull()).count() == 0
