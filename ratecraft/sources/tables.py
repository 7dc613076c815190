"""Reading the input tables.

Each table is read lazily with its declared schema; NaN in a double column is
turned into NULL so that every later step sees one kind of missing value.
Key and date columns are left as plain attributes, so filters on them still
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from ratecraft.sinks.fs import modified
from ratecraft.sources.schemas import TABLES

#: Formats whose files state their columns, so that a check costs one footer.
SELF_DESCRIBING = ("parquet", "orc")
#: Tables whose columns this process has checked, with the time of their last change.
_CHECKED: set[tuple[str, int]] = set()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating column."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema and NaN converted to NULL."""
    return nan_to_null(spark.read.schema(schema).format(fmt).load(path))


def require_columns(spark: SparkSession, path: str, schema: StructType, fmt: str) -> None:
    """Fail if the stored table lacks a declared column, which Spark would read as NULL."""
    missing = set(schema.names).difference(spark.read.format(fmt).load(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")


def table_path(root: str, name: str, ext: str = "parquet") -> str:
    """Location of a named table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.{ext}"


class Tables:
    """The input tables of a portfolio, stored as ``<root>/<name>.<fmt>`` (Parquet by default).

    Any file format Spark reads with a schema works (``fmt="orc"``, ...). Attribute
    access (``tables.hotel``) returns a lazily read DataFrame; nothing is scanned
    until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return table_path(self.root, name, self.fmt)

    def read(self, name: str) -> DataFrame:
        if self.fmt in SELF_DESCRIBING:
            path = self.path(name)
            seen = (path, modified(self.spark, path))
            if seen not in _CHECKED:
                require_columns(self.spark, path, TABLES[name], self.fmt)
                _CHECKED.add(seen)
        return read_table(self.spark, self.path(name), TABLES[name], self.fmt)

    @property
    def hotel(self) -> DataFrame:
        return self.read("hotel")

    @property
    def room_types(self) -> DataFrame:
        return self.read("hotel_booking_room_type")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("hotel_booking_room_analysis")

    @property
    def rates(self) -> DataFrame:
        return self.read("hotel_booking_base_price")

    @property
    def events(self) -> DataFrame:
        return self.read("hotel_booking_holiday_special_event")

    @property
    def coefficients(self) -> DataFrame:
        return self.read("hse_coefficient")

    @property
    def bookings(self) -> DataFrame:
        return self.read("hotel_booking")

    @property
    def guests(self) -> DataFrame:
        return self.read("hotel_booking_guest")

    @property
    def booking_prices(self) -> DataFrame:
        return self.read("hotel_booking_price")

    @property
    def facilities(self) -> DataFrame:
        return self.read("hotel_booking_room_facility")

    @property
    def booking_room_types(self) -> DataFrame:
        return self.read("hotel_booking_and_room_type")

    @property
    def history(self) -> DataFrame:
        return self.read("hotel_dynamic_price")
