"""Input tables read from a relational database over JDBC.

``JdbcTables`` is a drop-in replacement for ``Tables``: every job that takes
tables works unchanged. Each table is read with its declared column types
(``customSchema``), and large tables can be read in parallel slices of a
numeric or date column, so the snapshot fact table does not arrive through one
connection. Credentials and driver settings come from the caller's options.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecraft.sources.schemas import TABLES
from ratecraft.sources.tables import Tables, nan_to_null


@dataclass(frozen=True)
class Slicing:
    """Parallel read of one table: ``partitions`` ranges of ``column`` between the bounds."""

    column: str
    lower: str
    upper: str
    partitions: int


def custom_schema(schema: StructType) -> str:
    """The ``customSchema`` option text for a declared schema."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def jdbc_options(url: str, table: str, schema: StructType, options: dict | None = None,
                 slicing: Slicing | None = None) -> dict[str, str]:
    """Reader options for one table; the declared columns are selected explicitly."""
    columns = ", ".join(f.name for f in schema.fields)
    out = {"url": url, "dbtable": f"(SELECT {columns} FROM {table}) AS src",
           "customSchema": custom_schema(schema)}
    if slicing is not None:
        out.update({"partitionColumn": slicing.column, "lowerBound": slicing.lower,
                    "upperBound": slicing.upper, "numPartitions": str(slicing.partitions)})
    out.update({k: str(v) for k, v in (options or {}).items()})
    return out


class JdbcTables(Tables):
    """The portfolio's tables in a database reachable over JDBC."""

    def __init__(self, spark: SparkSession, url: str, options: dict | None = None,
                 slicing: dict[str, Slicing] | None = None):
        super().__init__(spark, root=url)
        self.url = url
        self.options = dict(options or {})
        self.slicing = dict(slicing or {})

    def path(self, name: str) -> str:
        return f"{self.url}#{name}"

    def read(self, name: str) -> DataFrame:
        schema = TABLES[name]
        opts = jdbc_options(self.url, name, schema, self.options, self.slicing.get(name))
        df = self.spark.read.format("jdbc").options(**opts).load()
        return nan_to_null(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
