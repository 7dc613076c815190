"""Missing-value and infinity handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, FloatType, NumericType, StringType)


def fill_missing(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Replace every NULL or NaN with zero, keeping each column's type.

    Numeric columns get 0, booleans false and strings "0"; dates and times keep
    NULL, as there is no zero date.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in exclude:
            cols.append(c)
            continue
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, BooleanType):
            cols.append(F.coalesce(c, F.lit(False)).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.coalesce(c, F.lit("0")).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def zero_infinities(df: DataFrame) -> DataFrame:
    """Replace +/-infinity with 0 and NaN with NULL in every floating column."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            inf = F.lit(float("inf")).cast(f.dataType)
            fixed = (F.when(F.isnan(c), F.lit(None).cast(f.dataType))
                     .when((c == inf) | (c == -inf), F.lit(0.0).cast(f.dataType))
                     .otherwise(c))
            cols.append(fixed.alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)
