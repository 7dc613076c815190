"""Demand tiers: one-dimensional k-means of each hotel's RevPAR.

Each hotel's points are the RevPAR values of its pricing-year rows (repeats
count). Per hotel the fit is deterministic Lloyd iteration:

* k = min(n_tiers, number of distinct values);
* centroid i (1..k) starts at lo + (2i - 1) / (2k) * (hi - lo);
* a point goes to its nearest centroid, ties to the lower i;
* a centroid moves to the mean of its points, an empty one stays put;
* repeat until no assignment changes.

Tier = rank of a cluster by the least value among its points (1 = lowest).

Plan: Spark first reduces each hotel's rows to distinct (value, weight) pairs
with a partial aggregation that reuses the by-hotel partitioning of the daily
rows. The iterative fit, which built-in expressions cannot loop to convergence
cheaply, runs per hotel in a small vectorised numpy helper (``applyInPandas``);
its input is one hotel's distinct values of one year, a few hundred at most,
however large the portfolio. The model (centroids and the tier of each) joins
back on ``hotel_id`` alone, and each row's tier is a plain CASE expression, so
the row-level work stays in generated code.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ratecraft.config import PricingConfig
from ratecraft.session import ship_package


def lloyd_1d(values: np.ndarray, weights: np.ndarray, n_tiers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit one group: distinct values with weights -> (centroids, labels, tier per centroid).

    Labels are 0-based centroid indices per value; tiers are 1-based, 0 for an
    empty centroid. Should rounding ever make assignments alternate, the fit ends
    at the first one that comes back.
    """
    k = min(n_tiers, len(values))
    lo, hi = values.min(), values.max()
    i = np.arange(1, k + 1, dtype=np.float64)
    cents = lo + ((2 * i - 1) / (2 * k)) * (hi - lo)
    seen: set[bytes] = set()
    while True:
        labels = np.abs(values[:, None] - cents[None, :]).argmin(axis=1)
        if labels.tobytes() in seen:
            break
        seen.add(labels.tobytes())
        mass = np.bincount(labels, weights=weights, minlength=k)
        total = np.bincount(labels, weights=values * weights, minlength=k)
        cents = np.where(mass > 0, total / np.where(mass > 0, mass, 1.0), cents)
    mins = np.full(k, np.inf)
    np.minimum.at(mins, labels, values)
    used = np.isfinite(mins)
    order = np.argsort(np.where(used, mins, np.inf), kind="stable")
    tiers = np.zeros(k, dtype=np.int64)
    tiers[order[: used.sum()]] = np.arange(1, used.sum() + 1)
    return cents, labels, tiers


def _model_schema(by_type) -> StructType:
    return StructType([StructField("_key", by_type, True),
                       StructField("centroids", ArrayType(DoubleType()), True),
                       StructField("tiers", ArrayType(IntegerType()), True)])


def hotel_tier_model(df: DataFrame, cfg: PricingConfig, value: str = "revpar",
                     by: str = "hotel_id") -> DataFrame:
    """Per ``by`` group: final centroids and the tier of each centroid."""
    n_tiers = cfg.n_tiers
    ship_package(df.sparkSession)
    weighted = (df.filter(F.col(value).isNotNull())
                .groupBy(by, value).agg(F.count(F.lit(1)).alias("_w"))
                .select(F.col(by).alias("_key"), F.col(value).cast("double").alias("_v"), "_w"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_v")
        cents, _, tiers = lloyd_1d(pdf["_v"].to_numpy(np.float64), pdf["_w"].to_numpy(np.float64), n_tiers)
        return pd.DataFrame({"_key": [pdf["_key"].iloc[0]], "centroids": [cents.tolist()],
                             "tiers": [[int(t) if t > 0 else None for t in tiers]]})

    key_type = df.schema[by].dataType
    model = weighted.groupBy("_key").applyInPandas(fit, schema=_model_schema(key_type))
    return model.withColumnRenamed("_key", by)


def nearest_index(v: Column, centroids: Column, n_tiers: int) -> Column:
    """1-based index of the centroid nearest to v (ties to the lower index), as CASE expressions."""
    best_i: Column = F.lit(1)
    best_d: Column = F.abs(v - F.try_element_at(centroids, F.lit(1)))
    for j in range(2, n_tiers + 1):
        c = F.try_element_at(centroids, F.lit(j))
        d = F.abs(v - c)
        closer = c.isNotNull() & (d < best_d)
        best_i = F.when(closer, F.lit(j)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i


def demand_tiers(df: DataFrame, cfg: PricingConfig, value: str = "revpar", by: str = "hotel_id",
                 out: str = "new_cluster") -> DataFrame:
    """Add the demand tier of each row's value, fitted per ``by`` group."""
    return assign_tiers(df, hotel_tier_model(df, cfg, value, by), cfg, value, by, out)


def assign_tiers(df: DataFrame, model: DataFrame, cfg: PricingConfig, value: str = "revpar",
                 by: str = "hotel_id", out: str = "new_cluster") -> DataFrame:
    """Add the tier of each row's value under a fitted model (centroids and tiers per group)."""
    joined = df.join(model, by, "left")
    label = F.when(F.col(value).isNull(), F.lit(None).cast("int")).otherwise(
        F.try_element_at(F.col("tiers"), nearest_index(F.col(value).cast("double"), F.col("centroids"),
                                                        cfg.n_tiers)))
    return joined.withColumn(out, label.cast("int")).drop("centroids", "tiers")


def tier_summary(tiered: DataFrame, value: str = "revpar", tier: str = "new_cluster") -> DataFrame:
    """Size and value range of each hotel's tiers."""
    return (tiered.groupBy("hotel_id", tier)
            .agg(F.count(F.lit(1)).alias("points"),
                 F.min(value).alias(f"min_{value}"),
                 F.max(value).alias(f"max_{value}"),
                 F.avg(value).alias(f"avg_{value}")))


POOLED_FEATURES = ("s_revpar", "s_cf_occ", "s_cf_adr_by_room", "s_no_rooms")


def demand_tiers_pooled(scaled: DataFrame, k: int = 3, seed: int = 42,
                        features: tuple[str, ...] = POOLED_FEATURES) -> DataFrame:
    """One multi-feature k-means over all hotels together (portfolio-wide tiers).

    Uses MLlib's distributed KMeans on per-hotel scaled features; clusters are
    relabelled 1..k by ascending mean scaled RevPAR so tier 1 is the weakest demand.
    Rows with a missing feature stay, without a tier. The fit runs until the centres settle.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    complete = scaled.dropna(subset=list(features))
    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(complete)
    missing = scaled.filter(" OR ".join(f"isnull({c}) OR isnan({c})" for c in features))
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster",
                   maxIter=2**31 - 1).fit(vec)
    assigned = model.transform(vec)
    centers = model.clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: (float(centers[i][0]), i))
    relabel = F.create_map(*[x for rank, c in enumerate(order) for x in (F.lit(c), F.lit(rank + 1))])
    tiered = assigned.withColumn("pooled_tier", relabel[F.col("_cluster")].cast("int")).drop("_features", "_cluster")
    return tiered.unionByName(missing.withColumn("pooled_tier", F.lit(None).cast("int")))
