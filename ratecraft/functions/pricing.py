"""Price formulas: blended rate, demand index, clamps, damping and uplift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.config import BLEND_BASE, BLEND_MAX, BLEND_MIN, INDEX_WEIGHTS, DampBand


def blended_rate(base: str = "base_price", hi: str = "max_price", lo: str = "min_price") -> Column:
    """0.4 * base + 0.5 * max + 0.1 * min."""
    return F.col(base) * BLEND_BASE + F.col(hi) * BLEND_MAX + F.col(lo) * BLEND_MIN


def demand_index(scaled: dict[str, Column], unscaled: dict[str, Column],
                 weights: tuple[tuple[str, float], ...] = INDEX_WEIGHTS) -> Column:
    """Weighted sum of the index terms, added left to right in ``weights`` order.

    ``scaled`` maps a feature to its min-max scaled column; ``unscaled`` holds
    the terms that enter in their own units (tier and growth). The "lead" term is
    ``weight / (s(days_prior) + 1)``. Any NULL term makes the index NULL.
    """
    total: Column | None = None
    for name, w in weights:
        if name == "lead":
            term = F.lit(w) / (scaled["days_prior"] + F.lit(1.0))
        elif name in unscaled:
            term = unscaled[name] * F.lit(w)
        else:
            term = scaled[name] * F.lit(w)
        total = term if total is None else total + term
    return total


def bounded_price(index: Column, base: str = "base_price", lo: str = "min_price",
                  hi: str = "max_price") -> Column:
    """Blended rate x index, raised to the floor, then capped, rounded half to even.

    When min exceeds max the cap wins. A NULL or NaN index gives a NULL price (Spark's
    greatest/least would otherwise skip the NULL and return the floor).
    """
    p = blended_rate(base, hi, lo) * index
    clamped = F.least(F.greatest(p, F.col(lo)), F.col(hi))
    return F.when(p.isNull() | F.isnan(p), F.lit(None).cast("double")).otherwise(F.bround(clamped, 0))


def event_price(index: Column, coefficient: Column, base: str = "base_price", lo: str = "min_price",
                hi: str = "max_price") -> Column:
    """Blended rate x stored index x event coefficient (1 without an event), clamped and rounded.

    The floor is tested first, so min above max returns min. Rounds half away
    from zero. NULL in gives NULL out.
    """
    p = blended_rate(base, hi, lo) * index * F.coalesce(coefficient, F.lit(1.0))
    chosen = F.when(p < F.col(lo), F.col(lo)).when(p > F.col(hi), F.col(hi)).otherwise(p)
    return F.round(chosen, 0)


def damped_index(index: Column, band: DampBand = DampBand()) -> Column:
    """Pull an index outside [low, high] toward the target, in one pass."""
    gap = F.abs(index - F.lit(band.target))
    return (F.when(index > band.high, F.lit(band.target) + gap * band.pull_high)
            .when(index < band.low, F.lit(band.target) - gap * band.pull_low)
            .otherwise(index))


def uplift(price: Column, base: Column) -> Column:
    """price / base - 1; NULL when the price is NULL or the base is 0."""
    return F.try_divide(price, base) - F.lit(1.0)
