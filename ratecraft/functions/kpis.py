"""Column expressions for occupancy, RevPAR, lead time and reservation rates.

All are built-in Spark expressions, so they run inside whole-stage codegen.
Divisions use ``try_divide`` so a zero divisor yields NULL instead of failing
under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def occupancy_fraction(cf_occ: Column | str = "cf_occ") -> Column:
    """Occupancy stored in percent, as a fraction."""
    return F.col(cf_occ) / 100 if isinstance(cf_occ, str) else cf_occ / 100


def snapshot_revpar(revenue: str = "net_room_revenue", inventory: str = "inventory_rooms") -> Column:
    """Revenue per available room of a snapshot, rounded half away from zero.

    With no inventory the whole revenue counts; zero revenue gives 0; otherwise
    revenue / inventory. A test on NULL counts as false.
    """
    rev, inv = F.col(revenue), F.col(inventory)
    raw = (F.when(inv == 0, rev)
           .when(rev == 0, F.lit(0.0))
           .otherwise(F.try_divide(rev, inv.cast("double"))))
    return F.round(raw.cast("double"), 0)


def days_until(stay_date: str, as_of: dt.date) -> Column:
    """Signed days from the as-of date to the stay date (negative for past stays)."""
    return F.datediff(F.col(stay_date), F.lit(as_of))


def nightly_rate(total_price: str = "total_price", room_count: str = "room_count",
                 night: str = "night") -> Column:
    """Room rate per night: price / (rooms * nights), or price / rooms for day use."""
    rooms = F.col(room_count).cast("double")
    nights = F.col(night)
    return (F.when(nights > 0, F.try_divide(F.col(total_price), rooms * nights))
            .otherwise(F.try_divide(F.col(total_price), rooms)))


def revenue_share(total_price: str = "total_price", room_count: str = "room_count",
                  night: str = "night") -> Column:
    """Price / (rooms * nights); NULL when that divisor is 0 or NULL."""
    return F.try_divide(F.col(total_price), F.col(room_count).cast("double") * F.col(night))
