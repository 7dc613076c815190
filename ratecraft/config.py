"""Run parameters of the pricing jobs.

Everything a pricing run depends on besides its input tables lives in one frozen
``PricingConfig``: the as-of date (the run's "today"), the
week-old look-back, the number of demand tiers, the index weights and the price
blend. Operators take the config (or the single values they need) as arguments
and never read the clock, so a run is reproducible for any past date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# As-of date of the bundled sample portfolio; production runs pass their run date.
DEFAULT_AS_OF = dt.date(2024, 7, 1)

# Category that marks the rated (pricing) room type, matched exactly (case and blanks count).
MASTER_ROOM = "master_room"
# Category of pseudo room types that hold no-shows and never count as capacity.
NO_SHOW = "no_show"
# Reservation status that removes a reservation from occupancy, matched exactly.
CANCELED = "CANCELED"
# Special offer that marks a free stay, matched exactly.
COMPLIMENTARY = "Complimentary"
# Status written on every computed price record.
CALCULATED = "CALCULATED"

# Weights of the demand index, in the order the terms are added.
# Each entry is (term, weight); "s(x)" terms use the per-hotel min-max scaled feature,
# "new_cluster" and "daily_cagr" enter unscaled and "lead" is 1 / (s(days_prior) + 1).
INDEX_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("cf_adr_by_room", 0.2),
    ("adr_previous_year", 0.2),
    ("cf_occ", 0.3),
    ("revpar", 0.15),
    ("new_cluster", 0.2),
    ("cf_occ_previous_year", 0.2),
    ("cf_occ_previous_week", 0.05),
    ("no_rooms", 0.05),
    ("no_rooms_previous_year", 0.02),
    ("lead", 0.1),
    ("daily_cagr", 0.03),
)

# Features scaled per hotel before the index is built (holiday_power is scaled but unused).
SCALED_FEATURES: tuple[str, ...] = (
    "cf_adr_by_room",
    "cf_occ",
    "adr_previous_year",
    "cf_occ_previous_year",
    "no_rooms_previous_year",
    "cf_occ_previous_week",
    "revpar",
    "no_rooms",
    "holiday_power",
    "days_prior",
)

# Blended rate = base * 0.4 + max * 0.5 + min * 0.1.
BLEND_BASE, BLEND_MAX, BLEND_MIN = 0.4, 0.5, 0.1


@dataclass(frozen=True)
class DampBand:
    """Band that keeps a price index near its target (values outside are pulled back)."""

    target: float = 0.9
    low: float = 0.7
    high: float = 1.13
    pull_high: float = 0.45
    pull_low: float = 0.35


@dataclass(frozen=True)
class PricingConfig:
    """Parameters of one pricing run; defaults reproduce the production settings."""

    as_of: dt.date = DEFAULT_AS_OF
    lag_days: int = 8
    n_tiers: int = 3
    damp: DampBand = field(default_factory=DampBand)

    @property
    def year(self) -> int:
        """The pricing year: the calendar year of the as-of date."""
        return self.as_of.year

    @property
    def year_start(self) -> dt.date:
        return dt.date(self.year, 1, 1)

    @property
    def year_end(self) -> dt.date:
        return dt.date(self.year, 12, 31)

    @property
    def scope_start(self) -> dt.date:
        """First stay date of the demand scope: 1 January of the previous year."""
        return dt.date(self.year - 1, 1, 1)

    @property
    def calendar_start(self) -> dt.date:
        """First day of the event and stay calendar: it covers the previous year and the pricing year."""
        return self.scope_start

    @property
    def calendar_end(self) -> dt.date:
        return self.year_end

    @property
    def lagged_as_of(self) -> dt.date:
        """The as-of date of the week-old occupancy."""
        return self.as_of - dt.timedelta(days=self.lag_days)

    def at(self, as_of: dt.date | str) -> "PricingConfig":
        """The same settings for another as-of date."""
        return replace(self, as_of=to_date(as_of))


def to_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve(config: PricingConfig | None = None, as_of: dt.date | str | None = None) -> PricingConfig:
    """Combine an optional config with an optional as-of override."""
    cfg = config or PricingConfig()
    return cfg.at(as_of) if as_of is not None else cfg
