"""Run configuration: derived dates and as-of overrides."""

import datetime as dt

from ratecraft.config import INDEX_WEIGHTS, PricingConfig, resolve, to_date


def test_derived_dates():
    cfg = PricingConfig(as_of=dt.date(2024, 7, 1))
    assert (cfg.year, cfg.year_start, cfg.year_end) == (2024, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert cfg.scope_start == dt.date(2023, 1, 1)
    assert cfg.lagged_as_of == dt.date(2024, 6, 23)


def test_as_of_override_keeps_other_settings():
    cfg = PricingConfig(lag_days=3, n_tiers=4)
    moved = resolve(cfg, "2024-05-06")
    assert (moved.as_of, moved.lag_days, moved.n_tiers) == (dt.date(2024, 5, 6), 3, 4)
    assert resolve(None, None) == PricingConfig()
    assert to_date(dt.datetime(2024, 1, 2, 3)) == dt.date(2024, 1, 2)


def test_index_weights_sum():
    assert abs(sum(w for _, w in INDEX_WEIGHTS) - 1.5) < 1e-12
    assert [n for n, _ in INDEX_WEIGHTS][:3] == ["cf_adr_by_room", "adr_previous_year", "cf_occ"]
