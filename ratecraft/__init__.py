"""ratecraft: room-pricing analytics for portfolios of lodging properties, on Spark.

From booking snapshots, reservations, rate cards and event calendars it computes
daily occupancy, ADR and RevPAR, groups stay dates into demand tiers and
publishes bounded, event-adjusted room prices with a versioned history, for
every hotel of a portfolio in one distributed run. See ``ratecraft.jobs`` for
the job entry points.
"""

__version__ = "0.1.0"
