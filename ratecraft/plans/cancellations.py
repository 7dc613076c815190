"""How likely each reservation is to be cancelled, learned from those whose arrival date has passed.

Rooms on the books can be discounted by this risk before they are priced. The risk rests only on what is
known at booking: time to arrival, length of stay, rooms, price, hotel, special offer and room category.
Ids of the reservation and its records play no part, so like reservations carry like risks.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.config import CANCELED, PricingConfig
from ratecraft.session import materialise

NUMBERS = ("lead_days", "stay_nights", "rooms", "price", "guest_nights")
KINDS = ("hotel_id", "special_offer", "category")
# Reservations of the average risk that are added to each hotel, offer and category.
PRIOR_WEIGHT = 20.0
RISK_COLUMNS = ("booking_id", "hotel_id", "arrival_date", "room_count", "arrived", "cancelled", "cancel_risk")


def known_at_booking(bookings: DataFrame, guests: DataFrame, prices: DataFrame, facilities: DataFrame,
                     links: DataFrame, room_types: DataFrame) -> DataFrame:
    """One row per reservation; of several guests, prices, offers or rooms the greatest value counts."""
    rooms = links.join(room_types.select(F.col("id").alias("hotel_booking_room_type_id"), "category"),
                       "hotel_booking_room_type_id")
    out = bookings.select(
        F.col("id").alias("booking_id"), "hotel_id", "arrival_date", "room_count", "status",
        F.datediff("arrival_date", F.to_date("created_date")).alias("lead_days"),
        F.datediff("departure_date", "arrival_date").alias("stay_nights"), F.col("room_count").alias("rooms"))
    for records, column, name in ((guests, "night", "guest_nights"), (prices, "total_price", "price"),
                                  (facilities, "special_offer", "special_offer"), (rooms, "category", "category")):
        greatest = records.groupBy(F.col("hotel_booking_id").alias("booking_id")).agg(F.max(column).alias(name))
        out = out.join(greatest, "booking_id", "left")
    return out


def cancellation_risk(known: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Each reservation with its cancellation risk, between 0 and 1.

    A logistic regression on the numbers (in logarithms, a missing one marked as such) and on the smoothed
    cancelled share of the hotel, offer and category. Where all past reservations or none were cancelled the
    risk is 1 or 0; without past reservations it is NULL.
    """
    judged = known.withColumns({"arrived": F.col("arrival_date") < F.lit(cfg.as_of),
                                "cancelled": F.col("status").eqNullSafe(F.lit(CANCELED))})
    judged = materialise(judged, "reservations")
    past = judged.filter("arrived")
    share = past.agg(F.avg(F.col("cancelled").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return judged.withColumn("cancel_risk", F.lit(share).cast("double")).select(*RISK_COLUMNS)

    features = []
    for name in NUMBERS:
        value = F.col(name).cast("double")
        judged = judged.withColumns({
            f"_{name}": F.coalesce(F.signum(value) * F.log1p(F.least(F.abs(value), F.lit(1e12))), F.lit(0.0)),
            f"_no_{name}": value.isNull().cast("double")})
        features += [f"_{name}", f"_no_{name}"]
    for name in KINDS:
        smoothed = (F.sum(F.col("cancelled").cast("double")) + PRIOR_WEIGHT * share) / (F.count(F.lit(1)) + PRIOR_WEIGHT)
        rates = past.filter(F.col(name).isNotNull()).groupBy(name).agg(smoothed.alias("_rate"))
        rate = F.coalesce("_rate", F.lit(share))
        judged = judged.join(rates, name, "left").withColumns({
            f"_{name}": F.log(rate / (1 - rate)), f"_no_{name}": F.col(name).isNull().cast("double")}).drop("_rate")
        features += [f"_{name}", f"_no_{name}"]

    rows = materialise(VectorAssembler(inputCols=features, outputCol="_features").transform(
        judged.withColumn("_label", F.col("cancelled").cast("double"))).select(
        *RISK_COLUMNS[:-1], "_label", "_features"), "reservation-features")
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-4, maxIter=200).fit(
        rows.filter("arrived"))
    return model.transform(rows).withColumn("cancel_risk", vector_to_array("probability")[1]).select(*RISK_COLUMNS)
