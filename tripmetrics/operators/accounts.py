"""Revenue breakdown and refund reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.amounts import from_hundredths, to_hundredths, percentage
from tripmetrics.functions.times import month_label
from tripmetrics.operators.joins import join_lookup
from tripmetrics.operators.totals import aggregate_trips
from tripmetrics.schemas import EXTRA_CHARGE_COLUMNS, RIDE_KEY
from tripmetrics.session import checkpoint


def revenue_components(trips: DataFrame) -> DataFrame:
    """Break down each pickup month's revenue into fares, surcharges, tax, tips and tolls.

    Much of a trip's total consists of pass-through charges. The ``unitemised`` component is the difference
    between the totals and the itemised charges, so a month's components always sum to its revenue.
    """
    aggs = {
        name: F.coalesce(F.sum(to_hundredths(name)), F.lit(0))
        for name in ("fare_amount", *EXTRA_CHARGE_COLUMNS)
    }
    total, cents = F.col("total_sum"), F.col("cents")
    return (
        aggregate_trips(trips, "month_start", **aggs)
        .withColumn("unitemised", total - sum(map(F.col, aggs)))
        .unpivot(
            ["month_start", "total_sum"], [*aggs, "unitemised"], "component", "cents"
        )
        .select(
            month_label("month_start").alias("year_month"),
            "component",
            from_hundredths(cents).alias("amount"),
            percentage(cents, total, 15).alias("share_pct"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match each refund (a trip with a negative total) to the first charge for the same ride and amount.

    ``charges`` and ``refunds`` are counts per ride and absolute amount. ``status`` is ``no_charge`` if there
    is no matching charge, ``over_refunded`` if refunds outnumber charges, and ``matched`` otherwise.
    Only rides with a refund are aggregated.
    """
    join_keys = (*RIDE_KEY, "amount")
    is_refund = F.col("total_amount") < 0
    payments = trips.select(
        "trip_id", *RIDE_KEY, "total_amount", F.abs("total_amount").alias("amount")
    )
    refunds = checkpoint(payments.filter(is_refund))
    balances = checkpoint(
        join_lookup(
            payments,
            refunds.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            nulls_match=True,
        )
        .groupBy(*join_keys)
        .agg(
            F.min(F.when(~is_refund, F.col("trip_id"))).alias("charge_trip_id"),
            F.count_if(~is_refund).alias("charges"),
            F.count_if(is_refund).alias("refunds"),
        )
    )
    charges = F.col("charges")
    status = (
        F.when(charges == 0, "no_charge")
        .when(F.col("refunds") > charges, "over_refunded")
        .otherwise("matched")
    )
    return join_lookup(refunds, balances, join_keys, "inner", nulls_match=True).select(
        "trip_id",
        "pickup_datetime",
        "total_amount",
        "charge_trip_id",
        "charges",
        "refunds",
        status.alias("status"),
    )
