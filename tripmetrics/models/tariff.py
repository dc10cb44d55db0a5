"""Monthly tariff estimation from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.functions.times import month_label
from tripmetrics.models.features import MAX_MILES
from tripmetrics.operators.cleaning import VALID_DURATION_MINUTES
from tripmetrics.operators.totals import aggregate_trips

# Relative tolerance: a fraction of variance this small is indistinguishable from rounding error and treated as zero.
_EPSILON = 1e-12


def fit_monthly_tariffs(trips: DataFrame) -> DataFrame:
    """Return the least-squares base fare, per-mile rate and per-minute rate for each pickup month, with the RMSE.

    With two predictors the fit has a closed-form solution in the covariances, so all months are fitted in one pass.
    Months without a unique solution get nulls.
    """
    valid_trips = trips.filter(
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= MAX_MILES)
        & F.col("trip_duration_minutes").between(*VALID_DURATION_MINUTES)
    )
    source_cols = {
        "d": "trip_distance",
        "t": "trip_duration_minutes",
        "f": "fare_amount",
    }
    values = {
        symbol: F.col(name).cast("double") for symbol, name in source_cols.items()
    }
    pairs = ("dd", "dt", "tt", "df", "tf", "ff")
    moments = aggregate_trips(
        valid_trips,
        "month_start",
        varied=(F.min(values["d"]) < F.max(values["d"]))
        & (F.min(values["t"]) < F.max(values["t"])),
        **{f"mean_{symbol}": F.avg(value) for symbol, value in values.items()},
        **{pair: F.covar_pop(values[pair[0]], values[pair[1]]) for pair in pairs},
    )

    var_d, cov_dt, var_t, cov_df, cov_tf, var_f = map(F.col, pairs)
    determinant = var_d * var_t - cov_dt * cov_dt
    is_full_rank = F.col("varied") & (determinant > _EPSILON * var_d * var_t)
    fitted = moments.withColumns(
        {
            "per_mile": F.when(
                is_full_rank, (cov_df * var_t - cov_tf * cov_dt) / determinant
            ),
            "per_minute": F.when(
                is_full_rank, (cov_tf * var_d - cov_df * cov_dt) / determinant
            ),
        }
    )

    per_mile = F.col("per_mile")
    per_minute = F.col("per_minute")
    residual_var = var_f - per_mile * cov_df - per_minute * cov_tf
    return fitted.select(
        month_label("month_start").alias("year_month"),
        "trips",
        (
            F.col("mean_f") - per_mile * F.col("mean_d") - per_minute * F.col("mean_t")
        ).alias("base_fare"),
        per_mile,
        per_minute,
        F.when(residual_var <= _EPSILON * var_f, 0.0)
        .otherwise(F.sqrt(residual_var))
        .alias("rmse"),
    )
