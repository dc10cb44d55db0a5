"""Primary key and NOT NULL validation for trips imported from another system."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.operators.joins import broadcast_limit, fits_broadcast, join_lookup
from tripmetrics.schemas import REQUIRED_COLUMNS
from tripmetrics.session import checkpoint, checkpoint_with_metrics, new_temp_path

# Status of an id that occurs once in the batch and is not yet stored. Any other status is a rejection reason.
_ID_AVAILABLE = "free"

# Candidate id range widths, as the number of low bits that vary within a range. The last gives at most two ranges.
_RANGE_BITS = (10, 14, 18, 26, 63)
_RANGE_BYTES = 32


def validate_import(
    incoming: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Validate ``incoming`` trips against ``existing`` ones and return the accepted and rejected rows.

    Rejected rows have a ``reason`` of ``required``, ``id_in_use`` or ``id_repeated``; if there are none, the
    second result is ``None``. Complete rows that share an unused id are deduplicated by latest ``updated_at``.
    The check shuffles only ids, so a fully valid batch is returned unchanged. A batch with violations is
    rescanned only for the statuses it contains.
    """
    is_complete = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in (*REQUIRED_COLUMNS, "passenger_count")
        )
    )
    key = F.when(is_complete, F.col("trip_id")).alias("key")
    id_count = F.col("copies")
    ids = incoming.select(key, F.lit(False).alias("is_stored")).union(
        existing.select("trip_id", F.lit(True))
    )
    reason = (
        F.when(F.isnull("key"), "required")
        .when(F.col("in_use"), "id_in_use")
        .when(id_count > 1, "id_repeated")
    )
    key_statuses, metrics = checkpoint_with_metrics(
        ids.groupBy("key")
        .agg(
            F.count_if(~F.col("is_stored")).alias("copies"),
            F.max("is_stored").alias("in_use"),
        )
        .filter(id_count > 0)
        .select("key", reason.otherwise(_ID_AVAILABLE).alias("reason")),
        found=F.collect_set("reason"),
    )
    observed_statuses = set(metrics["found"])
    if observed_statuses <= {_ID_AVAILABLE}:
        return incoming, None

    if len(observed_id_statuses := observed_statuses - {"required"}) > 1:
        classified = _with_rejection_reason(
            incoming, key, key_statuses.filter(F.isnotnull("key"))
        )
    else:
        # All ids have the same status (e.g. a replayed batch), so no lookup join is needed.
        (shared_status,) = observed_id_statuses or observed_statuses
        classified = incoming.withColumn(
            "reason", F.when(is_complete, shared_status).otherwise("required")
        )

    def filter_by_status(*statuses: str) -> DataFrame:
        """Return the rows with any of ``statuses``. Spark skips the scan if none of them was observed."""
        return classified.filter(
            F.col("reason").isin(
                [status for status in statuses if status in observed_statuses]
            )
        )

    accepted = filter_by_status(_ID_AVAILABLE)
    rejected = filter_by_status("required", "id_in_use")
    if "id_repeated" in observed_statuses:
        duplicates = checkpoint(filter_by_status("id_repeated"))
        latest = F.max(
            F.struct("updated_at", F.struct(*classified.columns).alias("row"))
        ).alias("latest")
        deduplicated = checkpoint(
            duplicates.groupBy("trip_id").agg(latest).select("latest.row.*")
        )
        accepted = accepted.union(deduplicated)
        rejected = rejected.union(duplicates.exceptAll(deduplicated))
    return (
        accepted.drop("reason").repartitionByRange("pickup_datetime", "trip_id"),
        rejected,
    )


def _with_rejection_reason(
    incoming: DataFrame, key: Column, key_statuses: DataFrame
) -> DataFrame:
    """The ``delivered`` rows, each with the verdict on its ``key`` as ``reason``. A row without a key is incomplete.

    A delivery that overlaps the store has too many faulty ids to broadcast. So each range of ids has a usual
    verdict, and only the exceptions are listed. If even those are too many, the rows are shuffled to meet them,
    and written down so that this happens only once, however often they are read.
    """
    id_range = _id_range(key_statuses)
    in_use_margin = F.count_if(F.col("reason") == "id_in_use") - F.count_if(
        F.col("reason") == _ID_AVAILABLE
    )
    ranges = key_statuses.groupBy(id_range.alias("taken_range")).agg(
        in_use_margin.alias("lead")
    )
    in_use_ranges = F.broadcast(
        checkpoint(ranges.filter("lead > 0").select("taken_range"))
    )
    default = (
        F.when(F.isnull("key"), "required")
        .when(F.isnull("taken_range"), _ID_AVAILABLE)
        .otherwise("id_in_use")
    )

    def join_in_use_ranges(df: DataFrame) -> DataFrame:
        return df.join(in_use_ranges, id_range == F.col("taken_range"), "left")

    exceptions = checkpoint(
        join_in_use_ranges(key_statuses)
        .filter(F.col("reason") != default)
        .select("key", "reason")
    )
    keyed = incoming.select("*", key, F.xxhash64("*").alias("digest"))
    joined = join_in_use_ranges(
        join_lookup(keyed, exceptions, ["key"], spread_by="digest")
    )
    classified = joined.select(
        *incoming.columns, F.coalesce("reason", default).alias("reason")
    )
    if fits_broadcast(exceptions):
        return classified
    temp_path = new_temp_path(classified.sparkSession, "judged")
    classified.write.parquet(temp_path, compression="zstd")
    return classified.sparkSession.read.schema(classified.schema).parquet(temp_path)


def _id_range(key_statuses: DataFrame) -> Column:
    """Bucket ``key`` into the narrowest id ranges for which all ranges in ``key_statuses`` fit in a broadcast."""
    *candidates, widest = (F.shiftright("key", bits) for bits in _RANGE_BITS)
    counts = key_statuses.agg(
        *(F.approx_count_distinct(id_range, 0.1) for id_range in candidates)
    ).first()
    max_ranges = broadcast_limit(key_statuses.sparkSession) // _RANGE_BYTES
    return next(
        (
            id_range
            for id_range, count in zip(candidates, counts)
            if count <= max_ranges
        ),
        widest,
    )
