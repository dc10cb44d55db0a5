"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.session import new_temp_path


def pack_row(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(df["*"]).alias("row")


def unpack_with_results(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``result_cols``, replacing packed columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def materialise_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared temporary directory and read it back.

    For wide rows this is smaller than a checkpoint, and readers benefit from column pruning. Iterative algorithms
    also need it: a checkpoint inherits Spark's size estimate, which every join multiplies, so after several
    iterations the planner spends its time on numbers with millions of digits.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one or more numbers. Passing them as a string takes one JVM call at any length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the sorted values less than ``value`` using binary search. Both arguments should be cheap to evaluate."""

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_values, candidate - 1) < value, candidate).otherwise(
            acc
        )

    return F.aggregate(
        F.sequence(F.log2(F.size(sorted_values) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )
