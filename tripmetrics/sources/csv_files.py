"""Read daily CSV files as numbered lines so malformed lines can be identified and preserved verbatim.

Line 1 of each file is the header. A data line is well-formed if it has the sixteen comma-separated source
fields, each optionally double-quoted and either empty or in the strict format for its type. Spark's CSV
reader is more permissive: it would accept ``NaN`` or ``1e3`` as a fare.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmetrics.operators.joins import join_lookup
from tripmetrics.schemas import AMOUNT, MONEY_COLUMNS, SOURCE_COLUMNS, TIMESTAMP
from tripmetrics.session import checkpoint

CSV_COLUMNS = (
    SOURCE_COLUMNS
    | {"passenger_count": "int"}
    | dict.fromkeys(("trip_distance", *MONEY_COLUMNS), AMOUNT)
)

_FIELD_PATTERNS = {
    "int": "[0-9]{1,9}",
    "bigint": "[0-9]{1,9}",
    AMOUNT: r"-?[0-9]{1,8}(?:\.[0-9]{1,2})?",
    TIMESTAMP: "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
_LINE_PATTERN = ",".join(
    '(?>{0}|"{0}"|""|)'.format(_FIELD_PATTERNS[dtype]) for dtype in CSV_COLUMNS.values()
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line_text`` from the files at ``path``, a directory or glob.

    Large files are split into blocks across tasks. A first pass counts the lines in each block. A line's
    number is then its position within its block plus the line count of all preceding blocks.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    lines = checkpoint(lines)
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        F.zeroifnull(F.sum("lines").over(preceding_blocks)) + 1 - F.col("first_place")
    )
    block_stats = lines.groupBy(*block_keys).agg(
        F.count("*").alias("lines"), F.min("place").alias("first_place")
    )
    block_offsets = checkpoint(block_stats.select(*block_keys, offset.alias("shift")))
    return join_lookup(
        lines, block_offsets, block_keys, "inner", spread_by="place"
    ).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines, adding ``well_formed`` and sixteen typed fields that are valid only when it is true."""
    line_text = F.col("line_text")
    tokens = F.when(
        line_text.rlike(rf"\A{_LINE_PATTERN}\z"),
        F.split(F.replace(line_text, F.lit('"')), ","),
    )
    # The generator blocks predicate pushdown. Without it, every filter on a field would
    # re-evaluate the regex match and split.
    parsed_fields = F.inline(F.transform(F.array(tokens), _cast_fields))
    return lines.filter(F.col("line_no") != 1).select(*lines.columns, parsed_fields)


def check_files(lines: DataFrame) -> DataFrame:
    """Count data lines, malformed lines and duplicate well-formed lines per file as a pre-load check."""
    is_malformed = ~F.col("well_formed")
    line_counts = (
        parse_lines(lines)
        .groupBy(
            "file_name", F.when(F.col("well_formed"), F.col("line_text")).alias("text")
        )
        .agg(
            F.count("*").alias("lines"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_malformed"),
        )
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.lit(0).alias("lines")
    )
    return (
        line_counts.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("data_lines"),
            F.sum(F.when(F.isnull("text"), F.col("lines")).otherwise(0)).alias(
                "malformed_lines"
            ),
            F.min("first_malformed").alias("first_malformed"),
            F.sum(F.when(F.isnotnull("text"), F.col("lines") - 1).otherwise(0)).alias(
                "repeated_lines"
            ),
        )
    )


def _cast_fields(pieces: Column) -> Column:
    """Cast a split line to a struct of typed fields. A timestamp can match the pattern and still be invalid."""
    fields, well_formed = [], pieces.isNotNull()
    for index, (name, dtype) in enumerate(CSV_COLUMNS.items()):
        is_empty = pieces[index] == ""
        value = F.when(~is_empty, pieces[index].try_cast(dtype))
        fields.append(value.alias(name))
        if dtype == TIMESTAMP:
            well_formed &= is_empty | value.isNotNull()
    return F.struct(well_formed.alias("well_formed"), *fields)
