"""Column expressions and stop words for text processing."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he in is it its not of on or she that the their there
    they this to was we were which will with you
    aber als am auch auf aus bei das dem den der des die ein eine einen er es für im in ist mit nach nicht oder sich
    sie sind und von war wie zu
    à au avec ce dans de des du elle en est et il la le les mais ne nous ou par pas pour que qui se sont sur un une
    al como con de del el en es la las lo los más no para pero por que se son su un una y
    """.split())


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
