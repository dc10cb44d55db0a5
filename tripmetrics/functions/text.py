"""Name comparison and numeric code parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches anything but printable ASCII, accents and ordinary cased letters. The collation would conflate or ignore
# many of these characters: full-width letters, ligatures, non-ASCII digits and invisible marks.
_SPECIAL_CHAR_PATTERN = r"(?![\x20-\x7E]|[\p{LC}\p{Mn}&&[\x00-\u1FFF]])(?s:.)"


def collation_key(name: Column | str) -> Column:
    """Return a comparison and grouping key that ignores only case, accents and trailing spaces."""

    def escape(character: Column) -> Column:
        escape_sequence = F.format_string("\ufffd%d;", F.ascii(F.lower(character)))
        return F.when(
            character.rlike(_SPECIAL_CHAR_PATTERN), escape_sequence
        ).otherwise(character)

    escaped = F.array_join(
        F.transform(F.regexp_extract_all(name, F.lit("(?s)."), 0), escape), ""
    )
    name_col = F.col(name) if isinstance(name, str) else name
    return F.collate(
        F.when(name_col.rlike(_SPECIAL_CHAR_PATTERN), escaped).otherwise(name_col),
        "UNICODE_CI_AI_RTRIM",
    )


def matches_name(name: Column | str, expected: str) -> Column:
    """Check whether a name equals ``expected``, ignoring case, accents and trailing spaces."""
    return collation_key(name) == collation_key(F.lit(expected))


def parse_code(text: Column | str) -> Column:
    """Parse a numeric code such as ``2``, ``002``, ``2.0`` or `` 2 ``, returning null for any other text."""
    digits = F.regexp_extract(text, r"\A *([0-9]{1,18})(?:\.0)? *\z", 1)
    return digits.try_cast("bigint")
