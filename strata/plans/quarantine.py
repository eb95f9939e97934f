"""Tell sound landed records from broken ones, one line at a time.

Each line of a landed file (``file_name``, ``line_no``, ``line``) counts as a
record of its own, so a quote left open ends with its line and can't swallow
the records after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import CSV_HEADER, PROFILE_COLUMNS
from strata.sources.landing import NULL_TOKENS

# A comma and the field after it.  A field that opens with a quote is enclosed
# up to the next lone quote, or to the end of the line if there is none.
COMMA_AND_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?+|[^,]*+)'
# A whole field whose opening quote is never closed.
OPEN_FIELD = r'\A"[^"]*+(?:""[^"]*+)*+\z'
# An enclosed field: its content, and whatever follows the closing quote.
ENCLOSED_FIELD = r'\A"([^"]*+(?:""[^"]*+)*+)"((?s:.*+))\z'


def record_fields(line: Column) -> Column:
    """The fields of one record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(COMMA_AND_FIELD), 1)


def field_value(field: Column) -> Column:
    """A field's value: NULL if it is empty or a bare NULL token; an enclosed token is text."""
    enclosed = field.startswith('"')
    content = F.concat(
        F.replace(F.regexp_extract(field, ENCLOSED_FIELD, 1), F.lit('""'), F.lit('"')), F.regexp_extract(field, ENCLOSED_FIELD, 2)
    )
    return F.when(enclosed, F.nullif(content, F.lit(""))).when(~field.isin("", *NULL_TOKENS), field)


def record_problems(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``reason``, why a line can't be loaded; NULL for sound records.

    ``first_line``: line 1 is not the header, so a load would skip a record.
    ``header``: the header again, further down.  ``malformed``: not one field for
    each column, or a quote left open.  The header on line 1 is left out.
    """
    line, first = F.col("line"), F.col("line_no") == 1
    is_header = line.eqNullSafe(F.lit(CSV_HEADER))
    fields = F.col("fields")
    # Only the last field can be open, since an open one takes the rest of the line.
    sound = (F.size(fields) == len(PROFILE_COLUMNS)) & ~F.element_at(fields, -1).rlike(OPEN_FIELD)
    reason = (
        F.when(first, F.lit("first_line")).when(is_header, F.lit("header")).when(~F.coalesce(sound, F.lit(False)), F.lit("malformed"))
    )
    return lines.where(~(first & is_header)).withColumn("fields", record_fields(line)).withColumn("reason", reason)


def sound_records(problems: DataFrame) -> DataFrame:
    """The records without a reason as ``file_name`` and the profile columns."""
    values = [field_value(F.col("fields")[i]).alias(name) for i, name in enumerate(PROFILE_COLUMNS)]
    return problems.where("reason is null").select("file_name", *values)
