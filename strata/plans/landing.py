"""Checks on landed files before they are loaded.

These work on the landing area as a table of lines (``file_name``,
``line_no``, ``line``), one row per physical line, so every check is a
per-file aggregate that runs in parallel over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import CSV_HEADER

# A field enclosed in quotes, from its opening quote at the start of a
# field to its closing quote before a comma or the line end ('""' inside
# stands for one quote).  An enclosed field left open runs to line end.
# Possessive loops step once per doubled quote, not once per character, so
# very long fields cannot exhaust the regex engine's stack.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+("(?=,|$)|$)'
# The first field of a record, enclosed or not.
FIRST_FIELD = r'^("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
# First-field spellings that stand for a missing user id.
NULL_FIELD_TEXTS = ["", "NULL", "null", '""']


def field_count(line) -> F.Column:
    """Fields in one CSV record: commas outside enclosed fields, plus one."""
    bare = F.regexp_replace(line, QUOTED_FIELD, "$1")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + F.lit(1)


def landing_validation(lines: DataFrame, loaded_names: DataFrame) -> DataFrame:
    """Per landed file: records, header check, bad field counts, repeated headers,
    records lacking a user id, and whether its name was already loaded.

    Each line is taken as one whole record.  ``loaded_names`` holds the
    ``source_file_name`` values of the raw table.
    """
    line, first = F.col("line"), F.col("line_no") == 1
    is_record = ~first
    per_file = lines.groupBy("file_name").agg(
        F.count_if(is_record).cast("bigint").alias("records"),
        F.max(F.when(first, line == F.lit(CSV_HEADER))).alias("header_ok"),
        F.count_if(is_record & (field_count(line) != 58)).cast("bigint").alias("bad_field_count"),
        F.count_if(is_record & (line == F.lit(CSV_HEADER))).cast("bigint").alias("mid_headers"),
        F.count_if(is_record & F.regexp_extract(line, FIRST_FIELD, 1).isin(*NULL_FIELD_TEXTS))
        .cast("bigint").alias("null_user_records"),
    )
    loaded = loaded_names.select(F.col("source_file_name").alias("file_name")).distinct() \
        .select("file_name", F.lit(True).alias("already"))
    return per_file.join(loaded, "file_name", "left").select(
        "file_name", "records", F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        "bad_field_count", "mid_headers", "null_user_records",
        F.coalesce(F.col("already"), F.lit(False)).alias("already_loaded"),
    )


def unloaded_files(files: DataFrame, lines: DataFrame, loaded_names: DataFrame) -> DataFrame:
    """Listed files whose name the raw table has not seen, with their record counts.

    Line 1 is skipped whatever it holds, so records are lines minus one.
    """
    loaded = loaded_names.select(F.col("source_file_name").alias("file_name")).distinct()
    new = files.join(loaded, "file_name", "left_anti")
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return new.join(counts, "file_name", "left").select(
        "file_name", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        F.greatest(F.coalesce(F.col("n"), F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("records"),
    )
