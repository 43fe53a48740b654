"""The cleaning shared by the batch and the streaming path.

Every record, whichever way it arrives, goes through :func:`clean_text`:
parse the JSON text once, read the eleven fields by exact name, null the
placeholder strings, rename ``index`` to ``id_index`` and keep both integer
fields only when they fit in 32 bits. It is one projection: no shuffle, no
Python, and it works the same on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.records import text_columns, utf8_text, with_text_record


def _records(df: DataFrame, text: Column | str, keep: tuple[str, ...], null_placeholders: bool) -> DataFrame:
    text = F.col(text) if isinstance(text, str) else text
    staged = with_text_record(df, text, keep)
    return staged.select(*keep, *text_columns(F.col("_record"), null_placeholders))


def clean_text(df: DataFrame, text: Column | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` followed by the eleven cleaned served columns read from
    the JSON text in ``text``. One output row per input row: text that is not
    one JSON object with unique names gives NULL fields."""
    return _records(df, text, tuple(keep), True)


def parse_text(df: DataFrame, text: Column | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`clean_text` but before placeholders are nulled."""
    return _records(df, text, tuple(keep), False)


def clean_messages(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Clean topic messages (Kafka layout: binary ``value``)."""
    return clean_text(messages, utf8_text(F.col("value")), keep)


def parse_messages(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Topic messages read with the cleaning field rules, placeholders kept."""
    return parse_text(messages, utf8_text(F.col("value")), keep)
