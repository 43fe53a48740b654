"""The pin record: its contract, its served form and the placeholder strings.

A pin record has eleven fields. Producers send them in *contract order*; the
keyed serving table keeps them in *served order*, with ``index`` renamed to
``id_index``. Two fields are integers, the other nine are free text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of an intake record, in the order producers send them.
CONTRACT_FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Fields that hold integers; every other contract field is a string.
INT_FIELDS = ("index", "downloaded")
STRING_FIELDS = tuple(f for f in CONTRACT_FIELDS if f not in INT_FIELDS)

KEY = "id_index"

# Column order of the keyed serving table.
SERVED_COLUMNS = (
    "id_index",
    "title",
    "category",
    "unique_id",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# The served columns other than the key, in served order.
VALUE_COLUMNS = SERVED_COLUMNS[1:]

SERVED_STRING_COLUMNS = tuple(c for c in SERVED_COLUMNS if c not in ("id_index", "downloaded"))

SERVED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in ("id_index", "downloaded") else T.StringType(), True)
        for c in SERVED_COLUMNS
    ]
)

SERVED_DDL = ", ".join(
    f"{c} {'int' if c in ('id_index', 'downloaded') else 'string'}" for c in SERVED_COLUMNS
)

# Placeholder strings that upstream producers write when a value is unknown,
# each with the field it was meant for. Cleaning turns every exact occurrence
# into NULL, in any string column.
MARKER_HOME = {
    "Image src error.": "image_src",
    "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e": "tag_list",
    "User Info Error": "follower_count",
    "No description available Story format": "description",
    "No Title Data Available": "title",
}
MARKERS = tuple(MARKER_HOME)



def contract_name(column: str) -> str:
    """Contract field name of a served column."""
    return "index" if column == KEY else column


# The Kafka message layout that stream and batch topic sources return.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
