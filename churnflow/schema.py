"""Event data model: wire schema, stored layout and the page vocabulary.

An event travels as a JSON object with camelCase field names and is stored with
lower-case column names in a Parquet table partitioned by ``part_date``. The
schema is declared once here; the table DDL, the JSON decoder and the encoder
are all derived from it.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# (wire name, stored name, Spark type) of the 18 event fields, in stored order.
EVENT_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("ts", "ts", T.LongType()),
    ("userId", "userid", T.StringType()),
    ("sessionId", "sessionid", T.IntegerType()),
    ("page", "page", T.StringType()),
    ("itemInSession", "iteminsession", T.IntegerType()),
    ("auth", "auth", T.StringType()),
    ("method", "method", T.StringType()),
    ("status", "status", T.StringType()),
    ("level", "level", T.StringType()),
    ("location", "location", T.StringType()),
    ("userAgent", "useragent", T.StringType()),
    ("lastName", "lastname", T.StringType()),
    ("firstName", "firstname", T.StringType()),
    ("registration", "registration", T.LongType()),
    ("gender", "gender", T.StringType()),
    ("artist", "artist", T.StringType()),
    ("song", "song", T.StringType()),
    ("length", "length", T.DoubleType()),
]

WIRE_NAMES = [w for w, _, _ in EVENT_FIELDS]
EVENT_COLUMNS = [s for _, s, _ in EVENT_FIELDS]
PARTITION_COLUMN = "part_date"
#: Second partition column of the stored table: the append or micro-batch that wrote the row.
LOAD_COLUMN = "load_id"
TABLE_COLUMNS = EVENT_COLUMNS + [PARTITION_COLUMN]

# Schema of one JSON message, as published on the topic.
WIRE_SCHEMA = T.StructType([T.StructField(w, t, True) for w, _, t in EVENT_FIELDS])

# Schema of the 18 stored event columns, and of the table with its partition column.
EVENT_SCHEMA = T.StructType([T.StructField(s, t, True) for _, s, t in EVENT_FIELDS])
TABLE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.StringType(), True)]
)
STORED_SCHEMA = T.StructType(TABLE_SCHEMA.fields + [T.StructField(LOAD_COLUMN, T.StringType(), True)])

# Raw records as delivered by the message topic.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("msg_time", T.TimestampType(), True),
    ]
)

NUMERIC_EVENT_COLUMNS = ["ts", "iteminsession", "registration", "length"]
CATEGORICAL_EVENT_COLUMNS = [
    "page", "auth", "method", "status", "level", "location", "useragent",
    "lastname", "firstname", "gender", "artist", "song",
]

# The page that confirms a cancellation, and the page that starts one.
CHURN_PAGE = "Cancellation Confirmation"
CANCEL_PAGE = "Cancel"

# The fifteen pages whose daily use describes a user's behaviour.
FEATURE_PAGES = [
    "About", "Add Friend", "Add to Playlist", "Downgrade", "Error", "Help", "Home",
    "Logout", "NextSong", "Roll Advert", "Save Settings", "Settings", "Thumbs Down",
    "Thumbs Up", "Upgrade",
]

DAY_MS = 86_400_000

_NON_WORD = re.compile(r"\W", re.UNICODE)


def page_token(page: str) -> str:
    """Page name with non-word characters removed, as used in column names."""
    return _NON_WORD.sub("", page)


def check_feature_pages(pages: list[str]) -> list[str]:
    """Validate a feature page list: no cancel pages, no colliding column names."""
    pages = list(pages)
    bad = [p for p in pages if p in (CHURN_PAGE, CANCEL_PAGE)]
    if bad:
        raise ValueError(f"cancel pages cannot be features: {bad}")
    tokens = [page_token(p) for p in pages]
    if len(set(tokens)) != len(tokens) or any(not t for t in tokens):
        raise ValueError(f"feature pages give colliding or empty column names: {pages}")
    return pages
