"""Declared schemas of every table the package reads or writes.

Readers always pass these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_LIST = ArrayType(LongType(), containsNull=True)

SNAPSHOTS = StructType(
    [
        StructField("load_id", LongType()),
        StructField("account_id", LongType()),
        StructField("followers", ID_LIST),
        StructField("friends", ID_LIST),
        StructField("added_dt", TimestampType()),
    ]
)

ACCOUNTS = StructType(
    [
        StructField("id", LongType()),
        StructField("screen_name", StringType()),
        StructField("account_name", StringType()),
        StructField("added_dt", TimestampType()),
        StructField("updated_dt", TimestampType()),
    ]
)

ID_PAGES = StructType(
    [
        StructField("screen_name", StringType()),
        StructField("added_dt", StringType()),
        StructField("page", IntegerType()),
        StructField("is_last", BooleanType()),
        StructField("ids", ID_LIST),
    ]
)

PROFILES = StructType(
    [
        StructField("id", LongType()),
        StructField("screen_name", StringType()),
        StructField("observed_dt", StringType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("protected", BooleanType()),
    ]
)

FRIEND_PROFILES = StructType(
    [
        StructField("screen_name", StringType()),
        StructField("observed_dt", StringType()),
        StructField(
            "users",
            ArrayType(
                StructType(
                    [
                        StructField("id", LongType()),
                        StructField("screen_name", StringType()),
                    ]
                )
            ),
        ),
    ]
)

RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("arrived_dt", TimestampType()),
        StructField("kind", StringType()),
        StructField("body", StringType()),
    ]
)

CHANGES = StructType(
    [
        StructField("account_id", LongType()),
        StructField("relation", StringType()),
        StructField("subject_id", LongType()),
        StructField("verb", StringType()),
        StructField("object_id", LongType()),
        StructField("event_start_dt", TimestampType()),
        StructField("event_end_dt", TimestampType()),
    ]
)

CHANGE_COLUMNS = [f.name for f in CHANGES.fields]
EVENT_COLUMNS = ["subject_id", "verb", "object_id", "event_start_dt", "event_end_dt"]

# Tables the package knows how to read, by name.
TABLES = {
    "snapshots": SNAPSHOTS,
    "accounts": ACCOUNTS,
    "follower_pages": ID_PAGES,
    "friend_pages": ID_PAGES,
    "profiles": PROFILES,
    "friend_profiles": FRIEND_PROFILES,
    "responses": RESPONSES,
}

# Domains declared by the stored schema.
VERBS = ("follow", "unfollow")
RELATIONS = ("follower", "friend")
SCREEN_NAME_MAX = 128
ACCOUNT_NAME_MAX = 256

__all__ = [
    "ACCOUNTS",
    "ACCOUNT_NAME_MAX",
    "CHANGES",
    "CHANGE_COLUMNS",
    "EVENT_COLUMNS",
    "FRIEND_PROFILES",
    "ID_LIST",
    "ID_PAGES",
    "PROFILES",
    "RELATIONS",
    "RESPONSES",
    "SCREEN_NAME_MAX",
    "SNAPSHOTS",
    "TABLES",
    "VERBS",
]
