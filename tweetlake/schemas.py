"""Column lists and schemas of the archive's tables and results."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored wide table, in the order the landing CSV binds its fields.
WIDE_COLUMNS = [
    ("row_id", T.LongType()),
    ("user_id", T.LongType()),
    ("username", T.StringType()),
    ("account_desc", T.StringType()),
    ("location", T.StringType()),
    ("n_following", T.LongType()),
    ("n_followers", T.LongType()),
    ("n_total_tweets", T.LongType()),
    ("user_created_at", T.TimestampType()),
    ("tweet_id", T.LongType()),
    ("created_at", T.TimestampType()),
    ("retweet_count", T.LongType()),
    ("text", T.StringType()),
    ("hashtags", T.StringType()),
    ("language", T.StringType()),
    ("coordinates", T.StringType()),
    ("favourite_count", T.LongType()),
    ("extracted_at", T.TimestampType()),
]
WIDE_NAMES = [name for name, _ in WIDE_COLUMNS]
WIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WIDE_COLUMNS])

# Header names of the landing CSV dumps, in file order (the first is unnamed).
RAW_NAMES = [
    "_c0", "userid", "username", "acctdesc", "location", "following", "followers",
    "totaltweets", "usercreatedts", "tweetid", "tweetcreatedts", "retweetcount",
    "text", "hashtags", "language", "coordinates", "favorite_count", "extractedts",
]
RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_NAMES])

# Fields a landing record must carry, converted, to be loaded.
REQUIRED_NAMES = [
    "row_id", "user_id", "username", "user_created_at", "tweet_id", "created_at",
    "retweet_count", "hashtags", "extracted_at",
]

# The tweets table: one tweet per row.
TWEET_NAMES = [
    "tweet_id", "created_at", "user_id", "location", "language", "retweet_count",
    "favourite_count", "text", "hashtags", "coordinates", "extracted_at",
]

# The users table: one profile snapshot per row.
PROFILE_NAMES = [
    "user_id", "user_created_at", "username", "account_desc", "n_following",
    "n_followers", "n_total_tweets",
]
USER_NAMES = PROFILE_NAMES + ["observed_at"]

_TYPES = {name: kind.simpleString() for name, kind in WIDE_COLUMNS} | {"observed_at": "timestamp"}
TWEETS = ", ".join(f"{name} {_TYPES[name]}" for name in TWEET_NAMES)
USERS = ", ".join(f"{name} {_TYPES[name]}" for name in USER_NAMES)

# Result shapes of the lookup API.
BRIEF_NAMES = ["id", "text", "user"]
DETAIL_NAMES = ["tweet_id", "user_id", "text", "posted_time", "language"]

DETAIL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
