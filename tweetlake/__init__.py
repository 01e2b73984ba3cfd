"""tweetlake: a Spark-native archive of short public posts.

Loads daily CSV dumps of tweets into Parquet tables, splits them into tweet,
user, language and hashtag tables, and answers lookups, searches, random
picks, frequency reports and bulk changes with the DataFrame, SQL and
Structured Streaming APIs.  Every transformation takes and returns
DataFrames; only ``sources``, ``plans`` and ``streaming`` touch storage.
"""

__version__ = "0.1.0"
