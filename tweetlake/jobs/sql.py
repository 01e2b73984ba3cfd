"""SQL fragments that state the conversion and request rules portably, for the reference SQL of jobs."""

from __future__ import annotations

from tweetlake.schemas import RAW_NAMES, REQUIRED_NAMES, WIDE_COLUMNS

_BLANKS = "' ' || chr(9)"
_INTEGER = r"-?[0-9]+(\.0+)?"
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def int_sql(raw: str) -> str:
    """SQL converting a raw field to BIGINT by the integer rule."""
    t = f"trim({raw}, {_BLANKS})"
    return (f"CASE WHEN regexp_full_match({t}, '{_INTEGER}') "
            f"THEN TRY_CAST(regexp_extract({t}, '^(-?[0-9]+)', 1) AS BIGINT) END")


def ts_sql(raw: str) -> str:
    """SQL converting a raw field to a UTC timestamp by the timestamp rule."""
    return (f"CASE WHEN regexp_full_match({raw}, '{_TIMESTAMP}') "
            f"THEN TRY_CAST({raw} || '+00' AS TIMESTAMPTZ) END")


def text_sql(raw: str) -> str:
    return f"nullif({raw}, '')"


def _converted_columns() -> list[str]:
    out = []
    for raw, (name, dtype) in zip(RAW_NAMES, WIDE_COLUMNS):
        kind = dtype.typeName()
        expr = int_sql(raw) if kind == "long" else ts_sql(raw) if kind == "timestamp" else text_sql(raw)
        out.append(f"{expr} AS {name}")
    return out


def _reason() -> str:
    raw_index = {name: i for i, (name, _) in enumerate(WIDE_COLUMNS)}
    cases = " ".join(
        f"WHEN {name} IS NULL THEN CASE WHEN nullif(raw_{raw_index[name]}, '') IS NULL "
        f"THEN 'missing {name}' ELSE 'malformed {name}' END"
        for name in REQUIRED_NAMES
    )
    return f"CASE {cases} END"


WIDE_LIST = ", ".join(name for name, _ in WIDE_COLUMNS)

# landing_records with the 18 converted columns and the reject reason (null when accepted).
CONVERTED_CTE = (
    "converted_fields AS (SELECT file_path, line_no, "
    + ", ".join(f"{r} AS raw_{i}" for i, r in enumerate(RAW_NAMES)) + ", "
    + ", ".join(_converted_columns())
    + " FROM landing_records), "
    + "converted AS (SELECT *, " + _reason() + " AS reason FROM converted_fields)"
)

PENDING_FILTER = "file_path NOT IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)"

TWEET_LIST = ("tweet_id, created_at, user_id, location, language, retweet_count, favourite_count, "
              "text, hashtags, coordinates, extracted_at")

# One row per tweet id absent from tweet_rows, from its earliest accepted extraction.
EARLIEST_NEW = (
    "earliest AS (SELECT *, row_number() OVER (PARTITION BY tweet_id "
    "ORDER BY extracted_at, file_path, line_no) AS rn FROM accepted "
    "WHERE tweet_id NOT IN (SELECT tweet_id FROM tweet_rows WHERE tweet_id IS NOT NULL))"
)


def target_sql(raw: str) -> str:
    """SQL parsing a request's target tweet id (blanks trimmed, optional sign, digits, 64-bit)."""
    t = f"trim({raw}, {_BLANKS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


REQUEST_REASON = (
    "CASE WHEN op IS NULL OR op NOT IN ('add', 'delete', 'update') THEN 'invalid op' "
    "WHEN principal IS NULL OR principal = '' THEN 'missing principal' "
    "WHEN credential_digest IS NULL OR credential_digest = '' THEN 'missing credential_digest' "
    "WHEN op = 'add' AND (username IS NULL OR username = '') THEN 'missing username' "
    "WHEN op = 'add' AND (text IS NULL OR text = '') THEN 'missing text' "
    f"WHEN op IN ('delete', 'update') AND {target_sql('tweet_id')} IS NULL THEN 'invalid tweet_id' END"
)

DERIVED_ID = ("CAST(100000 + (('0x' || substr(md5(request_id), 1, 15))::UBIGINT "
              "% CAST(999999999999900001 AS UBIGINT)) AS BIGINT)")

# One row per distinct request id with op, seq, status and tweet id (see apply_tweet_requests).
REQUEST_OUTCOMES_CTE = (
    "firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rq "
    "FROM tweet_requests) WHERE rq = 1), "
    f"checked AS (SELECT *, {REQUEST_REASON} AS reason, "
    "EXISTS (SELECT 1 FROM admin_accounts a WHERE a.principal = firsts.principal "
    "AND a.credential_digest = firsts.credential_digest) AS authorized FROM firsts), "
    f"targeted AS (SELECT *, CASE WHEN reason IS NULL THEN CASE WHEN op = 'add' THEN {DERIVED_ID} "
    f"ELSE {target_sql('tweet_id')} END END AS target_id FROM checked), "
    "outcomes AS (SELECT request_id, seq, op, username, text, location, language, favourite_count, "
    "target_id AS tweet_id, CASE WHEN reason IS NOT NULL THEN 'invalid' "
    "WHEN NOT authorized THEN 'unauthorized' "
    "WHEN op = 'add' AND target_id IN (SELECT tweet_id FROM tweet_rows WHERE tweet_id IS NOT NULL) "
    "THEN 'duplicate' ELSE 'applied' END AS status FROM targeted)"
)

# The latest snapshot per user, ties broken as latest_user_profiles does.
LATEST_PROFILE_ORDER = (
    "observed_at DESC, username ASC NULLS FIRST, account_desc ASC NULLS FIRST, "
    "(CASE WHEN n_following IS NULL THEN 0 ELSE 1 END + CASE WHEN n_followers IS NULL THEN 0 ELSE 1 END "
    "+ CASE WHEN n_total_tweets IS NULL THEN 0 ELSE 1 END) DESC, user_created_at ASC NULLS FIRST, "
    "n_following ASC NULLS FIRST, n_followers ASC NULLS FIRST, n_total_tweets ASC NULLS FIRST"
)

# A hashtag entry written with single or double quotes, and a whole well-formed list of them.
HASHTAG_ENTRY = (r"""\{\s*(?:'text'|"text")\s*:\s*(?:'([^']*)'|"([^"]*)")\s*,\s*"""
                 r"""(?:'indices'|"indices")\s*:\s*\[\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*\]\s*\}""")
HASHTAG_LIST = (r"^\s*\[\s*(?:" + HASHTAG_ENTRY + r"(?:\s*,\s*" + HASHTAG_ENTRY + r")*)?\s*\]\s*$")


def _q(text: str) -> str:
    return text.replace("'", "''")


def hashtag_entries_cte(where: str = "TRUE") -> str:
    """``tags(tweet_id, created_at, tag, position, start_index, end_index)`` for rows matching ``where``."""
    e = _q(HASHTAG_ENTRY)
    return (
        "tag_parts AS (SELECT tweet_id, created_at, "
        f"unnest(regexp_extract_all(hashtags, '{e}', 1)) AS t1, "
        f"unnest(regexp_extract_all(hashtags, '{e}', 2)) AS t2, "
        f"unnest(regexp_extract_all(hashtags, '{e}', 3)) AS a, "
        f"unnest(regexp_extract_all(hashtags, '{e}', 4)) AS b, "
        f"unnest(range(len(regexp_extract_all(hashtags, '{e}', 0)))) AS position "
        f"FROM tweet_rows WHERE regexp_full_match(hashtags, '{_q(HASHTAG_LIST)}') AND ({where})), "
        "tags AS (SELECT tweet_id, created_at, CASE WHEN t1 <> '' THEN t1 ELSE t2 END AS tag, "
        "CAST(position AS INTEGER) AS position, CAST(a AS INTEGER) AS start_index, "
        "CAST(b AS INTEGER) AS end_index FROM tag_parts)"
    )


def tag_list_sql(col: str) -> str:
    """SQL for the list of tag texts of a hashtags value, null when it does not parse."""
    e = _q(HASHTAG_ENTRY)
    return (
        f"CASE WHEN regexp_full_match({col}, '{_q(HASHTAG_LIST)}') THEN "
        f"[CASE WHEN x[1] <> '' THEN x[1] ELSE x[2] END FOR x IN list_zip("
        f"regexp_extract_all({col}, '{e}', 1), regexp_extract_all({col}, '{e}', 2))] END"
    )
