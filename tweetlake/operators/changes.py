"""Bulk change requests: validate, authorise, then add, update or delete.

Requests arrive as a table; retried requests repeat the whole row and count
as one.  The order is validate, authorise, apply; within a batch, adds apply
first, then updates (the latest per target id), then deletes.  Authorisation
is a data filter against the administrators table, not a security boundary:
it compares a principal and an opaque credential digest supplied by the
caller, and never outputs the digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.ids import derived_tweet_id, parse_target_id
from tweetlake.operators.normalize import latest_user_profiles, stored_among
from tweetlake.schemas import USER_NAMES, WIDE_COLUMNS, WIDE_NAMES
from tweetlake.session import bounded_broadcast

TWEET_OPS = ("add", "delete", "update")
PROFILE_OPS = ("create", "update", "delete")
UPDATABLE = ["username", "text", "location", "language", "favourite_count"]


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def request_reason() -> Column:
    """Null for a valid request, else the first failing field."""
    op = F.col("op")
    target = parse_target_id(F.col("tweet_id"))
    checks = [
        (op.isNull() | ~op.isin(*TWEET_OPS), "invalid op"),
        (~_present(F.col("principal")), "missing principal"),
        (~_present(F.col("credential_digest")), "missing credential_digest"),
        ((op == "add") & ~_present(F.col("username")), "missing username"),
        ((op == "add") & ~_present(F.col("text")), "missing text"),
        (op.isin("delete", "update") & target.isNull(), "invalid tweet_id"),
    ]
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    return reason


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, seq, valid, reason`` for every request row, retried copies kept."""
    reason = request_reason()
    return requests.select("request_id", "seq", reason.isNull().alias("valid"),
                           reason.alias("reason"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """The invalid request rows with their reason, for the rejected-requests output."""
    return requests.withColumn("reason", request_reason()).where(F.col("reason").isNotNull())


def _admin_keys(admins: DataFrame) -> DataFrame:
    keys = admins.where(F.col("principal").isNotNull() & F.col("credential_digest").isNotNull())
    keys = keys.select(
        F.col("principal").alias("a_principal"), F.col("credential_digest").alias("a_digest")
    ).distinct().withColumn("authorized", F.lit(True))
    return bounded_broadcast(keys)


def with_authorization(requests: DataFrame, admins: DataFrame) -> DataFrame:
    """``requests`` plus a boolean ``authorized``; distinct admin keys keep rows from multiplying."""
    keys = _admin_keys(admins)
    cond = (F.col("principal") == F.col("a_principal")) & (
        F.col("credential_digest") == F.col("a_digest")
    )
    joined = requests.join(keys, cond, "left")
    return joined.select(*requests.columns, F.coalesce(F.col("authorized"), F.lit(False)).alias("authorized"))


def authorize_requests(requests: DataFrame, admins: DataFrame) -> DataFrame:
    """``request_id, seq, principal, authorized`` for every request row; the digest is dropped."""
    return with_authorization(requests, admins).select("request_id", "seq", "principal", "authorized")


def add_rows(adds: DataFrame) -> DataFrame:
    """Wide-table rows for add requests: derived id, username and text, other columns null."""
    values = {"tweet_id": derived_tweet_id(F.col("request_id")), "username": F.col("username"),
              "text": F.col("text")}
    return adds.select(*[
        (values[n] if n in values else F.lit(None).cast(t)).alias(n) for n, t in WIDE_COLUMNS
    ])


def add_tweets(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """New wide-table rows for valid add requests, one per request id, skipping stored ids."""
    valid = requests.where((F.col("op") == "add") & request_reason().isNull())
    rows = add_rows(valid.dropDuplicates(["request_id"]))
    return rows.join(stored_among(stored, rows), "tweet_id", "left_anti").select(*WIDE_NAMES)


def delete_ids(requests: DataFrame, op: str = "delete") -> DataFrame:
    """Distinct parsed target ids of requests with the given op; unparsable targets are ignored."""
    ids = requests.where(F.col("op") == op).select(parse_target_id(F.col("tweet_id")).alias("tweet_id"))
    return ids.where(F.col("tweet_id").isNotNull()).distinct()


def delete_tweets(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows whose tweet id no delete request names; every copy of a named id goes."""
    return remove_ids(stored, delete_ids(requests))


def remove_ids(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """``stored`` without the rows whose tweet id is in ``ids``; null ids stay."""
    return stored.join(ids, "tweet_id", "left_anti").select(*stored.columns)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per target id, the fields of the update with the largest seq."""
    parsed = updates.select(parse_target_id(F.col("tweet_id")).alias("tweet_id"), "seq", *UPDATABLE)
    key = F.struct(F.col("seq").alias("k0"), *[F.col(c) for c in UPDATABLE])
    best = parsed.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(
        F.max(key).alias("u")
    )
    return best.select("tweet_id", *[F.col(f"u.{c}").alias(f"new_{c}") for c in UPDATABLE])


def merged_updates(updates: DataFrame) -> DataFrame:
    """Per target id, what all its updates in seq order leave: each field's last value that is not null."""
    parsed = updates.select(parse_target_id(F.col("tweet_id")).alias("tweet_id"), "seq", *UPDATABLE)
    last = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("seq", c)))[c].alias(f"new_{c}") for c in UPDATABLE
    ]
    return parsed.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(*last)


def apply_updates(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored rows with each changed tweet's non-null new values replacing the old ones."""
    joined = stored.join(changes, "tweet_id", "left")
    out = [
        (F.coalesce(F.col(f"new_{c}"), F.col(c)) if c in UPDATABLE else F.col(c)).alias(c)
        for c in stored.columns
    ]
    return joined.select(*out)


def update_tweets(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Every stored row, with the latest update per tweet id applied; null fields keep the value."""
    return apply_updates(stored, latest_updates(requests.where(F.col("op") == "update")))


def request_outcomes(requests: DataFrame, admins: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per distinct request id: op, seq, status and tweet id, plus the request fields.

    status is ``invalid``, ``unauthorized``, ``duplicate`` (an add whose
    derived id is already stored) or ``applied``.
    """
    unique = requests.dropDuplicates(["request_id"])
    checked = with_authorization(unique.withColumn("reason", request_reason()), admins)
    target = F.when(
        F.col("reason").isNull(),
        F.when(F.col("op") == "add", derived_tweet_id(F.col("request_id")))
        .otherwise(parse_target_id(F.col("tweet_id"))),
    )
    checked = checked.withColumn("target_id", target)
    adds = checked.where(F.col("reason").isNull() & (F.col("op") == "add") & F.col("authorized"))
    present = stored_among(stored, adds, key="target_id").withColumn("stored", F.lit(True))
    dup = adds.select("request_id", "target_id").join(present, "target_id").select(
        "request_id", "stored"
    )
    flagged = checked.join(dup, "request_id", "left")
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("invalid"))
        .when(~F.col("authorized"), F.lit("unauthorized"))
        .when((F.col("op") == "add") & F.col("stored").isNotNull(), F.lit("duplicate"))
        .otherwise(F.lit("applied"))
    )
    return flagged.select(
        "request_id", "seq", "op", status.alias("status"), F.col("target_id").alias("tweet_id"),
        *UPDATABLE,
    )


def apply_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The users table after the latest create, update or delete per user id.

    Ids without a change keep their rows.  A delete leaves none.  A create, or
    an update of an unknown id, gives one row of the change's fields.  An
    update of a stored id copies its latest snapshot with the non-null change
    fields replacing.  The changed snapshot is observed at ``changed_at``.
    """
    fields = ["username", "account_desc", "n_following", "n_followers"]
    key = F.struct(F.col("seq").alias("k0"), F.col("op"), *[F.col(c) for c in fields],
                   F.col("changed_at"))
    latest = changes.where(F.col("op").isin(*PROFILE_OPS)).groupBy("user_id").agg(
        F.max(key).alias("c")
    ).select("user_id", "c.op", *[F.col(f"c.{f}").alias(f"c_{f}") for f in fields], "c.changed_at")
    kept = users.join(latest.select("user_id"), "user_id", "left_anti").select(*USER_NAMES)
    current = latest_user_profiles(users.join(latest.select("user_id"), "user_id", "left_semi"))
    live = latest.where(F.col("op") != "delete").join(current, "user_id", "left")
    is_update = (F.col("op") == "update") & F.col("observed_at").isNotNull()
    out = []
    for name in USER_NAMES:
        if name == "user_id":
            out.append(F.col("user_id"))
        elif name == "observed_at":
            out.append(F.col("changed_at").alias("observed_at"))
        elif name in fields:
            out.append(F.when(is_update, F.coalesce(F.col(f"c_{name}"), F.col(name)))
                       .otherwise(F.col(f"c_{name}")).alias(name))
        else:
            out.append(F.when(is_update, F.col(name)).alias(name))
    return kept.unionByName(live.select(*out))


def saved_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """How every changed user ends up when all changes apply one after another, in ``seq`` order.

    A create sets the fields of the change, nulls included; an update replaces
    those it gives, or creates an absent user; a delete makes the user absent.
    Returns ``user_id, present`` and the final profile, all null if absent.

    No step by step pass is needed: the last create or delete settles where a
    user starts from, and later updates leave each field's last given value.
    So one aggregation that combines in every task does it.
    """
    fields = ["username", "account_desc", "n_following", "n_followers"]
    op = F.col("op")
    updated = lambda given, value: F.max(F.when((op == "update") & given, F.struct("seq", value)))
    ended = changes.where(op.isin(*PROFILE_OPS) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.when(op != "update", F.struct("seq", "op", *fields))).alias("start"),
        F.max(F.struct("seq", "op", "changed_at")).alias("last"),
        *[updated(F.col(c).isNotNull(), F.col(c).alias("value")).alias(f"new_{c}") for c in fields])
    current = latest_user_profiles(users.join(ended.select("user_id"), "user_id", "left_semi"))
    rows = ended.join(current, "user_id", "left")
    present, restarted = F.col("last.op") != "delete", F.col("start").isNotNull()

    def final(name: str) -> Column:
        if name in fields:
            new = F.col(f"new_{name}")
            base = F.when(F.col("start.op") == "create", F.col(f"start.{name}")).when(~restarted, F.col(name))
            return F.when(new.isNotNull() & (~restarted | (new["seq"] > F.col("start.seq"))), new["value"]).otherwise(base)
        return F.col("last.changed_at") if name == "observed_at" else F.when(~restarted, F.col(name))

    return rows.select("user_id", present.alias("present"), *[F.when(present, final(c)).alias(c) for c in USER_NAMES[1:]])


def users_to_erase(changes: DataFrame) -> DataFrame:
    """``user_id`` of every user whose last valid change is a delete."""
    last = changes.where(F.col("op").isin(*PROFILE_OPS) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct("seq", "op")).alias("last"))
    return last.where(F.col("last.op") == "delete").select("user_id")
