"""Plain-Python statements of what the queries return, for checking Spark results row by row.

They read the Parquet tables with pyarrow into lists of dicts, so 19-digit
ids stay exact, and spell out each rule in the most direct way.
"""

from __future__ import annotations

import ast
import datetime as dt
import hashlib
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

UTC = dt.timezone.utc
WORD = regex.compile(r"[\p{L}\p{N}]+")
RAW = ["_c0", "userid", "username", "acctdesc", "location", "following", "followers",
       "totaltweets", "usercreatedts", "tweetid", "tweetcreatedts", "retweetcount", "text",
       "hashtags", "language", "coordinates", "favorite_count", "extractedts"]
WIDE = ["row_id", "user_id", "username", "account_desc", "location", "n_following", "n_followers",
        "n_total_tweets", "user_created_at", "tweet_id", "created_at", "retweet_count", "text",
        "hashtags", "language", "coordinates", "favourite_count", "extracted_at"]
KINDS = ["int", "int", "str", "str", "str", "int", "int", "int", "ts", "int", "ts", "int", "str",
         "str", "str", "str", "int", "ts"]
REQUIRED = ["row_id", "user_id", "username", "user_created_at", "tweet_id", "created_at",
            "retweet_count", "hashtags", "extracted_at"]
TWEET = ["tweet_id", "created_at", "user_id", "location", "language", "retweet_count",
         "favourite_count", "text", "hashtags", "coordinates", "extracted_at"]
PROFILE = ["user_id", "user_created_at", "username", "account_desc", "n_following",
           "n_followers", "n_total_tweets"]


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


# ---- conversion of raw dump fields -------------------------------------------------------

_INT = re.compile(r"^(-?[0-9]+)(\.0+)?$")
_TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")


def to_int(s):
    if s is None:
        return None
    m = _INT.match(s.strip(" \t"))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def to_ts(s):
    if s is None or not _TS.match(s):
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(s, fmt)
    except ValueError:
        return None


def convert(record: dict) -> dict:
    out = {}
    for raw, name, kind in zip(RAW, WIDE, KINDS):
        v = record[raw]
        if v == "":
            v = None
        out[name] = to_int(v) if kind == "int" else to_ts(v) if kind == "ts" else v
    return out


def accepted(out: dict) -> bool:
    return all(out[c] is not None for c in REQUIRED)


# ---- hashtags ----------------------------------------------------------------------------

def parse_tags(s):
    """List of (text, start, end) or None when the value does not parse."""
    if s is None:
        return None
    t = s.strip()
    if not (t.startswith("[") and t.endswith("]")):
        return None
    try:
        val = json.loads(t)
    except ValueError:
        try:
            val = ast.literal_eval(t)
        except (ValueError, SyntaxError):
            return None
    if not isinstance(val, list):
        return None
    out = []
    for e in val:
        if not isinstance(e, dict) or "text" not in e or "indices" not in e:
            return None
        if e["text"] is None or e["indices"] is None:
            return None
        idx = e["indices"]
        out.append((e["text"], idx[0] if len(idx) > 0 else None, idx[1] if len(idx) > 1 else None))
    return out


# ---- queries -----------------------------------------------------------------------------

def in_interval(ts, start, end):
    return ts is not None and start <= naive(ts) <= end


START = dt.datetime(2024, 2, 25)
END = dt.datetime(2024, 2, 26)


def hashtag_table(tweets):
    out = set()
    for r in tweets:
        if r["tweet_id"] is None:
            continue
        tags = parse_tags(r["hashtags"]) or []
        for pos, (text, a, b) in enumerate(tags):
            out.add((r["tweet_id"], pos, text, a, b))
    return Counter(out)


def hashtag_frequency(tweets, start=START, end=END):
    c = Counter()
    for r in tweets:
        if start is not None and not in_interval(r["created_at"], start, end):
            continue
        for text, _, _ in parse_tags(r["hashtags"]) or []:
            c[text] += 1
    return c


def regex_hit(text, pattern):
    return text is not None and regex.search(pattern, text, regex.IGNORECASE) is not None


def search_word_frequency(tweets, pattern):
    c = Counter()
    for r in tweets:
        if regex_hit(r["text"], pattern):
            c.update(WORD.findall(r["text"].lower()))
    return c


def search_vagueness(tweets, pattern):
    out = Counter()
    for r in tweets:
        if regex_hit(r["text"], pattern):
            n_words = len(WORD.findall(r["text"]))
            n_matches = len(regex.findall(pattern, r["text"], regex.IGNORECASE))
            v = None if n_words == 0 else round(max(0.0, 1 - n_matches / n_words), 9)
            out[(r["tweet_id"], n_words, n_matches, v)] += 1
    return out


def clean_locations(tweets, aliases):
    table = {a["alias"]: a["country"] for a in aliases}
    c = Counter()
    for r in tweets:
        loc = r["location"]
        if loc is None:
            continue
        words = WORD.findall(loc.lower())
        best = None
        for length in (1, 2):
            for i in range(len(words) - length + 1):
                phrase = " ".join(words[i:i + length])
                if phrase in table:
                    cand = (length, i, table[phrase])
                    best = cand if best is None or cand[:2] > best[:2] else best
        c[best[2] if best else None] += 1
    return c


def landing_conversion(records):
    return [(r, convert(r)) for r in records]


def new_tweets(records, stored):
    stored_ids = {r["tweet_id"] for r in stored}
    best = {}
    for rec, out in landing_conversion(records):
        if not accepted(out):
            continue
        key = (out["extracted_at"], rec["file_path"], rec["line_no"])
        tid = out["tweet_id"]
        if tid in stored_ids:
            continue
        if tid not in best or key < best[tid][0]:
            best[tid] = (key, out)
    return Counter(tuple(out[c] for c in TWEET) for _, out in best.values())


def validate(req):
    op = req["op"]
    def present(v):
        return v is not None and v != ""
    if op not in ("add", "delete", "update"):
        return "op"
    if not present(req["principal"]):
        return "principal"
    if not present(req["credential_digest"]):
        return "credential_digest"
    if op == "add":
        if not present(req["username"]):
            return "username"
        if not present(req["text"]):
            return "text"
    else:
        if target_id(req["tweet_id"]) is None:
            return "tweet_id"
    return None


def target_id(s):
    if s is None:
        return None
    t = s.strip(" \t")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def derived_id(request_id):
    h = int(hashlib.md5(request_id.encode("utf-8")).hexdigest()[:15], 16)
    return 100000 + h % (10**18 - 99999)


def authorized(req, admins):
    keys = {(a["principal"], a["credential_digest"]) for a in admins
            if a["principal"] is not None and a["credential_digest"] is not None}
    return (req["principal"], req["credential_digest"]) in keys


def statuses(requests, admins, stored):
    stored_ids = {r["tweet_id"] for r in stored}
    seen = {}
    for r in requests:
        seen.setdefault(r["request_id"], r)
    out = {}
    for rid, r in seen.items():
        reason = validate(r)
        tid = None
        if reason is None:
            tid = derived_id(rid) if r["op"] == "add" else target_id(r["tweet_id"])
        if reason is not None:
            st = "invalid"
        elif not authorized(r, admins):
            st = "unauthorized"
        elif r["op"] == "add" and tid in stored_ids:
            st = "duplicate"
        else:
            st = "applied"
        out[rid] = (st, tid)
    return out


def apply_requests_table(requests, admins, stored):
    st = statuses(requests, admins, stored)
    seen = {}
    for r in requests:
        seen.setdefault(r["request_id"], r)
    table = [dict(r) for r in stored]
    for rid, (s, tid) in st.items():
        r = seen[rid]
        if s == "applied" and r["op"] == "add":
            row = {c: None for c in WIDE}
            row.update(tweet_id=tid, username=r["username"], text=r["text"])
            table.append(row)
    updates = [(seen[rid]["seq"], tid, seen[rid]) for rid, (s, tid) in st.items()
               if s == "applied" and seen[rid]["op"] == "update"]
    for _, tid, u in sorted(updates, key=lambda x: x[0]):
        for row in (r for r in table if r["tweet_id"] == tid):
            for c in ("username", "text", "location", "language", "favourite_count"):
                if u[c] is not None:
                    row[c] = u[c]
    gone = {tid for rid, (s, tid) in st.items() if s == "applied" and seen[rid]["op"] == "delete"}
    return [r for r in table if r["tweet_id"] not in gone]


def latest_profile(snaps):
    def key(s):
        n = sum(s[c] is not None for c in ("n_following", "n_followers", "n_total_tweets"))
        return (-naive(s["observed_at"]).timestamp(),
                (s["username"] is not None, s["username"] or ""),
                (s["account_desc"] is not None, s["account_desc"] or ""), -n)
    return min(snaps, key=key)


def apply_user_changes(users, changes):
    latest = {}
    for c in changes:
        if c["op"] in ("create", "update", "delete"):
            if c["user_id"] not in latest or c["seq"] > latest[c["user_id"]]["seq"]:
                latest[c["user_id"]] = c
    by_user = defaultdict(list)
    for u in users:
        by_user[u["user_id"]].append(u)
    out = [u for u in users if u["user_id"] not in latest]
    fields = ["username", "account_desc", "n_following", "n_followers"]
    for uid, c in latest.items():
        if c["op"] == "delete":
            continue
        if c["op"] == "update" and by_user.get(uid):
            row = dict(latest_profile(by_user[uid]))
            for f in fields:
                if c[f] is not None:
                    row[f] = c[f]
        else:
            row = {k: None for k in users[0]} if users else {}
            row.update({f: c[f] for f in fields}, user_id=uid)
        row["observed_at"] = c["changed_at"]
        out.append(row)
    return out


def identity_groups(tweets, users):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(set)
    for r in list(tweets) + list(users):
        if r["user_id"] is not None and r["username"] is not None:
            by_name[r["username"]].add(r["user_id"])
            parent.setdefault(r["user_id"], r["user_id"])
    for ids in by_name.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for uid in parent:
        groups[find(uid)].append(uid)
    out = Counter()
    for members in groups.values():
        gid = min(members)
        for m in members:
            out[(m, gid, len(members))] += 1
    return out


def upsert_users(records, users):
    def low(v):
        return (v is not None, v if v is not None else 0)

    batch = {}
    for rec, out in landing_conversion(records):
        if not accepted(out):
            continue
        # Equal (extracted_at, tweet_id) pairs are broken by the profile values, nulls lowest.
        key = (out["extracted_at"], out["tweet_id"],
               *[low(out[c]) if c != "user_created_at" else low(out[c] and out[c].timestamp())
                 for c in PROFILE])
        uid = out["user_id"]
        if uid not in batch or key > batch[uid][0]:
            batch[uid] = (key, out)
    by_user = defaultdict(list)
    for u in users:
        by_user[u["user_id"]].append(u)
    result = Counter()
    for uid, (_, out) in batch.items():
        if uid not in by_user:
            action = "insert"
        else:
            s = latest_profile(by_user[uid])
            changed = (out["username"], out["account_desc"]) != (s["username"], s["account_desc"])
            newer = out["extracted_at"] > naive(s["observed_at"])
            action = "update" if newer and changed else "unchanged"
        result[(uid, out["username"], out["account_desc"], out["extracted_at"], action)] += 1
    return result


def normalized_load(records, ledger, users):
    done = {r["file_name"] for r in ledger}
    known = {u["user_id"] for u in users}
    files = sorted({r["file_path"] for r in records if r["file_path"] not in done})
    written = Counter()
    for f in files:
        new_here = set()
        for rec, out in landing_conversion(r for r in records if r["file_path"] == f):
            if accepted(out) and out["user_id"] not in known:
                new_here.add(tuple(out[c] for c in PROFILE))
        for p in new_here:
            written[p] += 1
        known |= {p[0] for p in new_here}
    return written
