"""Reports on activity: gaps between days, repeated captures, ties and missing values.

All rows are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import Counter

from tests.helpers import T0, wide_rows
from tweetlake.operators import activity, search_index, topics

DAY = dt.timedelta(days=1)


def tags(*names):
    return "[" + ", ".join(f"{{'text': '{n}', 'indices': [0, 1]}}" for n in names) + "]"


def test_trends_count_calendar_days_with_gaps(spark):
    rows = [{"tweet_id": i, "created_at": T0 + DAY * day, "hashtags": tags("a", "a")} for i, day in enumerate([0, 0, 7, 8, 20])]
    rows += [rows[2], {"tweet_id": 50, "created_at": T0 + DAY * 7, "hashtags": tags("B", "a") + " junk ]"}, {"tweet_id": 51, "hashtags": tags("c")}]
    found = activity.trending_hashtags(wide_rows(spark, rows, 3)).orderBy("day").collect()
    first = T0.date()
    # On day 7 the two uses of day 0 still count, on day 8 only that of day 7.
    assert [tuple(r) for r in found] == [(first, 1, "a", 2, 0), (first + 7 * DAY, 1, "a", 1, 2), (first + 8 * DAY, 1, "a", 1, 1),
                                         (first + 20 * DAY, 1, "a", 1, 0)]


def test_only_the_first_ten_trends_of_a_day_stay_in_order(spark):
    rows = [{"tweet_id": i, "created_at": T0, "hashtags": tags(*(f"t{j:02d}" for j in range(15)))} for i in range(2)]
    found = activity.trending_hashtags(wide_rows(spark, rows)).collect()
    assert [(r.position, r.tag) for r in found] == [(i + 1, f"t{i:02d}") for i in range(10)]


def test_subtotals_count_tweets_and_authors_anew(spark):
    rows = [{"tweet_id": 1, "user_id": 5, "created_at": T0, "language": "en", "location": "Kyiv, now"},
            {"tweet_id": 1, "user_id": 5, "created_at": T0, "language": None, "location": None},
            {"tweet_id": 2, "user_id": 5, "created_at": T0 + DAY, "language": "en"}, {"tweet_id": 3, "user_id": 6}]
    aliases = spark.createDataFrame([("kyiv", "Ukraine")], "alias string, country string")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in activity.activity_summary(wide_rows(spark, rows + rows, 2), aliases).collect()}
    assert found[None, None, None, True, True, True] == (2, 1)
    assert found[None, "en", None, True, False, True] == (2, 1)
    assert found[None, None, None, True, False, True] == (1, 1)
    assert found[T0.date(), None, "Ukraine", False, True, False] == (1, 1)
    assert found[T0.date(), None, None, False, True, True] == (1, 1)


def test_growth_compares_successive_captures(spark):
    capture = lambda hours, r, f: {"tweet_id": 1, "extracted_at": T0 + dt.timedelta(hours=hours), "retweet_count": r, "favourite_count": f}
    rows = [capture(0, 5, 1), capture(0, 3, 2), capture(2, 9, None), capture(2.5, 8, 4), {"tweet_id": 1, "retweet_count": 99},
            {"tweet_id": 2, "extracted_at": T0, "retweet_count": 1}]
    found = activity.engagement_growth(wide_rows(spark, rows + rows, 3)).orderBy("extracted_at").collect()
    assert [(r.retweets_gained, r.favourites_gained, r.retweets_per_hour) for r in found] == [(4, None, 2.0), (-1, None, -2.0)]


def test_copied_texts_name_the_first_account(spark):
    post = lambda tweet, user, text, hours=None: {"tweet_id": tweet, "user_id": user, "text": text,
                                                  "created_at": None if hours is None else T0 + dt.timedelta(hours=hours)}
    rows = [post(1, 7, "Vote NOW!", 3), post(2, 9, "vote, now", 1), post(3, 8, "vote\tnow 🙂", 1), post(4, None, "vote now", 0),
            post(5, 7, "alone"), post(6, 7, "alone"), post(7, 7, "!!!"), post(8, 8, "???"), post(9, 1, "no time"), post(10, 2, "No time.")]
    found = sorted(map(tuple, activity.copied_texts(wide_rows(spark, rows + rows, 3)).collect()))
    assert found == [("no time", 2, 2, None, None), ("vote now", 3, 3, T0 + dt.timedelta(hours=1), 8)]


def test_related_tags_score_the_same_both_ways(spark):
    rows = [{"tweet_id": i, "hashtags": tags("a", "b", "b")} for i in range(3)]
    rows += [{"tweet_id": 9, "hashtags": tags("c")}, {"tweet_id": 9, "hashtags": tags("a")}, {"tweet_id": 10, "hashtags": tags("d")}]
    found = {(r.tag, r.position, r.related, r.n_both, r.score) for r in activity.related_hashtags(wide_rows(spark, rows + rows)).collect()}
    both, once = round(3 * math.log(15 / 12), 6), round(math.log(5 / 4), 6)
    assert found == {("a", 1, "b", 3, both), ("b", 1, "a", 3, both), ("a", 2, "c", 1, once), ("c", 1, "a", 1, once)}


def test_searches_read_the_postings_of_their_words_alone(spark, tmp_path):
    path = str(tmp_path / "index")
    texts = ["Red fish, red boat", "blue fish", "!!", None, "ΣΑΣ red", "red red red"]
    search_index.write_word_index(wide_rows(spark, [{"tweet_id": i, "text": t} for i, t in enumerate(texts * 2)][:12], 3), path)
    found = search_index.ranked_search(spark, path, ["RED", "red", "none"]).orderBy("score", ascending=False).collect()
    assert [r.text for r in found[:2]] == ["red red red"] * 2 and len(found) == 6
    assert search_index.ranked_search(spark, path, ["none"]).count() == 0
    empty = str(tmp_path / "empty")
    search_index.write_word_index(wide_rows(spark, [{"tweet_id": 1, "text": "?"}]), empty)
    assert search_index.ranked_search(spark, empty, ["red"]).count() == 0


def test_planted_topics_are_found_again_in_every_run(spark):
    draw = random.Random(5)
    subjects = [[f"{name}{i}" for i in range(40)] for name in ("sport", "food", "music", "space")]
    filler = [f"the{i}" for i in range(6)]
    rows = [{"tweet_id": i, "text": " ".join(draw.choices(subjects[i % 4], k=7) + draw.choices(filler, k=5)), "extracted_at": T0} for i in range(1200)]
    rows += [{"tweet_id": 5000, "text": None}, {"tweet_id": 5001, "text": "?!"}, rows[0]]
    runs = [{r.tweet_id: (r.topic, r.topic_words) for r in topics.discover_topics(wide_rows(spark, rows, n), n_topics=4).collect()} for n in (2, 5)]
    assert runs[0] == runs[1] and len(runs[0]) == 1202
    groups = [Counter(runs[0][i][0] for i in range(1200) if i % 4 == s).most_common(1)[0] for s in range(4)]
    assert len({topic for topic, _ in groups}) == 4 and sum(n for _, n in groups) >= 0.98 * 1200
    assert all(len({w.rstrip("0123456789") for w in words.split()}) == 1 for _, words in runs[0].values())
    assert topics.discover_topics(wide_rows(spark, [{"tweet_id": 1, "text": "alone"}])).collect()[0].topic == 1


def test_tweets_stay_where_they_lie_while_topics_are_learned(spark):
    rows = [{"tweet_id": i, "text": f"word{i % 5} other{i % 5} only{i}"} for i in range(60)] + [{"tweet_id": 60, "text": None}]
    found = topics.discover_topics(wide_rows(spark, rows, 3), n_topics=3)
    assert "hashpartitioning(tweet_id" not in found._jdf.queryExecution().toString()
    assert sorted(r.tweet_id for r in found.collect()) == list(range(61))
