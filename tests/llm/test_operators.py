"""Corpus operators against brute force, exact round trips or held-out accuracy, on small rows built here.

All texts are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tweetlake.llm import binary_codes, blocks, kdtree, language, mixing, pieces, ppm, simhash, tokens, toxicity, warc
from tweetlake.session import scratch_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, score double, row string"
ODD = [None, "", " ", "a", "Zwei  Worte", " führende Leerzeichen", "\n\nneue\tZeilen\r\n", "日本語のテキスト 😀", "word " * 30000,
       "x" * 100000, "12 34", "▁ mark", "it's <|endoftext|> Here's", "<s> </s>", "É é İ ß ﬁ", "same text", "same text"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a null id and columns named like the operators' own."""
    rows = [(i, t, "de" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0.5, "r") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def components(n, links):
    label = list(range(n))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, j in links:
        a, b = sorted((root(i), root(j)))
        label[b] = a
    return [root(i) for i in range(n)]


def test_vectors_link_exactly_at_the_threshold(spark):
    draw = np.random.default_rng(0)
    base = draw.standard_normal((60, 32))
    x = np.vstack([base, base[:40] + 0.35 * draw.standard_normal((40, 32)), np.tile(base[0], (5, 1)),
                   base[1] + 0.01 * draw.standard_normal((1300, 32))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(9001, None, 1), (9002, [0.0] * 32, 1), (9003, [math.nan] * 32, 1), (9004, [None] * 32, 1), (9005, [], 1), rows[3]]
    found = {r.vec_id: r for r in binary_codes.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = sum(found[i].n_links for i in range(len(x)))
    assert 0.97 * near.sum() <= links <= near.sum()
    assert all(found[i].n_links <= near[i].sum() for i in range(len(x)))
    truth = components(len(x), np.argwhere(near).tolist())
    assert sum(found[i].component_id == truth[i] for i in range(len(x))) >= 0.99 * len(x)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(9001, 9006))
    assert len(found) == len(x) + 5


def test_crowded_buckets_meet_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "PART_ROWS", 7)
    rows = spark.createDataFrame([(i % 3, i) for i in range(90)], "bucket long, id long")

    def meet(batches):
        for table, block, part in blocks.whole_blocks(batches):
            ids = table["id"].to_numpy()
            for i, j in blocks.pairs(block, part):
                yield blocks.pa.RecordBatch.from_arrays([blocks.pa.array(ids[i]), blocks.pa.array(ids[j])], ["a", "b"])

    met = Counter(tuple(sorted(r)) for r in blocks.in_blocks(rows, "id").mapInArrow(meet, "a long, b long").collect())
    assert met == Counter((a, b) for a in range(90) for b in range(a + 1, 90) if a % 3 == b % 3)


@pytest.mark.parametrize("shard_rows", [16384, 40])
def test_top_inner_products_are_exact(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(kdtree, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(kdtree, "LEAF_ROWS", 8)
    draw = np.random.default_rng(1)
    x = draw.integers(-3, 4, (150, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [1, None, 1, 1, 1]), (502, [1, 2])]
    points = spark.createDataFrame(rows, "vec_id long, point array<long>")
    found = kdtree.top_inner_products(points, points.where("vec_id % 10 = 0"), 20).collect()
    expected = set()
    for q in range(0, 150, 10):
        order = sorted((-int(x[q] @ x[i]), i) for i in range(150) if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected


def test_large_whole_numbers_stay_exact():
    big = kdtree.pa.array([[2**31 + 1, 1], [2**31, 3]], kdtree.pa.list_(kdtree.pa.int64()))
    points = kdtree._matrix(big, 2)
    tree = kdtree.KDTree(np.array([0, 1]), points)
    assert tree.search(points[0], tree.bounds(points[:1])[0], 0, 1, -math.inf) == [((2**31 + 1) * 2**31 + 3, 1)]


def test_pieces_equal_the_library_and_keep_their_spans(spark, odd):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in pieces.encode_pieces(odd, path).collect():
        truth = library.encode(r.row.text or "", return_type="proto").pieces
        assert [(p.id, p.begin, p.end) for p in truth] == list(zip(r.ids, r.begins, r.ends))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text for r in odd.collect()}
    for r in pieces.round_trip_digests(odd, path).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("collapse", [False, True])
def test_character_maps_align_like_the_library(rule, collapse):
    model = pieces.model_format.ModelProto()
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    rules = pieces.model_format.ModelProto()
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = collapse
    data = model.SerializeToString()
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=data), pieces.PieceEncoder(data)
    draw = random.Random(3)
    texts = ["ﬁne ① ｱｲ Ａ", "é  x ", "ガ", *("".join(draw.choice(" ab▁é\n日😀ﬁ①　") for _ in range(20)) for _ in range(200))]
    for text, found in zip(texts, encoder.encode(pieces.pa.array(texts))):
        truth = library.encode(text, return_type="proto").pieces
        assert [(p.id, p.begin, p.end) for p in truth] == list(zip(found.ids, found.begins, found.ends)), text


def labelled(n, draw):
    """Made-up texts: harmless words, and in toxic ones now and then a made-up insult."""
    syllables = ["ba", "ko", "mi", "ter", "lun", "sha", "vo", "ner"]
    for i in range(n):
        text = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(draw.randint(20, 80))]
        toxic = i % 4 == 0
        for _ in range(toxic * 4):
            text[draw.randrange(len(text))] = draw.choice(["grubnik", "grubniks", "zwockel"])
        yield i, " ".join(text), int(toxic)


def test_toxicity_tells_unseen_texts_apart(spark, odd, empty):
    rows = spark.createDataFrame(list(labelled(900, random.Random(5))), "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(rows.where("doc_id < 600"), rows)
    found = toxicity.with_toxicity(rows.where("doc_id >= 600"), model).collect()
    assert sum((r.score >= 0.7) == (r.row.toxic == 1) for r in found) >= 0.95 * len(found)
    scored = toxicity.with_toxicity(odd, model).collect()
    assert len(scored) == odd.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.with_toxicity(empty, model).count() == 0
    nothing = toxicity.train_toxicity(empty, rows)
    assert {r.score for r in toxicity.with_toxicity(odd, nothing).collect()} == {0.0}


def test_long_labelled_texts_teach_too(spark):
    """Words that only very long texts hold, all along them, are learned."""
    rows = []
    for i, text, toxic in labelled(300, random.Random(6)):
        rows.append((i, " ".join([text] * (1 + toxicity.SAMPLE_CHARS // len(text)) * 2) if toxic else text, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table)
    new = spark.createDataFrame(list(labelled(200, random.Random(7))), "doc_id long, text string, toxic int")
    found = toxicity.with_toxicity(new, model).collect()
    assert sum((r.score >= 0.7) == (r.row.toxic == 1) for r in found) >= 0.9 * len(found)


def test_labels_are_drawn_in_every_partition_first(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_LABEL", 20)
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    drawn = toxicity.draw_labels(labels.union(labels.limit(5)))
    order = [r.doc_id for r in labels.orderBy(F.xxhash64("doc_id")).collect()]
    expected = {i for toxic in (True, False) for i in [i for i in order if (i % 10 == 0) == toxic][:20]}
    assert {(r.doc_id, r.toxic) for r in drawn.collect()} == {(i, int(i % 10 == 0)) for i in expected}
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_token_files_read_back_in_order(spark, odd, empty):
    path, library = tokenizer_file("word_bpe_49k.json"), Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    folder = scratch_folder(spark, "test-tokens")
    tokens.write_tokens(odd, path, folder, end_id=1)
    found = tokens.token_checksums(tokens.read_tokens(spark, folder)).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in odd.collect()), key=lambda i: (i is not None, i))
    texts, start = {r.doc_id: r.text for r in odd.collect()}, 0
    for r in found:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    index = tokens.read_index(spark, folder)
    assert index.count() == len(found) and "tokens:array" not in index._jdf.queryExecution().executedPlan().toString()
    nothing = scratch_folder(spark, "test-tokens")
    tokens.write_tokens(empty, path, nothing, end_id=1)
    assert tokens.read_tokens(spark, nothing).count() == 0


def test_words_get_the_ids_of_the_whole_text():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = tokens.TextEncoder(file.read())
    assert encoder.by_word
    letters = [f"{chr(c)}a{chr(c)}1 {chr(c)}" for c in range(1, 0x400)]
    texts = ["", "İstanbul DİŞ", "a\xa0b x\x85y", "don't DON'T 'tis", "A<|ENDOFTEXT|>b", "a1²½b c_d rend.###", *letters]
    ids, counts = encoder.encode(pa.array(texts))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [w.ids for w in whole]


def test_mix_spends_each_budget_exactly(spark, odd, empty):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 50), None, draw.choice(["a", "b", "c", None, "a"]), 0.0, "") for i in range(500)]
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()
    source = {r[0]: r[3] for r in rows}
    sizes = Counter()
    for i, text, *_ in rows:
        sizes[source[i]] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, full = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / sum(weight[t] for t in open_) for s in order}
        over = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    taken = Counter()
    for r in found:
        assert r.size == len(words(rows[r.doc_id][1])) and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in order)
    assert mixing.mix_sources(odd).count() == odd.count() and mixing.mix_sources(empty).count() == 0
    copies = mixing.mixed_documents(odd)
    assert copies.columns == odd.columns and copies.subtract(odd).count() == 0


def test_language_of_unseen_texts(spark, odd, empty):
    draw, sounds = random.Random(4), {"aa": "bakodi", "bb": "wyxzub", "cc": "éñatol"}
    rows = []
    for i in range(300):
        lang = draw.choice(list(sounds))
        text = " ".join("".join(draw.choices(sounds[lang], k=5)) for _ in range(60))
        rows.append((i, text, lang if i < 200 else None, lang, 0.0, ""))
    table = spark.createDataFrame(rows, DOCUMENTS)
    model = language.train_language_filter(table)
    assert all(r.lang_pred == r.row.source for r in language.with_language(table, model).collect())
    found = {r.row.doc_id: r for r in language.with_language(odd, model).collect()}
    undetermined = {i for i, t in enumerate(ODD) if not any(c.isalpha() for c in t or "")}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == undetermined
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.train_language_filter(empty)
    assert {r.lang_pred for r in language.with_language(odd, nothing).collect()} == {"und"}
    assert language.with_language(empty, model).count() == 0


def test_languages_contain_all_their_ngrams(spark):
    draw = random.Random(5)
    rows = [(i, " ".join("".join(draw.choices("abcdefghijklmnop", k=8)) for _ in range(60)), "aa", None, None, None) for i in range(100)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    found = language.with_language(table, language.train_language_filter(table)).collect()
    assert min(r.coverage for r in found) == pytest.approx(1)


def test_short_texts_without_known_ngrams_stay(spark):
    rows = [(0, "some words of a known language", "en"), (1, "Qzx", None), (2, "γνωρίζω άλλες λέξεις από εδώ", None), (3, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}


def test_documents_go_by_evidence_and_not_by_length(spark):
    known = "some words of a known language "
    rows = [(0, known, "en"), (1, known * 9, "en"), (2, known * 2 + "Привет, как твои дела сегодня?", None), (3, "Привет", None),
            (4, "Привет, как твои дела сегодня? Очень хорошо, спасибо.", None), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 2, 3}


def brute_fingerprint(text):
    w = words(lower(text))
    shingles = [" ".join(w[i : i + 4]) for i in range(len(w) - 3)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_all_close_fingerprints(spark, odd, empty, monkeypatch):
    draw = random.Random(6)
    texts = list(ODD)
    for _ in range(25):
        base = [f"w{draw.randint(0, 9999)}" for _ in range(150)]
        texts += [" ".join([*base[:k], "Changed", *base[k:]]) for k in draw.sample(range(150), 12)]
    prints = [brute_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    truth = components(len(texts), near)
    assert len(set(truth)) < len(set(prints))
    table = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    monkeypatch.setattr(blocks, "PART_ROWS", 5)
    found = {r.doc_id: r for r in simhash.simhash_groups(table).collect()}
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == truth
    kept = simhash.one_of_each_group(table.unionByName(table))
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(truth))
    assert simhash.simhash_groups(odd).count() == odd.count() and simhash.simhash_groups(empty).count() == 0


def test_archives_hold_each_payload_once(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 100)
    html = [None, "", "<p>x</p>", "<p>x</p>", "WARC/1.1\r\n\r\n", "é" * 100000, "<p>x</p>"]
    rows = [(i, f"http://e/{i}" if i else None, h, 1) for i, h in enumerate(html)]
    rows += [rows[2], (None, "http://e/none", "<p>x</p>", 1), (None, None, "only", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, revisit int").repartition(3)
    folder = scratch_folder(spark, "test-warc")
    index = warc.write_archives(pages, folder, "2024-01-01T00:00:00Z")
    found = warc.read_archives(index, folder).collect()
    assert sorted((r.page_id is None, r.page_id or 0, r.record_type, r.refers_to) for r in found if r.page_id != 2) == [
        (False, 0, "response", None), (False, 1, "revisit", 0), (False, 3, "revisit", 2), (False, 4, "response", None),
        (False, 5, "response", None), (False, 6, "revisit", 2), (True, 0, "response", None), (True, 0, "revisit", 2)]
    assert sorted((r.record_type, r.refers_to) for r in found if r.page_id == 2) == [("response", None), ("revisit", 2)]
    sizes = {r.page_id: r.payload_bytes for r in found}
    assert all(sizes[i] == len((h or "").encode()) for i, h in enumerate(html))
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1((html[r.page_id or 0] or "").encode()).digest()).decode()
               for r in found if r.page_id)
    assert warc.read_archives(index, folder).rdd.getNumPartitions() > 1
    one = warc.read_archives(warc.read_index(spark, folder).where("page_id = 5"), folder).collect()
    assert [r.payload.decode() for r in one] == [html[5]]
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder, "2024-01-01T00:00:00Z"), folder).count() == 0
    small = warc.write_archives(pages, folder, "2024-01-01T00:00:00Z", least_bytes=9)
    assert {r.record_type for r in warc.read_archives(small, folder).collect()} == {"response"}


def test_language_model_scores(spark, odd, empty):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdef", k=6)) for _ in range(40)]
    rows = [(i, " ".join(draw.choices(vocabulary, k=50)), None, None, None, None) for i in range(300)]
    table = spark.createDataFrame(rows, DOCUMENTS).unionByName(odd.where("doc_id is not null").withColumn("doc_id", F.col("doc_id") + 1000))
    training = table.where("doc_id % 10 != 0")
    texts = {r.doc_id: r.text for r in table.collect()}
    counts, n_texts = Counter(), 0
    for r in training.collect():
        counts.update(words(lower(r.text)))
        n_texts += 1
    total, kinds = sum(counts.values()) + n_texts, len(counts) + 1
    found = ppm.score_texts(table, training).collect()
    assert len(found) == table.count()
    for r in found:
        tokens_ = words(lower(texts[r.row.doc_id]))
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (kinds + 1))) for c in [*(counts[w] for w in tokens_), n_texts])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens_) + 1, sum(counts[w] > 0 for w in tokens_) + 1, total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert ppm.score_texts(empty, training).count() == 0
    assert {r.n_known for r in ppm.score_texts(odd, empty).collect()} == {0}


def test_context_probabilities_add_up_to_one(spark):
    texts = spark.createDataFrame([("abracadabra",), ("abc abd",), (None,)], "text string")
    contexts = (b"zzabra", b"abraca", b"zzzzzz", b"\xff" * 6)
    asked = [((int.from_bytes(c, "big") << 8) + b, 0, 1) for c in contexts for b in range(256)]
    counted = ppm.count_continuations(texts.limit(0), texts).union(spark.createDataFrame(asked, "gram long, n long, uses long"))
    logs = ppm.continuation_logs(counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))).collect()
    assert len(logs) == len(asked)
    for context in contexts:
        assert sum(10**r.log for r in logs if r.gram >> 8 == int.from_bytes(context, "big")) == pytest.approx(1)


def brute_log_probability(training, text):
    """Of all bytes of a text and its end, from the bytes that follow each context in the training texts."""
    follow = {}
    for t, times in training.items():
        t = b"\xff" * 6 + t + b"\xff"
        for i in range(6, len(t)):
            for k in range(7):
                follow.setdefault(t[i - k : i], Counter())[t[i]] += times
    text, result = b"\xff" * 6 + text + b"\xff", 0
    for i in range(6, len(text)):
        known = set()
        for k in range(6, -1, -1):
            after = follow.get(text[i - k : i], {})
            left = {b: n for b, n in after.items() if b not in known}
            weight = sum(left.values()) + len(left)
            if text[i] in left:
                result += math.log10(left[text[i]] / weight)
                break
            result += math.log10(len(left) / weight) if left else 0
            known |= set(after)
        else:
            result -= math.log10(256 - len(known))
    return result


@pytest.mark.parametrize("held, gathered", [(ppm.HELD_GRAMS, ppm._GATHERED), (30, 20), (0, 1)])
def test_rare_continuations_count(spark, monkeypatch, held, gathered):
    monkeypatch.setattr(ppm, "HELD_GRAMS", held)
    monkeypatch.setattr(ppm, "_GATHERED", gathered)
    monkeypatch.setattr(ppm, "_CHUNK", 50)
    common, rare, unseen = "the same few words again and again", "quixotic zephyrs vex", "quixotic zebras vex the same"
    training = spark.range(100_000).select(F.lit(common).alias("text")).union(spark.createDataFrame([(rare,)], "text string"))
    asked = spark.createDataFrame([(common,), (rare,), (unseen,), ("",)], "text string").withColumn("name", F.col("text"))
    counts = {common.encode(): 100_000, rare.encode(): 1}
    for r in ppm.score_texts(asked, training).collect():
        assert r.score == pytest.approx(brute_log_probability(counts, r.row.name.encode()))


def test_marked_texts_train_like_a_table_of_their_own(spark):
    texts = [("the cat sat", True), ("the hat", False), ("a cat", None), (None, True), ("the cat sat", True)]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, learned boolean")
    both = [{r.row.doc_id: (r.n_known, r.train_tokens, pytest.approx(r.score)) for r in ppm.score_texts(table, t).collect()}
            for t in ("learned", table.where("learned"))]
    assert both[0] == both[1]
