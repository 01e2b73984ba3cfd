"""Byte-level BPE against the tokenizers library on odd texts made up for the tests."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tweetlake.llm import byte_tokens

PARTS = ["  ", " ", "\n", "a", "b", "er", "the", "'s", "'", "1", "23", "é", "ß", "日本", "😀", " ", "　", "\t", "\x85", "\x1c",
         "<|endoftext|>", "!", "...", "Th", "́", "\U000191a0", "՘", "xx", "Straße", "--------"]
WHOLE = ["x" * 100_000, " " * 1000, "ab" * 5000, "", " ", "  a", "a  ", "\n\n a", "aaa aaaa aaaaa", "-" * 300, "one two three " * 9000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    return WHOLE + ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(3000)]


def test_ids_and_texts_equal_the_library(path, texts, monkeypatch):
    monkeypatch.setattr(byte_tokens, "_KNOWN_WORDS", 500)
    with open(path, encoding="utf-8") as file:
        encoder = byte_tokens.ByteEncoder(file.read())
    library = Tokenizer.from_file(path)
    for start in range(0, len(texts), 400):
        part = texts[start : start + 400]
        for text, ids in zip(part, encoder.encode(pa.array(part))):
            ids = memoryview(ids).cast("I").tolist()
            assert ids == library.encode(text, add_special_tokens=False).ids
            assert encoder.decode(ids) == text
    assert encoder.decode([220, 99999, 50256, 161]) == library.decode([220, 50256, 161], skip_special_tokens=False)


def test_proposals_that_merging_would_not_give_are_found(path):
    """Every proposal that passes equals exact merging, and some pass."""
    with open(path, encoding="utf-8") as file:
        encoder = byte_tokens.ByteEncoder(file.read())
    draw = random.Random(2)
    merged, exact, together = [], encoder._merge, encoder._merge_short
    encoder._merge_short = lambda failing: merged.extend(failing) or together(failing)
    words = list({"".join(draw.choices("abdehinorstu", k=draw.randint(2, 12))) for _ in range(5000)}) + ["a" * n for n in range(1, 64)]
    encoder._learn(words)
    for word in words:
        assert memoryview(encoder.known[word]).cast("I").tolist() == encoder.ids[exact(word.encode())].tolist()
    assert 0.2 * len(words) < len(merged) < 0.9 * len(words)


def test_tables_of_texts(spark, path, texts):
    rows = [(i, t, "r", [1]) for i, t in enumerate(texts[:60])] + [(None, None, None, None), (5, texts[5], "r", [1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string, ids array<int>").repartition(3)
    encoded = byte_tokens.encode_byte_tokens(documents, path)
    decoded = byte_tokens.decode_byte_tokens(encoded, path).collect()
    assert sorted((r.row.doc_id or -1, r.decoded) for r in decoded) == sorted((i or -1, t or "") for i, t, *_ in rows)
    digests = {r.doc_id: r for r in byte_tokens.byte_token_digests(documents, path).collect()}
    for r in decoded:
        ids = b"".join(i.to_bytes(4, "little") for i in r.ids)
        assert tuple(digests[r.row.doc_id])[1:] == (len(r.ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(r.decoded.encode()).hexdigest())
    assert byte_tokens.byte_token_digests(documents.limit(0), path).count() == 0
