"""Byte-level encoding against the tiktoken library, and the round trip back to the text."""
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerflow.llm import byte_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(path):
    with open(path, "rb") as file:
        return byte_tokens.ByteVocabulary.parse(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def texts():
    rng = random.Random(3)
    parts = [" ", "  ", " \n", "\n\t", "\x1c", "\x85", "\xa0", "a", "the", "'s", "'LL", "9", " 12", ".", "é", "漢字", "🙂",
             "<|endoftext|>", "é"]
    yield from ["", " ", "a" * 5000, " " * 5000, "ab" * 3000, "".join(rng.choice("etaoin") for _ in range(20000))]
    for _ in range(400):
        yield "".join(rng.choice(parts) for _ in range(rng.randrange(1, 15)))


def test_tables_give_the_tokens_of_the_library_and_decode_to_the_text(spark, path, library):
    given = list(texts())
    rows = [(i, t, "clash", [1]) for i, t in enumerate(given)] + [(-1, None, "", None), (3, given[3], "", None), (None, "a b", "", None)]
    encoded = byte_tokens.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, data string, tokens array<int>"), path)
    found = byte_tokens.decode_tokens(encoded, path).collect()
    assert sorted((r.tokens, bytes(r.data)) for r in found) == sorted(
        (library.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows)
    assert all(bytes(r.ids) == np.array(r.tokens, "<u4").tobytes() for r in found)
    by_id = {r.doc_id: r.tokens for r in found}
    assert by_id[-1] == [] and by_id[None] == library.encode_ordinary("a b")
    assert all(by_id[i] == library.encode_ordinary(t) for i, t in enumerate(given))


def test_equal_ranks_merge_from_the_left():
    ranks = {bytes([i]): i for i in range(256)} | {b"aa": 256, b"ab": 257, b"aab": 258}
    found = byte_tokens.ByteVocabulary(ranks).merge([b"aaab", b"aaaaa", b"b", b"ab"])
    assert [np.frombuffer(x, "<i4").tolist() for x in found] == [[256, 257], [256, 256, 97], [98], [257]]


def test_a_merge_that_makes_a_lower_rank_lets_it_go_first():
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256, b"cab": 257, b"ab": 258, b"bc": 259}
    rng = random.Random(4)
    pieces = ["".join(rng.choices("abc", k=rng.randint(1, 30))).encode() for _ in range(500)]
    for piece, found in zip(pieces, byte_tokens.ByteVocabulary(ranks).merge(pieces)):
        symbols = [bytes([x]) for x in piece]
        while wanted := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]:
            at = min(wanted)[1]
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        assert np.frombuffer(found, "<i4").tolist() == [ranks[x] for x in symbols]


def test_empty_table_and_null_tokens(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_tokens.decode_tokens(byte_tokens.encode_texts(empty, path), path).count() == 0
    assert byte_tokens.decode_tokens(spark.createDataFrame([(None,)], "tokens array<int>"), path).first().data is None


def test_many_tokens_are_decoded_a_part_at_a_time(spark, path, monkeypatch):
    few = byte_tokens.DECODED_TOKENS // 2 + 1
    rows = spark.createDataFrame([], "tokens array<int>")
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, run, schema: run)
    run = byte_tokens.decode_tokens(rows, path)
    assert [b.num_rows for b in run(iter([pa.record_batch({"tokens": [[1] * few] * 4})]))] == [1] * 4


def test_short_pieces_merge_side_by_side_as_one_by_one(vocabulary, library):
    rng = random.Random(5)
    pieces = ["".join(rng.choices("etaoinsé1.漢", k=rng.randint(0, 30))).encode() for _ in range(3000)]
    found = vocabulary.merge_short(pieces)
    assert found == vocabulary.merge(pieces)
    words = ["thestioning", " aninther", "9", ""]
    assert [np.frombuffer(x, "<i4").tolist() for x in vocabulary.merge_short([w.encode() for w in words])] == [
        library.encode_ordinary(w) for w in words]
    assert vocabulary.merge_short([]) == []
    ranks = {bytes([i]): i for i in range(256)} | {b"aa": 256, b"abc": 257, b"ab": 258, b"bc": 259}
    found = byte_tokens.ByteVocabulary(ranks).merge_short([b"aaabc", b"abc", b"bcab"])
    assert [np.frombuffer(x, "<i4").tolist() for x in found] == [[256, 257], [257], [259, 258]]
