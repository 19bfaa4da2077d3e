"""How much packing holds in memory."""
import os
import random
from types import SimpleNamespace

import pyarrow as pa

from ledgerflow.llm import packing


def test_few_texts_are_cut_into_words_at_a_time(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    calls, encode = [], encoder.encode
    encoder.encode = lambda texts, last_id: calls.append(len(texts)) or encode(texts, last_id)
    docs = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    monkeypatch.setattr(packing, "kept_in_worker", lambda key, make: encoder)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = "some words here " * 20_000
    given = pa.record_batch({"doc_id": [1, 2, 3, 4], "text": [text, None, text, text]})
    rows = pa.Table.from_batches(packing.pack_documents(docs, path)(iter([given]))).to_pylist()
    assert calls == [2, 1, 1]
    assert {r["doc_id"]: r["doc_tokens"] for r in rows} == {1: 60_001, 2: 1, 3: 60_001, 4: 60_001}
    assert sum(r["length"] for r in rows) == 180_004


def _encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.WordEncoder(file.read())


def test_ids_are_the_tokenizers_own():
    # Made-up strings: contractions, accents apart from their letters, special tokens and odd white space.
    parts = ["'s", "'", "RE", "re", "abc", "Don", "J̌", "j", "̌", "İ", "Σ", "É", "ß", "ÿ", "×", "à", "12", "½",
             "—", "...", ",", "<|", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "\t", "\x1c", "\xa0", "漢", "😀", "$$"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 10))) for _ in range(5000)] + ["J̌", None]
    encoder = _encoder()
    for text, ids in zip(texts, encoder.encode(texts, 1)):
        assert ids.tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ascii(text)


def test_plain_words_only_go_through_the_merges():
    encoder = _encoder()
    library, given = encoder.tokenizer, []
    encoder.tokenizer = SimpleNamespace(encode=lambda words, **how: given.extend(words) or library.encode(words, **how))
    text = "Plain words, größer words... don't (words)"
    assert encoder.encode([text], 1)[0].tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]
    assert sorted(given) == sorted([",", "...", "'t", "(", ")"])
