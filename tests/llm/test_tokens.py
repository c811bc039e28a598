"""Encoding and counting agree with the tokenizers library, and decoding gives the text back."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer as Reference

from fleetlens.llm.bpe import Vocabulary, default_vocabulary_path
from fleetlens.llm.encoding import Encoder, encode_documents, encoded_digests
from fleetlens.llm.lexicon import Lexicon, compile_lexicon
from fleetlens.llm.token_counts import PrefixCounter, with_token_counts

PARTS = [" ", "  ", "\n", "\t", "a", "b", "'s", "'", "'ll", "<|endoftext|>", "<|endof", "é", "1", "٣", "_", "-", "漢", "🙂", "the", "ing", " The", "\x1c", "\x85"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def reference():
    return Reference.from_file(default_vocabulary_path())


def texts(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(count)]


def test_encoding_and_counts(vocabulary, reference):
    encoder, counter = Encoder(vocabulary), PrefixCounter(vocabulary)
    for text in [*texts(1500, 1), "a" * 5000, "ab " * 3000, "-" * 999]:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert counter.count(text) == len(ids)


def test_counts_of_all_prefixes(vocabulary, reference):
    counter = PrefixCounter(vocabulary)
    for text in texts(300, 2):
        table = counter.prefixes(text)
        exact = [len(reference.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert [table.count(n) for n in range(len(text) + 1)] == exact
        for budget in (0, 1, 4):
            assert table.longest_within(budget) == max(n for n, tokens in enumerate(exact) if tokens <= budget)


def test_long_texts_without_blanks(vocabulary, reference):
    draw = random.Random(3)
    text = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=1_000_000))
    started = time.process_time()
    table = PrefixCounter(vocabulary).prefixes(text)
    fitting = table.longest_within(400_000)
    exact = [len(reference.encode(text[:n], add_special_tokens=False).ids) for n in (fitting, fitting + 1)]
    assert exact[0] == table.count(fitting) == 400_000 and exact[1] == table.count(fitting + 1) > 400_000
    assert time.process_time() - started < 60  # far less than work that grows with the square would need


def test_lexicon(tmp_path):
    entries = {w.encode(): [i, i + 1][: i % 3] for i, w in enumerate(["", "a", "walk", "walked", "talk", "talked", "été", " walked"])}
    path = tmp_path / "words"
    path.write_bytes(compile_lexicon(entries.items()))
    lexicon = Lexicon(str(path))
    assert {w: lexicon.get(w) for w in entries} == entries
    assert [lexicon.get(w) for w in (b"wal", b"walking", b"x", b"walkedd")] == [None] * 4


def test_documents(spark, reference):
    rows = [(1, "The cat sat.\n"), (2, None), (3, ""), (4, "The cat<|endoftext|> sat"), (4, "The cat<|endoftext|> sat")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = encode_documents(documents).orderBy("doc_id").collect()
    assert [r.decoded for r in encoded] == [t or "" for _, t in rows]
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded] == [reference.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    assert encoded_digests(encode_documents(documents.limit(0))).count() == 0
    clashing = documents.withColumnRenamed("doc_id", "n_tokens")
    counts = with_token_counts(clashing, budget=2).collect()
    assert sorted(r.n_tokens for r in counts) == sorted(len(reference.encode(t or "", add_special_tokens=False).ids) for _, t in rows)
