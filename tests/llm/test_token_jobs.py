"""Token files, packed sequences and token counts against the library's ids of whole texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing, token_counts
from tessera.llm.packing import closest_set, pack_documents
from tessera.llm.token_counts import count_tokens
from tessera.llm.token_files import TokenFile, read_token_files, write_token_files
from tessera.llm.tokens import tokenizer_path
from tessera.session import new_work_dir

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
SCHEMA = "start string, doc_id long, text string, ids int"


@pytest.fixture
def texts():
    rng = random.Random(5)
    words = ["the", "of", "Été", "word,", "<|endoftext|>", "\n\n", "", "12", "漢字"] + [f"made{i}up" for i in range(500)]
    found = [None, "", " ", "the", "the"] + [" ".join(rng.choices(words, k=n)) for n in [1, 5, 40, 300] * 12]
    return {i * 3: t for i, t in enumerate([*found, "long " * 30_000])}


def table(spark, texts):
    return spark.createDataFrame([("", i, t, 0) for i, t in texts.items()], SCHEMA).repartition(4)


def library(name, text, end):
    return [*Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids, end]


def test_token_files(spark, texts):
    manifest = write_token_files(table(spark, texts), new_work_dir(spark, "t"), tokenizer_path(BYTES), 2).cache()
    found = {r["doc_id"]: r for r in read_token_files(manifest).collect()}
    start = 0
    for i, text in texts.items():
        expected = library(BYTES, text, 2)
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], "<u4").tolist()) == (start, expected)
        start += len(expected)
    files = [TokenFile(r["path"]) for r in manifest.collect()]
    assert [f.find(9).tolist() for f in files if f.find(9) is not None] == [library(BYTES, "the", 2)]
    assert all(f.find(1) is None for f in files)


@pytest.mark.parametrize("window", [20, 4096])
def test_packing(spark, texts, monkeypatch, window):
    monkeypatch.setattr(packing, "WINDOW", window)
    pieces = pack_documents(table(spark, texts), tokenizer_path(WORDS), 1, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in texts.items():
        expected, own = library(WORDS, text, 1), sorted(by_doc[i], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == expected
        assert [p["start"] for p in own] == np.cumsum([0, *[len(p["ids"]) // 4 for p in own]])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(expected)}
    for own in by_sequence.values():
        lengths = [len(p["ids"]) // 4 for p in sorted(own, key=lambda p: p["offset"])]
        assert sorted(p["offset"] for p in own) == np.cumsum([0, *lengths])[:-1].tolist()
        assert sum(lengths).bit_count() == 1 and sum(lengths) <= 256


def test_closest_set_matches_all_sets():
    rng = random.Random(8)
    for _ in range(300):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        chosen = closest_set(counts, 64)
        assert chosen[max(lengths)] >= 1 and all(k <= counts[n] for n, k in chosen.items())
        sums = {max(lengths)}
        rest = sorted(lengths)[:-1]
        for n in rest:
            sums |= {s + n for s in sums}
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= 64)


@pytest.mark.parametrize("frequent", [5, 1 << 18])
def test_token_counts(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    monkeypatch.setattr(token_counts, "COUNTED_AT_ONCE", 50)
    texts = texts | {-1: "\0the", -2: "a \0b", -3: "\0b \0b  \0b b \0", -4: " \0b"}
    found = count_tokens(table(spark, texts), tokenizer_path(BYTES)).collect()
    expected = {(i, len((t or "").encode()), len(library(BYTES, t, 2)) - 1) for i, t in texts.items()}
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_texts_without_spaces_are_not_sent_to_all_tasks(spark, monkeypatch):
    sent = []
    broadcast = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, v: sent.append(v) or broadcast(self, v))
    texts = {i: "漢字かな" * (100 + i // 2) for i in range(20)} | {20: "the word", 21: "漢字 " + "ก" * 5000}
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(table(spark, texts), tokenizer_path(BYTES)).collect()}
    assert found == {i: len(library(BYTES, t, 2)) - 1 for i, t in texts.items()}
    assert [set(s) for s in sent] == [{"\0the", "word", "\0漢字"}]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert read_token_files(write_token_files(none, new_work_dir(spark, "t"), tokenizer_path(BYTES), 2)).count() == 0
    assert pack_documents(none, tokenizer_path(WORDS), 1).count() == 0
    assert count_tokens(none, tokenizer_path(BYTES)).count() == 0
