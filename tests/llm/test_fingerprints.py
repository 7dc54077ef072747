"""Edited texts and bit-distance search against plain Python."""

import hashlib
import random

from tessera.llm.fingerprints import fingerprint_edits, simhash, similar_fingerprints

SCHEMA = "text string, high string, doc_id long"


def bits(a, b):
    return sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a, b, strict=True))


def test_edited_texts_follow_id_order(spark):
    texts = {i * 3: t for i, t in enumerate([None, "", "é", "ab", "word " * 4000, "a b c d e", "😀😀😀", "ab", "x"])}
    docs = spark.createDataFrame([(t, "-", i) for i, t in texts.items()] + [("lost", "-", None)], SCHEMA)
    found = {r["id"]: r for r in fingerprint_edits(docs.repartition(5)).collect()}
    assert set(found) == set(texts)
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        own, after = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        row = found[i]
        assert row["n_chars"] == len(own)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["high"], row["low"]) == simhash(own)
        assert (row["edited_high"], row["edited_low"]) == simhash(edited)
        assert (row["next_high"], row["next_low"]) == simhash(after)


def test_one_document_and_none(spark):
    one = fingerprint_edits(spark.createDataFrame([("abcd", "", 5)], SCHEMA)).collect()
    assert one[0]["edited_sha256"] == hashlib.sha256(b"abab").hexdigest()
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_texts_have_closer_fingerprints():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(2000)]
    for _ in range(30):
        text = rng.choices(words, k=100)
        other = rng.choices(words, k=100)
        own = simhash(" ".join(text))
        assert bits(own, simhash(" ".join(text[:95] + other[95:]))) < 32 < bits(own, simhash(" ".join(other)))


def test_search_finds_all_within_radius(spark):
    rng = random.Random(4)
    signed = lambda x: x - (x >> 63 << 64)
    prints = []
    for _ in range(40):
        base = rng.getrandbits(128)
        for flips in (0, 0, 1, 2, 3, 3, 4, 5, 6):
            x = base
            for bit in rng.sample(range(128), flips):
                x ^= 1 << bit
            prints.append((signed(x >> 64), signed(x & (1 << 64) - 1)))
    table = spark.createDataFrame(prints, "high long, low long")
    for radius, intact in ((3, 1), (5, 2), (0, 1)):
        found = {(r[0], r[1]): r[2] for r in similar_fingerprints(table.limit(90), table, radius, intact).collect()}
        assert found == {q: sum(bits(q, p) <= radius for p in prints) for q in set(prints[:90])}


def test_search_with_any_blocks_finds_the_same(spark):
    rng = random.Random(7)
    prints = [(0, 0), (-1, -1), (-1 << 63, 1)]
    for _ in range(150):
        bits_set = [rng.sample(range(64), rng.randint(0, 8)) for _ in range(2)]
        prints.append(tuple(sum(1 << b for b in half) - (63 in half) * (1 << 64) for half in bits_set))
    table = spark.createDataFrame([*prints, (None, None)], "high long, low long")
    for radius, intact, flips in ((12, 1, 0), (12, 1, 1), (7, 2, 0), (3, 2, 1), (19, 1, 1), (8, 1, 2)):
        found = {(r[0], r[1]): r[2] for r in similar_fingerprints(table, table, radius, intact, flips).collect()}
        assert found == {q: sum(bits(q, p) <= radius for p in prints) for q in set(prints)}


def test_copies_with_changed_words_are_found(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(2000)]
    originals, copies = [], []
    for n in (200, 500) * 60:
        text = rng.choices(words, k=n)
        originals.append(simhash(" ".join(text)))
        for i in rng.sample(range(n), n // 200):
            text[i] = "changed"
        copies.append(simhash(" ".join(text)))
    ddl = "high long, low long"
    near = similar_fingerprints(spark.createDataFrame(originals, ddl), spark.createDataFrame(originals + copies, ddl))
    counts = [r["n_near"] for r in near.collect()]
    assert len(counts) == 120 and set(counts) <= {1, 2}
    assert counts.count(2) >= 0.97 * 120


def test_search_sends_no_keys_through_the_driver(spark, capsys):
    few = spark.range(100).selectExpr("id * 7919 as high", "id * 104729 as low")
    similar_fingerprints(few, few).explain()
    assert "Broadcast" not in capsys.readouterr().out
