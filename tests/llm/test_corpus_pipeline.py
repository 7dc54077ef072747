"""The pipeline over a small made-up corpus with one document for each reason to go."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def write_tables(spark, folder, documents, labels=(), benchmark=()):
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", benchmark, "item_id string, text string"),
    ):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def words(rng, n):
    return " ".join(rng.choices([f"{a}{b}" for a in ("mo", "ta", "li", "ku", "re") for b in ("ro", "ka", "pa", "ni", "zu")], k=n))


@pytest.mark.parametrize("lang", [None, "xx"])
def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_text(spark, tmp_path, lang):
    rng = random.Random(4)
    item, a, b, c = words(rng, 20), words(rng, 80), words(rng, 80), words(rng, 80)
    texts = [(None, a), (None, a), (None, a + " end"), (1, b), (2, b), (2, c), (3, f"{words(rng, 9)} {item}"), (3, words(rng, 50)), (4, None), (None, "12")]
    root = write_tables(spark, tmp_path, [(i, t, lang, None, None) for i, t in texts], benchmark=[("x", item)])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
        kept.append(sorted((r.doc_id or 0, r.text or "") for r in docs.collect()))
    assert len(kept[0]) == 10 and len(kept[1]) == 8
    assert [i for i, _ in kept[2]] == [0, 1, 2, 3, 3]
    assert kept[3] == sorted([(0, kept[2][0][1]), (1, b), (2, c), (3, texts[7][1])])


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    vocabulary = [f"{a}{b}" for a in ("mo", "ta", "li", "ku", "re", "sa") for b in ("ro", "ka", "pa", "ni", "zu", "te")]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = {i: text(60) for i in range(200)}
    toxic = {i: f"{text(40)} grumbo {text(5)} flarnish" for i in range(200, 240)}
    item = text(20)
    odd = {300: "123 456", 301: None, 302: "", 303: docs[7], 304: docs[7] + " end", 305: f"{text(9)} {item}"}
    everything = docs | toxic | odd
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in everything.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, 1, int(i in toxic)) for i in range(0, 240, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in found.select("doc_id").distinct().collect()} == set(docs)
