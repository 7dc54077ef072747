"""Prepare a document table for language-model training.

Toxic documents, documents without a main language, near copies and documents that
repeat benchmark items are removed in turn, and the rest is packed into training
sequences. Each stage works on all that its predecessor kept, read back from a table
in the shared work folder, so that a lost executor never costs more than one stage.

Every stage judges rows, not ids: of rows that share an id, or have none, each stays or
goes by its own text. Null texts have no letters and go with the languages. An empty
table, and one without labels, languages or benchmark items, passes through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, languages, phrase_index, toxicity
from tessera.llm.near_duplicates import near_duplicates
from tessera.session import new_work_dir
from tessera.sources.tables import table_path


def _row() -> Column:
    """A key of a row of a stored table that doesn't depend on its content or on Spark's partitions."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, learned from all labels."""
    detector = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.filter(toxicity.score(detector, "text") < 0.5)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, half of them or more in one language.

    Where no document names its language, none can be learned and all documents with letters stay.
    """
    model = languages.train(docs)
    if not model.langs:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(languages.label(model, "text")["share"] >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, and all others."""
    keyed = docs.withColumn("row", _row())
    groups = near_duplicates(keyed, id_col="row", shingle_words=5, percent=80).select("row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    # Only groups of several rows have anything to remove.
    several = groups.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1")
    members = groups.join(several, "component_id").join(keyed.select("row", "doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first"))
    copies = members.join(first, "component_id").filter("row <> first.row").select("row")
    return keyed.join(copies, "row", "left_anti").select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than one word in twenty inside a passage of a benchmark item."""
    keyed = docs.withColumn("row", _row())
    index = phrase_index.build_index(keyed, id_col="row")
    matches = phrase_index.phrase_matches(index, spark.read.parquet(table_path(sf_dir, "benchmark")), window=13)
    contaminated = jobs.contamination(matches).filter("contaminated").select(F.col("doc_id").alias("row"))
    return keyed.join(contaminated, "row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids, packed into sequences of 2048."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
