"""Jobs over the tables under a folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    fingerprints,
    languages,
    licenses,
    near_duplicates,
    packing,
    phrase_index,
    similarity_join,
    token_counts,
    token_files,
    toxicity,
    web_archives,
)
from tessera.llm.tokens import tokenizer_path
from tessera.session import new_work_dir
from tessera.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def run_document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and the next document.

    ``n_near`` counts the near copies of a document, itself included, for the
    documents whose id is divisible by 20; null for others.
    """
    found = fingerprints.fingerprint_edits(_table(spark, root, "documents"))
    near = fingerprints.similar_fingerprints(found.filter("id % 20 = 0"), found)
    own = ("high", "low")
    return found.join(near, ["high", "low"], "left").select(
        F.col("id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        fingerprints.as_hex(*own).alias("fingerprint"),
        fingerprints.as_hex("edited_high", "edited_low").alias("edited_fingerprint"),
        fingerprints.likeness(own, ("edited_high", "edited_low")).alias("near_edited"),
        fingerprints.likeness(own, ("next_high", "next_low")).alias("near_next"),
        F.when(F.col("id") % 20 == 0, F.col("n_near")).alias("n_near"),
    )


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents joined up by links between those that share 80 % of their five-word shingles."""
    return similarity_join.similar_documents(_table(spark, root, "documents"))


def run_benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat 13 consecutive words of a benchmark item, in 5 % of their words or more."""
    index = phrase_index.build_index(_table(spark, root, "documents"))
    found = contamination(phrase_index.phrase_matches(index, _table(spark, root, "benchmark"), window=13))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def contamination(matches: DataFrame) -> DataFrame:
    """Add n_hit, the words in matched spans, and contaminated: at least one in twenty."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return matches.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and read them back."""
    manifest = token_files.write_token_files(
        _table(spark, root, "documents"),
        new_work_dir(spark, "token-files"),
        tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", _ids("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def run_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of 2048 tokens."""
    return packed_pieces(_table(spark, root, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of packed documents with their length and a checksum of their token ids."""
    pieces = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.withColumns({"length": _ids("ids"), "ids_crc32": F.crc32("ids")})


def _ids(column: str) -> Column:
    """Number of 32-bit ids in a binary column."""
    return (F.octet_length(column) / 4).cast("long")


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents, and whether they exceed a context of 512."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    detector = toxicity.train(docs.filter(_fold(5) != 0), labels.filter(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.score(detector, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of all documents, learned from the named languages of three quarters of them."""
    docs = _table(spark, root, "documents")
    model = languages.train(docs.filter(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), languages.label(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


def run_web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to deduplicated archives and read their records back."""
    manifest = web_archives.write_archives(_table(spark, root, "pages"), new_work_dir(spark, "web-archives"))
    return web_archives.read_archives(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def run_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with the distinct licenses of each."""
    found = _table(spark, root, "documents").select("doc_id", licenses.license_notices("text").alias("notices"))
    return found.withColumn("licenses", F.array_sort(F.array_distinct("notices.license")))
