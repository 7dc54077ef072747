"""Corpus jobs: raw token counts, filtered cleaned word counts, rankings,
vocabulary profiles and approximate heavy hitters.

Tokens are the non-empty pieces of a line split on runs of ASCII whitespace.
A cleaned word deletes every character outside a-z and A-Z and lower-cases the
rest. Counting is a partial aggregation before the shuffle, so frequent words
are combined map-side.
"""

from __future__ import annotations

import time
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_word, is_blank, tokens
from tessera.operators.heavy_hitters import misra_gries
from tessera.operators.ranking import top_n, top_n_per_group, with_position
from tessera.session import new_work_dir
from tessera.sources import tables
from tessera.sources.sinks import saved_table, write_tsv


def raw_tokens(
    lines: DataFrame,
    col: str = "value",
    keep: tuple[str, ...] = (),
    keep_leading_empty: bool = False,
) -> DataFrame:
    """One row per raw token of ``col``: (``*keep``, token).

    ``keep_leading_empty`` also emits an empty token for each indented
    non-blank line.
    """
    return lines.select(*keep, F.explode(tokens(F.col(col), keep_leading_empty)).alias("token"))


def cleaned_words(
    lines: DataFrame, col: str = "value", min_length: int = 1, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per cleaned word of at least ``min_length`` letters: (``*keep``, word)."""
    words = raw_tokens(lines, col, keep).select(*keep, clean_word(F.col("token")).alias("word"))
    return words.filter(F.length("word") >= max(min_length, 1))


def word_count(
    lines: DataFrame, col: str = "value", min_length: int = 5, min_count: int = 10
) -> DataFrame:
    """Cleaned words of at least ``min_length`` letters seen at least ``min_count`` times."""
    counts = cleaned_words(lines, col, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") >= min_count)


def word_count_raw(
    lines: DataFrame, col: str = "value", keep_leading_empty: bool = False
) -> DataFrame:
    """Every distinct raw token with its number of occurrences."""
    raw = raw_tokens(lines, col, keep_leading_empty=keep_leading_empty)
    return raw.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def validate_k(k) -> int:
    """k as an int; values below 1 become 1 with a warning, non-integers are an error."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise TypeError(f"k must be an integer, got {k!r}")
    if k <= 0:
        warnings.warn(f"k={k} is not positive; using k=1", stacklevel=2)
        return 1
    return k


def top_k_words(
    lines: DataFrame, k: int = 10, col: str = "value", keep_leading_empty: bool = False
) -> DataFrame:
    """The k most frequent raw tokens, ties by token in byte order, positions 1..k."""
    k = validate_k(k)
    counts = word_count_raw(lines, col, keep_leading_empty)
    ranked = top_n(counts, [F.col("count").desc(), F.col("token")], k, "position")
    return ranked.select("position", "token", "count")


def word_counts_by_frequency(lines: DataFrame, col: str = "value") -> DataFrame:
    """All raw tokens, most frequent first, ties by token; positions from 1."""
    numbered = with_position(word_count_raw(lines, col), [F.col("count").desc(), F.col("token")])
    return numbered.select("position", "token", "count")


def sort_descending(df: DataFrame, by: str) -> DataFrame:
    """All rows ordered by ``by`` descending (byte order for text), positions from 1."""
    numbered = with_position(df, [F.col(by).desc()])
    return numbered.select("position", *df.columns)


def word_counts_desc_by_word(lines: DataFrame, col: str = "value") -> DataFrame:
    """The filtered cleaned word count in descending byte order of word."""
    return sort_descending(word_count(lines, col), "word")


def corpus_vocabulary_stats(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row: lines, blank lines, tokens, distinct tokens, cleaned words, distinct cleaned."""
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(F.col(col))).alias("blank_lines")
    )
    vocabulary = word_count_raw(lines, col).withColumn("word", clean_word(F.col("token")))
    token_stats = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"),
        F.count(F.lit(1)).alias("distinct_tokens"),
        F.coalesce(F.sum(F.when(F.col("word") != "", F.col("count"))), F.lit(0)).alias(
            "cleaned_words"
        ),
        F.count_distinct(F.when(F.col("word") != "", F.col("word"))).alias("distinct_cleaned"),
    )
    names = ["lines", "blank_lines", "tokens", "distinct_tokens", "cleaned_words", "distinct_cleaned"]
    combined = line_stats.unionByName(token_stats, allowMissingColumns=True)
    return combined.agg(*[F.max(c).cast("long").alias(c) for c in names])


def cleaned_word_variants(lines: DataFrame, col: str = "value") -> DataFrame:
    """Per cleaned word: distinct raw spellings that clean to it and total occurrences."""
    vocabulary = word_count_raw(lines, col).withColumn("word", clean_word(F.col("token")))
    return (
        vocabulary.filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("count").alias("occurrences"))
    )


def word_count_per_file(lines: DataFrame, col: str = "value", min_length: int = 5) -> DataFrame:
    """Cleaned word counts of at least ``min_length`` letters per file."""
    words = cleaned_words(lines, col, min_length, keep=("file",))
    return words.groupBy("file", "word").agg(F.count(F.lit(1)).alias("count"))


def corpus_inverted_index(lines: DataFrame, col: str = "value", min_length: int = 5) -> DataFrame:
    """For each cleaned word and file, the lines that hold it and how often it occurs."""
    words = cleaned_words(lines, col, min_length, keep=("file", "line_no"))
    per_line = words.groupBy("word", "file", "line_no").agg(F.count("*").alias("n"))
    return per_line.groupBy("word", "file").agg(
        F.array_sort(F.collect_list("line_no")).alias("lines"), F.sum("n").alias("occurrences")
    )


def distinctive_words_per_file(lines: DataFrame, n: int = 10) -> DataFrame:
    """Per file the n words with the highest count x ln(files / files with the word)."""
    all_files = lines.agg(F.count_distinct("file")).first()[0]
    counts = word_count_per_file(lines)
    spread = counts.groupBy("word").agg(F.count("*").alias("files")).filter(F.col("files") < all_files)
    score = F.round(F.col("count") * F.log(F.lit(all_files) / F.col("files")), 9)
    scored = counts.join(spread, "word").withColumn("score", score)
    ranked = top_n_per_group(scored, ["file"], [F.col("score").desc(), F.col("word")], n)
    return ranked.select("file", "rank", "word", "count", "files", "score")


def export_word_counts_tsv(
    lines: DataFrame,
    base_dir: str,
    prefix: str = "wordCount-",
    run_id: str | int | None = None,
    col: str = "value",
) -> tuple[str, DataFrame]:
    """Write the filtered word count as word TAB count lines into a new folder.

    The folder is ``base_dir/prefix + run_id`` (run id defaults to the start
    time in epoch seconds); the job fails if it already exists. Returns the
    folder and its lines read back.
    """
    run_id = int(time.time()) if run_id is None else run_id
    path = f"{base_dir.rstrip('/')}/{prefix}{run_id}"
    write_tsv(word_count(lines, col), path, ["word"], ["count"], order=[F.col("word")])
    spark = lines.sparkSession
    return path, spark.read.text(path).withColumnRenamed("value", "line")


# Heavy-hitter bounds, as fractions of the number N of words.
REPORT_ABOVE = 0.005  # every word above this share is reported
NEVER_BELOW = 0.001  # no word below this share is reported
SUMMARY_CAPACITY = 2000  # count error at most N / 2001, under 0.05% of N


def approx_top_words(lines: DataFrame, col: str = "value", min_length: int = 5) -> DataFrame:
    """Frequent cleaned words of at least ``min_length`` letters, from mergeable summaries.

    Estimates undercount by at most N/(capacity+1). Reporting words whose
    estimate exceeds ``REPORT_ABOVE - 1/(capacity+1)`` of N therefore reports
    every word above ``REPORT_ABOVE`` and none below ``NEVER_BELOW``.
    """
    words = cleaned_words(lines, col, min_length)
    total = words.count()
    summary = misra_gries(words, "word", SUMMARY_CAPACITY)
    threshold = (REPORT_ABOVE - 1.0 / (SUMMARY_CAPACITY + 1)) * total
    threshold = max(threshold, NEVER_BELOW * total)
    reported = summary.filter(F.col("count") > F.lit(threshold))
    return reported.select(F.col("item").alias("word"), F.col("count").alias("approx_count"))


# ---------------------------------------------------------------------------
# Runners


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.text_lines(spark, root)


def _written(counts: DataFrame, name: str) -> DataFrame:
    saved = saved_table(counts, name)
    word, count = saved.columns
    write_tsv(saved, new_work_dir(saved.sparkSession, f"{name}-lines"), [word], [count])
    return saved


def run_word_count_filtered(spark, root):
    """The filtered counts, also written as word TAB count lines to a new folder."""
    return _written(word_count(_lines(spark, root)), "word-counts")


def run_word_count_raw(spark, root):
    """The raw counts, also written as word TAB count lines to a new folder."""
    return _written(word_count_raw(_lines(spark, root)), "raw-word-counts")


def run_top_k_words(spark, root):
    return top_k_words(_lines(spark, root))


def run_top_k_words_with_leading_empty(spark, root):
    return top_k_words(_lines(spark, root), keep_leading_empty=True)


def run_word_counts_by_frequency(spark, root):
    return word_counts_by_frequency(_lines(spark, root))


def run_word_counts_desc_by_word(spark, root):
    return word_counts_desc_by_word(_lines(spark, root))


def run_corpus_vocabulary_stats(spark, root):
    return corpus_vocabulary_stats(_lines(spark, root))


def run_cleaned_word_variants(spark, root):
    return cleaned_word_variants(_lines(spark, root))


def run_word_count_per_file(spark, root):
    return word_count_per_file(_lines(spark, root))


def run_corpus_inverted_index(spark, root):
    """The index, written in word order so that a lookup reads few files."""
    index = corpus_inverted_index(_lines(spark, root))
    return saved_table(index.repartitionByRange("word").sortWithinPartitions("word", "file"), "inverted-index")


def run_distinctive_words_per_file(spark, root):
    return distinctive_words_per_file(_lines(spark, root))


def run_export_word_counts_tsv(spark, root):
    _, lines = export_word_counts_tsv(_lines(spark, root), new_work_dir(spark, "export"))
    return lines


def run_approx_top_words(spark, root):
    return approx_top_words(_lines(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_TOKENS = """tokens as (
  select file, token from (
    select file, unnest(string_split_regex(value, '[ \\t\\n\\v\\f\\r]+')) as token from text_lines)
  where token <> '')"""

_WORDS = """words as (
  select file, lower(regexp_replace(token, '[^a-zA-Z]', '', 'g')) as word from tokens)"""

WORD_COUNT_FILTERED_SQL = f"""with {_TOKENS}, {_WORDS}
select word, count(*) as count from words where length(word) >= 5
group by word having count(*) >= 10"""

WORD_COUNT_RAW_SQL = f"""with {_TOKENS}
select token, count(*) as count from tokens group by token"""

TOP_K_WORDS_SQL = f"""with {_TOKENS}
select cast(row_number() over (order by count(*) desc, token) as int) as position,
       token, count(*) as count
from tokens group by token order by count(*) desc, token limit 10"""

TOP_K_WORDS_WITH_LEADING_EMPTY_SQL = """with pieces as (
  select value, string_split_regex(value, '[ \\t\\n\\v\\f\\r]+') as p from text_lines),
numbered as (
  select value, unnest(p) as token, unnest(generate_series(1, len(p))) as i from pieces),
tokens as (
  select token from numbered
  where token <> '' or (i = 1 and not regexp_full_match(value, '[ \\t\\n\\v\\f\\r]*')))
select cast(row_number() over (order by count(*) desc, token) as int) as position,
       token, count(*) as count
from tokens group by token order by count(*) desc, token limit 10"""

WORD_COUNTS_BY_FREQUENCY_SQL = f"""with {_TOKENS}
select row_number() over (order by count(*) desc, token) as position, token, count(*) as count
from tokens group by token"""

WORD_COUNTS_DESC_BY_WORD_SQL = f"""with {_TOKENS}, {_WORDS}
select row_number() over (order by word desc) as position, word, count from (
  select word, count(*) as count from words where length(word) >= 5
  group by word having count(*) >= 10)"""

CORPUS_VOCABULARY_STATS_SQL = f"""with {_TOKENS}, {_WORDS}
select (select count(*) from text_lines) as lines,
       (select count(*) from text_lines where regexp_full_match(value, '[ \\t\\n\\v\\f\\r]*')) as blank_lines,
       (select count(*) from tokens) as tokens,
       (select count(distinct token) from tokens) as distinct_tokens,
       (select count(*) from words where word <> '') as cleaned_words,
       (select count(distinct word) from words where word <> '') as distinct_cleaned"""

CLEANED_WORD_VARIANTS_SQL = f"""with {_TOKENS}
select word, count(distinct token) as spellings, count(*) as occurrences from (
  select token, lower(regexp_replace(token, '[^a-zA-Z]', '', 'g')) as word from tokens)
where word <> '' group by word"""

WORD_COUNT_PER_FILE_SQL = f"""with {_TOKENS}, {_WORDS}
select file, word, count(*) as count from words where length(word) >= 5 group by file, word"""

CORPUS_INVERTED_INDEX_SQL = """with numbered_lines as (
  select file, line_no, unnest(regexp_split_to_array(value, '[ \\t\\n\\v\\f\\r]+')) as token from text_lines),
words as (select file, line_no, lower(regexp_replace(token, '[^a-zA-Z]', '', 'g')) as word from numbered_lines)
select word, file, list_sort(list(distinct line_no)) as lines, count(*) as occurrences
from words where length(word) >= 5 group by word, file"""

DISTINCTIVE_WORDS_PER_FILE_SQL = f"""with {_TOKENS}, {_WORDS},
counts as (select file, word, count(*) as count from words where length(word) >= 5 group by file, word),
scored as (
  select *, count(*) over (partition by word) as files,
         round(count * ln((select count(distinct file) from text_lines) / count(*) over (partition by word)), 9) as score
  from counts)
select file, cast(row_number() over (partition by file order by score desc, word) as int) as rank,
       word, count, files, score
from scored where files < (select count(distinct file) from text_lines)
qualify rank <= 10"""

EXPORT_WORD_COUNTS_TSV_SQL = f"""with {_TOKENS}, {_WORDS}
select word || chr(9) || cast(count(*) as varchar) as line from words where length(word) >= 5
group by word having count(*) >= 10"""
