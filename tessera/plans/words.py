"""Words of the corpus in relation to each other: probable misspellings and fixed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_word, tokens
from tessera.sources import tables
from tessera.sources.sinks import saved_table


def misspelt_corpus_words(lines: DataFrame, min_length: int = 5, times: int = 10) -> DataFrame:
    """Words with a neighbour at least ``times`` as frequent, each with its most frequent one.

    Neighbours differ by one letter inserted, deleted or replaced. They are found by what is left
    of a word without one letter: words that are equal but for the letter at some place leave the
    same there, and a word with a letter too many leaves the other whole. Each such remainder
    keeps only its most frequent words, so no pairs are made, however many words share it.
    """
    letters = F.explode(F.regexp_extract_all("value", F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    words = lines.select(letters).select(F.lower("word").alias("word")).filter(F.length("word") >= min_length)
    words = saved_table(words.groupBy("word").agg(F.count("*").alias("count")), "vocabulary")

    place = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("place")
    without = F.concat(F.expr("substring(word, 1, place - 1)"), F.expr("substring(word, place + 1)"))
    cut = words.select("word", "count", place).withColumn("rest", without)
    best = lambda when: F.min(F.when(when, F.struct((-F.col("count")).alias("less"), "word")))
    # Replaced letters: the same rest at the same place.
    replaced = cut.groupBy("rest", "place").agg(best(F.lit(True)).alias("best"))
    found = cut.join(replaced, ["rest", "place"]).select("word", "count", "best")
    # A letter too many or too few: one word's rest is the other word.
    longer = cut.groupBy("rest").agg(best(F.lit(True)).alias("best"))
    found = found.unionAll(words.join(longer, words["word"] == longer["rest"]).select("word", "count", "best"))
    whole = words.select(F.col("word").alias("rest"), F.struct((-F.col("count")).alias("less"), "word").alias("best"))
    found = found.unionAll(cut.join(whole, "rest").select("word", "count", "best"))
    meant = found.filter(-F.col("best.less") >= times * F.col("count")).groupBy("word", "count").agg(F.min("best").alias("best"))
    return meant.select("word", "count", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("suggestion_count"))


def word_collocations(lines: DataFrame, min_count: int = 10) -> DataFrame:
    """Pairs of neighbouring cleaned words that occur together more often than chance, with the
    log-likelihood ratio of the pair's two-by-two table."""
    words = F.filter(F.transform(tokens("value"), clean_word), lambda w: w != "")
    line = lines.select(words.alias("w")).filter(F.size("w") > 1)
    neighbours = F.explode(F.arrays_zip(F.expr("slice(w, 1, size(w) - 1)").alias("a"), F.expr("slice(w, 2, size(w) - 1)").alias("b")))
    pairs = line.select(neighbours.alias("p")).groupBy(F.col("p.a").alias("first_word"), F.col("p.b").alias("second_word"))
    pairs = saved_table(pairs.agg(F.count("*").alias("count")), "word-pairs")
    total = F.lit(pairs.agg(F.sum("count")).first()[0] or 0)
    firsts = pairs.groupBy("first_word").agg(F.sum("count").alias("a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("count").alias("b"))
    frequent = pairs.filter(F.col("count") >= min_count).join(firsts, "first_word").join(seconds, "second_word")
    n, a, b = (F.col(c) for c in ("count", "a", "b"))

    def cell(seen: Column, row: Column, column: Column) -> Column:
        seen, row, column = (c.cast("double") for c in (seen, row, column))
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    score = 2 * (cell(n, a, b) + cell(a - n, a, total - b) + cell(b - n, total - a, b) + cell(total - a - b + n, total - a, total - b))
    together = frequent.filter(n.cast("double") * total > a.cast("double") * b)
    return together.select("first_word", "second_word", "count", F.round(score, 3).alias("score"))


def run_misspelt_corpus_words(spark: SparkSession, root: str) -> DataFrame:
    return misspelt_corpus_words(tables.text_lines(spark, root))


def run_word_collocations(spark: SparkSession, root: str) -> DataFrame:
    return word_collocations(tables.text_lines(spark, root))


# The same result in DuckDB.
WORD_COLLOCATIONS_SQL = r"""with cleaned as (
  select list_filter(list_transform(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'),
    lambda t: lower(regexp_replace(t, '[^a-zA-Z]', '', 'g'))), lambda w: w <> '') as w from text_lines),
neighbours as (select w[i] as first_word, w[i + 1] as second_word from (select w, unnest(range(1, len(w))) as i from cleaned)),
pairs as (select first_word, second_word, count(*) as n from neighbours group by all),
counted as (select *, sum(n) over (partition by first_word)::double as a, sum(n) over (partition by second_word)::double as b,
  sum(n) over ()::double as t from pairs),
cells as (select *, unnest([[n, a, b], [a - n, a, t - b], [b - n, t - a, b], [t - a - b + n, t - a, t - b]]) as c from counted
  where n >= 10 and n * t > a * b)
select first_word, second_word, n as count,
  round(2 * sum(case when c[1] > 0 then c[1] * ln(c[1] * t / (c[2] * c[3])) else 0 end), 3) as score
from cells group by all"""
