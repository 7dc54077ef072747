"""Plain delimited text helpers and ranking options against plain Python."""

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators.ranking import keep_order, top_n
from tessera.plans import text, viewing
from tessera.sources.delimited import drop_headers, read_delimited, route_by_arity, split_fields
from tests import builders as B

# Odd lines: blanks, indentation, trailing separators, empty middle fields,
# a header in the middle and CR endings.
LINES = [
    "1,Ana,FR",
    "2,Bo,,",
    "",
    "   ",
    "id_member,name,country",
    "3,,DE\r",
    "4,Cy,US,extra",
    ",,",
    "  5 , Di , IT ",
    "6,Ed,ES,x,y,,",
]


def python_split(line, sep=","):
    # A split on every separator that drops trailing empty fields.
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_fields_matches_a_plain_split(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [python_split(s) for s in LINES]


def test_drop_headers_removes_blanks_and_headers_anywhere(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    kept = [r.line for r in drop_headers(df, prefixes=["id_"], contains=["extra"]).collect()]
    expected = [
        s for s in LINES
        if s.strip(" \t\r\n\x0b\f") and not s.lstrip(" \t\r\n\x0b\f").startswith("id_") and "extra" not in s
    ]
    assert kept == expected


def test_route_by_arity_sends_each_width_to_its_table(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "n int, line string")
    routed, rest = route_by_arity(df, {3: ["id", "name", "country"], 5: ["a", "b", "c", "d", "e"]})
    assert sorted(map(tuple, rest.collect())) == [
        (i, s, len(python_split(s))) for i, s in enumerate(LINES) if len(python_split(s)) not in (3, 5)
    ]
    for width, table in routed.items():
        got = sorted(tuple(r) for r in table.collect())
        expected = sorted(
            (i, *[p.strip("".join(chr(c) for c in range(33))) for p in python_split(s)])
            for i, s in enumerate(LINES)
            if len(python_split(s)) == width
        )
        assert got == expected
    with pytest.raises(ValueError):
        route_by_arity(df, {2: ["only_one"]})


def test_read_delimited_reads_files_with_names(spark, tmp_path):
    folder = tmp_path / "people"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join(LINES[:5]) + "\n")
    (folder / "b.csv").write_text("\n".join(LINES[5:]) + "\n")
    rows, rejects = read_delimited(spark, str(folder), ["id", "name", "country"])
    assert sorted((r.file, r.line, r.fields) for r in rejects.collect()) == [
        ("a.csv", "2,Bo,,", 2), ("b.csv", ",,", 0), ("b.csv", "4,Cy,US,extra", 4), ("b.csv", "6,Ed,ES,x,y,,", 5)]
    got = sorted(tuple(r) for r in rows.collect())
    # ",," has no fields once trailing empty ones are dropped.
    assert got == [("a.csv", "1", "Ana", "FR"), ("a.csv", "id_member", "name", "country"),
                   ("b.csv", "3", "", "DE"), ("b.csv", "5", "Di", "IT")]


def test_leading_empty_token_is_counted_only_when_asked(spark):
    values = ["  indented line", "plain line", "   ", "", "\tTab start "]
    lines = B.text_lines(spark, values)

    def python_tokens(v, keep):
        pieces = re.split(r"[ \t\n\x0b\f\r]+", v)
        return [p for i, p in enumerate(pieces) if p or (keep and i == 0 and v.strip(" \t\n\x0b\f\r"))]

    for keep in (False, True):
        got = sorted(r.token for r in text.raw_tokens(lines, keep_leading_empty=keep).collect())
        assert got == sorted(t for v in values for t in python_tokens(v, keep))
    top = text.top_k_words(lines, 1, keep_leading_empty=True).collect()
    assert [(r.token, r["count"]) for r in top] == [("", 2)]


def test_top_n_keeps_best_or_worst_and_ranks_best_first(spark):
    rows = [(i, float(i % 7)) for i in range(40)]
    df = spark.createDataFrame(rows, "id int, score double")
    best = [F.col("score").desc(), F.col("id")]
    worst = [F.col("score"), F.col("id").desc()]
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    for keep, expected in (("best", order[:5]), ("worst", order[-5:])):
        got = top_n(df, best, 5, pick=keep_order(best, worst, keep)).orderBy("rank").collect()
        assert [(r.id, r.score) for r in got] == expected
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        keep_order(best, worst, "middle")


def test_top_titles_keep_worst_gives_the_least_watched(spark):
    vrows = [dict(viewing_id=i, title_id=t, seconds=s) for i, (t, s) in enumerate(
        [(1, 3600.0), (2, 7200.0), (3, 1800.0), (4, 900.0), (4, 900.0), (5, 10.0)]
    )]
    v = B.viewings(spark, vrows)
    t = B.titles(spark, [dict(title_id=i, title=f"T{i}") for i in range(1, 6)])
    worst = viewing.top_titles_by_hours(v, t, 2, keep="worst").orderBy("rank").collect()
    assert [r.title_id for r in worst] == [4, 5]
    best = viewing.top_titles_by_hours(v, t, 2).orderBy("rank").collect()
    assert [r.title_id for r in best] == [2, 1]
