"""Star-schema exports: tables of equal width told apart by file, wrong widths kept as rejects."""

import datetime as dt

from tessera.sources.star_text import load_star_text

TITLES = """id_title,title,content_type,genre,secondary_genres,minutes,is_original,origin_country,language,added_on,minimum_age
1, Un été ,Film,Drame,NULL,90,NULL,France,French,2020-01-02,12
1, Un été ,Film,Drame,NULL,90,NULL,France,French,2020-01-02,12
2,Oui, non et après,Film,Drame,NULL,90,NULL,France,French,2020-01-02,12

3,null,Film,\t,A|B,ninety,true,,Null,soon,
4,short line
id_title,again
"""
MEMBERS = "5,France,30,25-34,Femme,2020-01-01,12,Standard,TV,Actif\n6,France,30\n"
LOCATIONS = "7,France,Sud,Nice,+01:00,French,EUR,340000,25000.50,0.9100\n"
VIEWINGS = "8,5,1,1,7,20260105,10,3600.5,1,0.25\n9,5,1,1,7,20260105,10,NULL,NULL,NULL\n"


def test_tables_and_rejects(spark, tmp_path):
    (tmp_path / "title_dim.csv").write_text(TITLES, encoding="utf-8")
    (tmp_path / "member_dim_2026.txt").write_text(MEMBERS)
    (tmp_path / "location_dim.csv").write_text(LOCATIONS)
    (tmp_path / "viewing_fact.csv").mkdir()
    for i, line in enumerate(VIEWINGS.splitlines()):
        (tmp_path / "viewing_fact.csv" / f"part-{i}.csv").write_text(line)
    (tmp_path / "notes.txt").write_text("not a table\n")
    tables, rejects = load_star_text(spark, str(tmp_path))
    rows = {name: sorted((tuple(r) for r in t.collect()), key=str) for name, t in tables.items()}
    good = (1, "Un été", "Film", "Drame", None, 90, None, "France", "French", dt.date(2020, 1, 2), 12)
    assert rows["title_dim"] == [good, good, (3, None, "Film", None, "A|B", None, True, None, None, None, None)]
    assert [r[:3] for r in rows["member_dim"]] == [(5, "France", 30)]
    assert [(r[0], r[3], str(r[8])) for r in rows["location_dim"]] == [(7, "Nice", "25000.50")]
    assert [(r[0], r[7], r[8]) for r in rows["viewing_fact"]] == [(8, 3600.5, 1), (9, None, None)]
    assert sorted((tuple(r) for r in rejects.collect()), key=str) == sorted([
        ("title_dim", 2, 12, "2,Oui, non et après,Film,Drame,NULL,90,NULL,France,French,2020-01-02,12"),
        ("title_dim", 4, 2, "4,short line"),
        ("member_dim", 6, 3, "6,France,30"),
        (None, None, 1, "not a table"),
    ], key=str)
