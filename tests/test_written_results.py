"""Result folders of the jobs, read back from a work folder of their own."""

import os

import pytest

from tessera.plans import sales, text, tpch, viewing
from tests import builders as B
from tests.conftest import data_root


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """Lines of a result folder in file order, by the start of its name."""
    folders = {}

    def folder(_, name):
        folders[name] = str(tmp_path / name)
        return folders[name]

    for module in ("plans.text", "plans.sales", "plans.tpch", "plans.viewing", "plans.reports", "sources.sinks"):
        monkeypatch.setattr(f"tessera.{module}.new_work_dir", folder)

    def lines(name):
        files = sorted(f for f in os.listdir(folders[name]) if f.startswith("part-"))
        return [x for f in files for x in open(f"{folders[name]}/{f}", encoding="utf-8", newline="\n").read().split("\n")[:-1]]

    return lines


def test_versions_merge_into_the_current_table(spark):
    first = viewing.title_dim_current(B.titles(spark, [{"title_id": 1, "title": "old"}, {"title_id": 2}]))
    later = first.first()["updated_at"].replace(year=2027)
    fresh = B.titles(spark, [{"title_id": 1, "title": "new", "updated_at": later}, {"title_id": 3}])
    merged = {r.title_id: r.title for r in viewing.title_dim_current(fresh, current=first).collect()}
    assert merged == {1: "new", 2: "Title 2", 3: "Title 2"}


def test_runs_merge_into_an_earlier_table(spark, tmp_path):
    root = data_root("sf0.001")
    whole = viewing.run_title_dim_current(spark, root).collect()
    later = max(r.updated_at for r in whole).replace(year=2030)
    earlier = B.titles(spark, [{"title_id": whole[0].title_id, "title": "newer", "updated_at": later}, {"title_id": -5}])
    earlier.write.parquet(str(tmp_path / "earlier"))
    merged = {r.title_id: r for r in viewing.title_dim_current(B.titles(spark, []), current=earlier).collect()}
    merged = {r.title_id: r for r in whole} | merged
    found = viewing.run_title_dim_current(spark, root, current=str(tmp_path / "earlier")).collect()
    assert sorted(found, key=lambda r: r.title_id) == [merged[k] for k in sorted(merged)]
