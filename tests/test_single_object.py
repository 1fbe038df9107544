"""One JSON object in one file, read by many tasks."""

import json
import random

import pytest

from postmask.sources import dictionary as store
from postmask.sources.single_object import read_members


@pytest.fixture
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("style", [{}, {"indent": 1}, {"separators": (",", ":")}, {"ensure_ascii": False}])
def test_members_of_any_layout(spark, tmp_path, small_parts, style):
    rng = random.Random(9)
    # Made-up names that hold the signs that divide members.
    parts = ['"', "\\", ",", "],", '":', "{", "}", "[", "😀", "\n", "a", " "]
    text = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
    entries = {str(i): [text(), rng.choice([None, text()])] for i in range(900)}
    entries["5000"] = ["long, " * 800, None]  # over several parts
    entries["5001"] = ["", ""]
    (tmp_path / "d.json").write_text(json.dumps(entries, **style))
    back = store.read_single_object(spark, str(tmp_path), "written")
    assert {r.key: [r.name, r.screen_name] for r in back.collect()} == entries
    assert read_members(spark, str(tmp_path)).count() == len(entries)
    assert spark.read.text(str(tmp_path), lineSep=",").rdd.getNumPartitions() > 20


def test_several_files_and_the_empty_object(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    (tmp_path / "b.json").write_text(' { "Ann, B" : 5 }\n')
    (tmp_path / "c.json").write_text('{"x":-7,"y":8}')
    rows = store.read_single_object(spark, str(tmp_path), "lookup").collect()
    assert {(r.name, r.pseudonym) for r in rows} == {("Ann, B", 5), ("x", -7), ("y", 8)} and len(rows) == 3
