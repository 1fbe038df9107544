"""What must not grow faster than the data: texts moved, rows sent to the driver, memory of a task."""

import json
import threading
import time
from datetime import datetime

import pyarrow as pa
import pytest

from postmask.operators import places
from postmask.operators.pseudonyms import attach_name_map, merge_pseudonym_map, name_pseudonyms
from postmask.operators.tagger import FEATURES, TYPES, Tagger


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_names_are_collected_without_the_texts(spark, tmp_path):
    posts = spark.createDataFrame([(1, "a text", ("Ann",))], "id long, text string, user struct<name:string>")
    posts.write.parquet(f"{tmp_path}/posts")
    lookup = spark.createDataFrame([("Ann", 7)], "name string, pseudonym long")
    named = attach_name_map(spark.read.parquet(f"{tmp_path}/posts"), lookup)
    scans = [line for line in plan(named).splitlines() if "ReadSchema" in line]
    assert sorted("text:" in line for line in scans) == [False, True]
    assert named.first()["__postmask_names"] == {"Ann": 7}


def test_posts_are_not_sorted_for_their_names(spark):
    posts = spark.createDataFrame([(1, "a text", ("Ann",))], "id long, text string, user struct<name:string>")
    lookup = spark.createDataFrame([("Ann", 7)], "name string, pseudonym long")
    assert "ShuffledHashJoin" in plan(attach_name_map(posts, lookup))


def test_looking_names_up_sends_no_dictionary_to_the_driver(spark):
    stored = spark.createDataFrame([(1, "Ann")], "pseudonym long, name string")
    found = name_pseudonyms(spark.createDataFrame([("Ann",), ("Bob",)], "name string"), "k", stored)
    assert "Broadcast" not in plan(found)
    assert {r.name: r.stored for r in found.collect()} == {"Ann": True, "Bob": False}


def test_merging_sends_no_dictionary_to_the_driver(spark):
    stored = spark.createDataFrame([(1, "Ann", "a")], "pseudonym long, name string, screen_name string")
    merged = merge_pseudonym_map(stored, spark.createDataFrame([(2, "Bob", "b"), (1, "Eve", "e")], stored.schema))
    assert "Broadcast" not in plan(merged)
    assert sorted((r.pseudonym, r.source) for r in merged.collect()) == [(1, "stored"), (2, "new")]


def test_tagging_takes_time_in_proportion_to_the_texts():
    import numpy as np

    tagger = Tagger(np.zeros((FEATURES, len(TYPES) + 1)))

    def seconds(n: int) -> float:
        began = time.process_time()
        assert tagger.many(["word"] * n) == [[]] * n
        return time.process_time() - began

    seconds(1000)
    assert seconds(80_000) < 20 * seconds(8_000)


def test_places_are_looked_up_in_a_few_texts_at_a_time():
    sizes = []

    def change(part: list) -> list:
        sizes.append(len(part))
        return part

    rows = pa.array([[str(i), None] for i in range(1000)], pa.list_(pa.string()))
    assert places._by_parts(rows.slice(100), change, rows.type).to_pylist() == rows.slice(100).to_pylist()
    assert max(sizes) <= places.ROWS
    assert places._by_parts(rows.slice(0, 0), change, rows.type).to_pylist() == []
