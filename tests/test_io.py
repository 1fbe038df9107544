"""Sources and sinks: landed files, streams with restarts, JSON lines and
dictionary files.  Lines and names are made up for the test."""

import json
import os
import tempfile
from postmask.plans.files import anonymize_lines
from postmask.sources import dictionary as store
from postmask.sources.sinks import write_jsonl

SCHEMA = "id bigint, text string, truncated boolean, user struct<name:string,screen_name:string>"

LINES = [
    '{"id": 1, "text": "a @bo", "user": {"name": "Ann", "screen_name": "ann"}}',
    "{'id': 2, 'text': \"it's None\", 'truncated': True, 'user': {'name': 'Bo', 'screen_name': 'bo'}}",
    "{'id': 3, 'text': None, 'truncated': True}",
    "",
    "   ",
    "nope",
    "[1, 2]",
    "null",
    '{"id": 4, "text": "x", "retweeted_status": "{\\"id\\": 5}"}',
    '{"id": "6", "text": "counter as text"}\r',
    "{}",
]


def _land(root, name, lines, mtime):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_jsonl_sink_keeps_nulls_and_big_ids(spark):
    out = tempfile.mkdtemp(prefix="jsonl-")
    df = spark.createDataFrame([(1247464523456789123, None), (None, "t")], "quoted_status_id bigint, text string")
    write_jsonl(df, out)
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert sorted(lines, key=repr) == sorted([{"quoted_status_id": 1247464523456789123, "text": None},
                                              {"quoted_status_id": None, "text": "t"}], key=repr)


def test_dictionary_versions_and_legacy_round_trip(spark):
    root = tempfile.mkdtemp(prefix="dict-")
    d = spark.createDataFrame([(12, "Ada 😀", "ada"), (13, "Bo B", None), (12, "Ada 😀", "ada")],
                              "pseudonym bigint, name string, screen_name string")
    v1, _ = store.write_next_version(spark, d, f"{root}/store")
    v2, _ = store.write_next_version(spark, d.limit(1), f"{root}/store")
    assert (v1, v2) == (1, 2) and store.read_version(spark, f"{root}/store", 1).count() == 3
    path = f"{root}/legacy"
    store.write_single_object(store.legacy_written_entries(d), path)
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert json.loads(text) == {"12": ["Ada 😀", "ada"], "13": ["Bo B", None]}
    back = store.read_single_object(spark, path, "written")
    assert sorted((r.pseudonym, r.name, r.screen_name) for r in back.collect()) == [(12, "Ada 😀", "ada"), (13, "Bo B", None)]


def test_versions_of_additions_read_whole(spark, tmp_path):
    root = f"{tmp_path}/store"
    entry = lambda i: spark.createDataFrame([(i, f"name {i}", None)], store.DICT_SCHEMA)
    written = [store.add_entries(spark, entry(i), root, full_every=3) for i in range(1, 8)]
    assert written == store.list_versions(spark, root) == list(range(1, 8))
    for version in written:
        assert sorted(r.pseudonym for r in store.read_version(spark, root, version).collect()) == list(range(1, version + 1))
    rows = {p.name: spark.read.parquet(str(p)).count() for p in (tmp_path / "store").iterdir()}
    # Most versions hold one row; each third addition in a row is written whole.
    assert rows == {"v=000001": 1, "v=000002-added": 1, "v=000003-added": 1, "v=000004": 4, "v=000005-added": 1,
                    "v=000006-added": 1, "v=000007": 7}


def test_file_run_writes_everything(spark):
    root = tempfile.mkdtemp(prefix="run-")
    lines = spark.createDataFrame([("f", i + 1, line, None) for i, line in enumerate(LINES)],
                                  "file_path string, line_no bigint, line string, received_at timestamp")
    schema = spark.createDataFrame([], SCHEMA).schema
    result = anonymize_lines(spark, lines, schema, "k", None, f"{root}/dict", f"{root}/out")
    counts = spark.read.parquet(result["counts"]).first()
    assert (counts.lines, counts.blank, counts.rejected, counts.posts) == (11, 2, 4, 5)
    assert spark.read.parquet(result["rejects"]).count() == 4
    assert spark.read.text(result["posts"]).count() == 5
    assert result["dictionary_version"] == 1


def test_second_run_reuses_pseudonyms_and_adds_no_rows(spark):
    from postmask.plans.anonymize import run_anonymization

    root = tempfile.mkdtemp(prefix="runs-")
    # Made-up posts for the test.
    posts = spark.createDataFrame(
        [(1, "@bo hi", ("Ann", "ann")), (2, "x", ("Bo", "bo")), (3, None, None)],
        "id bigint, text string, user struct<name:string,screen_name:string>",
    )
    first = run_anonymization(spark, posts, f"{root}/out1", f"{root}/store", "k", None)
    second = run_anonymization(spark, posts, f"{root}/out2", f"{root}/store", "k", None)
    assert (first.dictionary_version, second.dictionary_version) == (1, 2)
    v1 = sorted(store.read_version(spark, f"{root}/store", 1).collect())
    v2 = sorted(store.read_version(spark, f"{root}/store", 2).collect())
    assert v1 == v2 and len(v1) == 2
    a = sorted(spark.read.text(first.posts_path).collect())
    b = sorted(spark.read.text(second.posts_path).collect())
    assert a == b
