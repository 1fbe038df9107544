"""Jobs over landed post files: reading, quarantining, counting, anonymizing.

The input is the table of landed lines ``(file_path, line_no, line,
received_at)``; :func:`postmask.sources.ndjson.read_landed_files` produces it
from raw NDJSON files.  Line classification runs once per job and is written
as a table in the run's work folder, which cuts the lineage (a lost executor
recomputes from that table, not from the raw lines and the Python parser)
and lets several outputs share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postmask.operators.nesting import EMBEDDED, levels
from postmask.plans.anonymize import add_to_store, anonymize_posts, resolve_secret, summary_columns
from postmask.plans.jobs import places, table
from postmask.session import work_dir
from postmask.sources import dictionary as store
from postmask.sources import ndjson
from postmask.sources.sinks import write_jsonl

LINE_KEY = ("file_path", "line_no")


def classify_to_table(
    spark: SparkSession, lines: DataFrame, path: str, schema: StructType | None = None, parts: tuple[str, ...] = (),
    counts: Observation | None = None,
) -> DataFrame:
    """Classify lines and persist them as a Parquet table at ``path``.

    With ``schema`` each post is also parsed once, into a ``post`` column,
    so later steps read the struct instead of parsing the JSON again; ``counts`` then gets
    the :func:`record_counts` of the lines as they are written.  The table is partitioned by
    the columns ``parts``.
    """
    classified = ndjson.classify_lines(lines).drop("doc")
    if schema is not None:
        classified = classified.withColumn("post", ndjson.post_struct(schema))
    if counts is not None:
        classified = classified.observe(counts, *record_counts(schema))
    classified.write.mode("overwrite").partitionBy(*parts).parquet(path)
    return spark.read.parquet(path)


def posts_of(classified: DataFrame, schema: StructType) -> DataFrame:
    """One post per readable line: line key, arrival time and the post's fields."""
    parsed = ndjson.parse_posts(classified, schema)
    return parsed.select(*LINE_KEY, "received_at", "kind", "post.*")


def _classified(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return classify_to_table(spark, table(spark, tables_dir, "tweet_lines"), work_dir(spark, name))


def scan_ndjson_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object lines read without a declared schema."""
    objects = ndjson.strict_objects(table(spark, tables_dir, "tweet_lines"))
    fields = {"id": "$.id", "created_at": "$.created_at", "text": "$.text", "user_name": "$.user.name"}
    rows = ndjson.read_inferred(objects, fields)
    # Where lines disagree on an id's type, its text gives the whole number that it spells.
    spelled = F.col("id").cast("string")
    ids = F.when(spelled.rlike(r"^[+-]?[0-9]+$"), spelled.try_cast("bigint"))
    texts = {name: F.col(name).cast("string") for name in fields if name != "id"}
    return rows.withColumns({"id": ids, **texts})


def scan_ndjson_lenient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-object lines and recovered Python dict literals."""
    classified = _classified(spark, tables_dir, "scan-lenient")
    posts = classified.filter(F.col("kind").isin(*ndjson.KIND_POST)).withColumn(
        "doc", F.parse_json("json_text")
    )
    return posts.select(
        *LINE_KEY,
        (F.col("kind") == "literal").alias("recovered"),
        F.try_variant_get("doc", "$.id", "bigint").alias("id"),
        F.try_variant_get("doc", "$.created_at", "string").alias("created_at"),
        F.try_variant_get("doc", "$.text", "string").alias("text"),
        F.try_variant_get("doc", "$.user.name", "string").alias("user_name"),
        F.try_variant_get("doc", "$.truncated", "boolean").alias("truncated"),
    )


def scan_ndjson_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object lines read with the tweets table's schema."""
    schema = table(spark, tables_dir, "tweets").schema
    objects = ndjson.strict_objects(table(spark, tables_dir, "tweet_lines"))
    parsed = objects.select(*LINE_KEY, F.from_json(ndjson.clean_line(F.col("line")), schema).alias("p"))
    return parsed.select(
        *LINE_KEY,
        F.col("p.id").alias("id"),
        F.col("p.retweet_count").alias("retweet_count"),
        F.col("p.text").alias("text"),
        F.col("p.user.name").alias("user_name"),
        F.col("p.quoted_status_id").alias("quoted_status_id"),
        F.col("p.quoted_status.id").alias("quoted_id"),
    )


def scan_ndjson_multi_job(
    spark: SparkSession, tables_dir: str, pattern: str = "landing/collector-00/2026/09/0[1-7]/*.ndjson"
) -> DataFrame:
    """Per matching file: arrival time, lines, object lines and blank lines."""
    lines = ndjson.select_files(table(spark, tables_dir, "tweet_lines"), pattern)
    clean = ndjson.clean_line(F.col("line"))
    doc = ndjson.whole_json(clean)
    is_obj = doc.isNotNull() & ndjson.is_object(doc)
    return lines.groupBy("file_path").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_obj).alias("objects"),
        F.count_if(ndjson.is_blank(clean)).alias("blank"),
    )


def profile_line_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines hold each kind of value in each field, and when they came.

    Writes a read schema for these lines beside the profile: fields whose kind
    differs are text in it, and those that only ever are empty objects are left out.
    """
    folder = work_dir(spark, "profile")
    posts = classify_to_table(spark, table(spark, tables_dir, "tweet_lines"), f"{folder}/classified")
    posts = posts.where(F.col("kind").isin(*ndjson.KIND_POST))
    posts.select("json_text").write.text(f"{folder}/json")
    schema = spark.read.json(f"{folder}/json").schema
    spark.createDataFrame([(schema.json(),)], "schema string").write.text(f"{folder}/schema")
    return ndjson.field_profile(posts)


def reject_unreadable_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that give no post, with the reason."""
    return ndjson.rejects(_classified(spark, tables_dir, "rejects"))


def record_counts(schema: StructType) -> list[Column]:
    """Record counts of classified lines with posts of this schema, as aggregates."""
    embedded = F.lit(0)
    for lv in levels(schema):
        for name in EMBEDDED:
            if lv.has(name):
                path = ".".join(("post",) + lv.parts + (name,))
                embedded = embedded + F.when(F.col(path).isNotNull(), 1).otherwise(0)
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "json").alias("json_posts"),
        F.count_if(F.col("kind") == "literal").alias("literal_posts"),
        F.count_if(F.col("kind").isin(*ndjson.KIND_REJECT)).alias("rejected"),
        F.count_if(F.col("kind").isin(*ndjson.KIND_POST)).alias("posts"),
        F.coalesce(F.sum(embedded), F.lit(0)).cast("bigint").alias("embedded_posts"),
    ]


def counts_table(spark: SparkSession, counts: Observation) -> DataFrame:
    """What was counted while the lines were written, as one row."""
    names = ("lines", "blank", "json_posts", "literal_posts", "rejected", "posts", "embedded_posts")
    found = counts.get
    return spark.createDataFrame([tuple(found[n] for n in names)], ", ".join(f"{n} bigint" for n in names))


def count_processed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts of one anonymization run over the landed lines."""
    schema, counts = table(spark, tables_dir, "tweets").schema, Observation()
    classify_to_table(spark, table(spark, tables_dir, "tweet_lines"), work_dir(spark, "counts"), schema, counts=counts)
    return counts_table(spark, counts)


def anonymize_lines(
    spark: SparkSession,
    lines: DataFrame,
    schema: StructType,
    secret: str,
    place_pattern: str | None,
    dictionary_store: str,
    output: str,
    latest_only: bool = False,
) -> dict:
    """The whole file run: classify, quarantine, anonymize, write, count.

    Writes ``output/posts`` (JSON lines, nulls kept), ``output/rejects`` and
    ``output/counts`` (Parquet), and adds the new names to ``dictionary_store``
    as its next version.  With ``latest_only`` each post is written
    once, as :func:`latest_deliveries` says.  Returns the paths and the version.
    """
    counts = Observation()
    classified = classify_to_table(spark, lines, f"{output}/classified", schema, counts=counts)
    ndjson.rejects(classified).write.mode("overwrite").parquet(f"{output}/rejects")
    counts_table(spark, counts).write.mode("overwrite").parquet(f"{output}/counts")
    posts = posts_of(classified, schema)
    if latest_only:
        posts = latest_deliveries(posts)
    stored = store.read_version(spark, dictionary_store)
    anonymized = anonymize_posts(posts.drop("kind"), secret, place_pattern, stored)
    write_jsonl(anonymized, f"{output}/posts")
    version = add_to_store(posts, secret, stored, dictionary_store, order_cols=("received_at", *LINE_KEY))
    return {"posts": f"{output}/posts", "rejects": f"{output}/rejects", "counts": f"{output}/counts",
            "dictionary_version": version, "schema": anonymized.schema}


def seed_store(spark: SparkSession, stored: DataFrame, dictionary_store: str) -> None:
    """Start a dictionary store from a stored table (its distinct rows)."""
    if not store.list_versions(spark, dictionary_store):
        store.write_version(stored.select("pseudonym", "name", "screen_name").distinct(), dictionary_store, 1)


def latest_deliveries(posts: DataFrame) -> DataFrame:
    """The last delivery of each post id, and how many there were (``deliveries``).

    The last has the greatest arrival time, then file path, then line number.
    Posts without id are each their own.  Each task first reduces the deliveries
    that it reads, so a post delivered very often costs one row a task.
    """
    order = F.struct("received_at", *LINE_KEY, F.xxhash64(*posts.columns))
    last = posts.where("id IS NOT NULL").groupBy("id").agg(
        F.max_by(F.struct(*posts.columns), order).alias("last"), F.count(F.lit(1)).alias("deliveries"))
    alone = posts.where("id IS NULL").withColumn("deliveries", F.lit(1).cast("bigint"))
    return last.select("last.*", "deliveries").unionByName(alone)


def anonymize_tweet_files_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Anonymize every landed post line; returns the written posts read back."""
    written = _release_files(spark, tables_dir, secret)
    return written.select(*LINE_KEY, *summary_columns(written))


def release_latest_posts_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Anonymize each landed post once, as last delivered; returns the written posts read back."""
    written = _release_files(spark, tables_dir, secret, latest_only=True)
    counts = ("deliveries", "retweet_count", "favorite_count")
    return written.select(*LINE_KEY, *counts, *summary_columns(written)).select(
        "id", *LINE_KEY, *counts, "text", "user_name", "mention_names", "rt_text", "rt_user_name", "qt_text", "qt_user_name")


def _release_files(spark: SparkSession, tables_dir: str, secret: str | None, latest_only: bool = False) -> DataFrame:
    secret = resolve_secret(spark, secret)
    schema = table(spark, tables_dir, "tweets").schema
    root = work_dir(spark, "file-run")
    dict_store = f"{root}/dictionary"
    seed_store(spark, table(spark, tables_dir, "pseudonym_dict"), dict_store)
    result = anonymize_lines(
        spark, table(spark, tables_dir, "tweet_lines"), schema, secret, places(spark, tables_dir),
        dict_store, f"{root}/run", latest_only,
    )
    return spark.read.schema(result["schema"]).json(result["posts"])


def utc_day(at: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def replay_runs_dictionary_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Replay landed files as daily runs, each merging into the previous
    run's dictionary version; report growth per run.

    Days run in order because each reads the version written by the one
    before; within a day all work is distributed.
    """
    secret = resolve_secret(spark, secret)
    schema = table(spark, tables_dir, "tweets").schema
    root = work_dir(spark, "replay")
    dict_store = f"{root}/dictionary"
    seed_store(spark, table(spark, tables_dir, "pseudonym_dict"), dict_store)
    lines = table(spark, tables_dir, "tweet_lines").withColumn("run_day", utc_day(F.col("received_at")))
    classified = classify_to_table(spark, lines, f"{root}/classified", schema, ("run_day",))
    per_day = (
        classified.groupBy("run_day")
        .agg(F.count_if(F.col("kind").isin(*ndjson.KIND_POST)).alias("posts"))
        .orderBy("run_day")
        .collect()
    )
    rows = store.read_version(spark, dict_store).count()
    report = []
    for day in per_day:
        posts = posts_of(classified.filter(F.col("run_day") == F.lit(day["run_day"])), schema)
        stored = store.read_version(spark, dict_store)
        add_to_store(posts, secret, stored, dict_store, order_cols=("received_at", *LINE_KEY))
        written = store.read_version(spark, dict_store).count()
        report.append((day["run_day"], day["posts"], written - rows, written))
        rows = written
    return spark.createDataFrame(report, "run_day date, posts bigint, new_entries bigint, dictionary_rows bigint")


def sink_jsonl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every post as JSON lines and read the lines back."""
    tweets = table(spark, tables_dir, "tweets")
    out = work_dir(spark, "jsonl")
    write_jsonl(tweets, out)
    lines = spark.read.text(out)
    doc = F.parse_json("value")
    n_keys = F.size(F.json_object_keys(F.col("value")))
    return lines.select(
        F.try_variant_get(doc, "$.id", "bigint").alias("id"),
        n_keys.cast("int").alias("n_keys"),
        F.try_variant_get(doc, "$.quoted_status_id", "bigint").alias("quoted_status_id"),
        F.is_variant_null(F.variant_get(doc, "$.text", "variant")).alias("text_is_null"),
    )


def sink_pseudonym_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the dictionary as a new version and read that version back."""
    dict_store = work_dir(spark, "dictionary-store")
    stored = table(spark, tables_dir, "pseudonym_dict")
    store.write_next_version(spark, stored, dict_store)
    version, _ = store.write_next_version(spark, stored, dict_store)
    return store.read_version(spark, dict_store, version)


def export_pseudonym_map_legacy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dictionary in the legacy single-object shape and read it back."""
    path = work_dir(spark, "legacy-export")
    entries = store.legacy_written_entries(table(spark, tables_dir, "pseudonym_dict"))
    store.write_single_object(entries, path)
    back = store.read_single_object(spark, path, "written")
    return back.select(
        F.col("key").alias("pseudonym_key"), "name", "screen_name"
    )
