"""The anonymization pipeline: links expanded, text redacted and names replaced
by pseudonyms at every nesting level, plus the run's dictionary update.

The post path is a narrow scan, one projection per redaction rule and a
write; it shuffles only for the stored-dictionary lookup (see
:mod:`postmask.operators.pseudonyms`).  Every row of the input is kept,
repeats and null ids included.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postmask.functions.text import Policy
from postmask.operators.nesting import rewrite_levels
from postmask.operators.pseudonyms import (
    build_pseudonym_map,
    drop_name_map,
    merge_pseudonym_map,
    name_edit,
    with_name_map,
)
from postmask.operators.redact import bind_texts, text_edit
from postmask.sources import dictionary as store
from postmask.sources.sinks import write_jsonl


def resolve_secret(spark: SparkSession, secret: str | None) -> str:
    """The pseudonym secret: the argument, else ``spark.postmask.secret``,
    else the ``POSTMASK_SECRET`` environment variable.  There is no default."""
    if secret:
        return secret
    conf = spark.conf.get("spark.postmask.secret", None)
    if conf:
        return conf
    env = os.environ.get("POSTMASK_SECRET")
    if env:
        return env
    raise ValueError(
        "no pseudonym secret: pass secret=..., or set spark.postmask.secret or POSTMASK_SECRET"
    )


def anonymize_posts(
    posts: DataFrame,
    secret: str,
    place_pattern: str | None,
    dictionary: DataFrame | None = None,
    text_fields=("text",),
    policy: Policy | None = None,
) -> DataFrame:
    """Expand links, redact text and pseudonymize names at every level.

    The stored-name map is attached first (its lookup reads only the name
    fields of the input), the texts are redacted into bound columns, and one
    pass over the levels writes names and texts back, so each nested post
    struct is rebuilt once.
    """
    named = with_name_map(posts, dictionary, secret)
    bound, temps = bind_texts(named, place_pattern, text_fields, policy, expand_first=True)
    names = name_edit(secret, dictionary is not None)
    texts = text_edit(temps, text_fields)

    def edit(lv):
        changes = names(lv)
        changes.update(texts(lv))
        return changes

    out = rewrite_levels(bound, edit).drop(*temps.values())
    return drop_name_map(out)


def summary_columns(anonymized: DataFrame) -> list[Column]:
    """Compact view of an anonymized post: text and names at the top level,
    in the retweeted post and in the quoted post."""
    cols = anonymized.columns

    def opt(path: str, cast: str) -> Column:
        head = path.split(".")[0]
        if head not in cols:
            return F.lit(None).cast(cast)
        return F.col(path).cast(cast)

    mentions = (
        F.transform(F.col("entities.user_mentions"), lambda m: m["name"]).cast("array<bigint>")
        if "entities" in cols
        else F.lit(None).cast("array<bigint>")
    )
    return [
        F.col("id").cast("bigint").alias("id"),
        F.col("text").alias("text"),
        opt("user.name", "bigint").alias("user_name"),
        opt("user.screen_name", "bigint").alias("user_screen_name"),
        mentions.alias("mention_names"),
        opt("retweeted_status.text", "string").alias("rt_text"),
        opt("retweeted_status.user.name", "bigint").alias("rt_user_name"),
        opt("quoted_status.text", "string").alias("qt_text"),
        opt("quoted_status.user.name", "bigint").alias("qt_user_name"),
    ]


def update_dictionary(
    posts: DataFrame,
    secret: str,
    stored: DataFrame | None,
    order_key: str = "id",
    order_cols: tuple[str, ...] | None = None,
) -> DataFrame:
    """This run's entries merged into the stored dictionary, stored rows winning.

    Columns pseudonym, name, screen_name, source ('stored' or 'new').
    """
    new = build_pseudonym_map(posts, secret, stored, order_key, order_cols)
    if stored is None:
        return new.select("pseudonym", "name", "screen_name", F.lit("new").alias("source"))
    return merge_pseudonym_map(stored, new)


def add_to_store(
    posts: DataFrame, secret: str, stored: DataFrame | None, dictionary_store: str,
    order_key: str = "id", order_cols: tuple[str, ...] | None = None,
) -> int:
    """Write this run's new entries as the next version of the store; ``stored`` is its latest."""
    merged = update_dictionary(posts, secret, stored, order_key, order_cols)
    return store.add_entries(posts.sparkSession, merged.where("source = 'new'"), dictionary_store)


@dataclass
class RunResult:
    posts_path: str
    posts_schema: StructType
    dictionary_version: int


def run_anonymization(
    spark: SparkSession,
    posts: DataFrame,
    output: str,
    dictionary_store: str,
    secret: str,
    place_pattern: str | None,
    order_key: str = "id",
    text_fields=("text",),
    finish: Callable[[DataFrame], DataFrame] = lambda posts: posts,
) -> RunResult:
    """One batch run: write anonymized posts as JSON lines and add the new names
    to ``dictionary_store`` as its next version.

    ``finish`` changes the anonymized posts before they are written.  The dictionary version that is read is never written to.
    """
    stored = store.read_version(spark, dictionary_store)
    anonymized = finish(anonymize_posts(posts, secret, place_pattern, stored, text_fields))
    write_jsonl(anonymized, output)
    return RunResult(output, anonymized.schema, add_to_store(posts, secret, stored, dictionary_store, order_key))
