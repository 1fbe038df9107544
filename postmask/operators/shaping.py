"""Reshaping posts: entity bags, null defaults, field groups and trial limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructType

from postmask.operators.nesting import BAGS, Level, rewrite_levels

# Field groups of a post.  The core group leaves out the text on purpose.
CORE_FIELDS = (
    "created_at", "id_str", "truncated", "user", "geo", "coordinates", "place",
    "contributors", "is_quote_status", "quote_count", "reply_count", "retweet_count",
    "favorite_count", "entities", "favorited", "retweeted", "possibly_sensitive",
    "filter_level", "lang", "timestamp_ms", "display_text_range", "extended_tweet",
    "extended_entities", "withheld_in_countries",
)
REPLY_FIELDS = (
    "in_reply_to_status_id", "in_reply_to_status_id_str", "in_reply_to_user_id",
    "in_reply_to_user_id_str", "in_reply_to_screen_name",
)
RETWEET_FIELDS = (
    "retweeted_status", "quoted_status_id", "quoted_status_id_str", "quoted_status",
    "quoted_status_permalink",
)
FIELD_GROUPS = {"core": CORE_FIELDS, "reply": REPLY_FIELDS, "retweet": RETWEET_FIELDS}


def select_field_groups(df: DataFrame, group: str) -> DataFrame:
    """Keep the fields of one named group that exist, in the group's order."""
    fields = FIELD_GROUPS[group]
    present = [f for f in fields if f in df.columns]
    return df.select(*[F.col(f"`{f}`") for f in present])


def merged_bag(level: Level) -> Column | None:
    """The merged entity bag of one level, or None if the level has no bag.

    For each list, the extended bag's list wins when that bag is present and
    the list is not null (an empty list wins too); otherwise the base list.
    Lists are replaced, never concatenated.
    """
    bags = [b for b in BAGS if level.has(b)]
    if not bags:
        return None
    names: list[str] = []
    types = {}
    for b in bags:
        t = level.type_of(b)
        if not isinstance(t, StructType):
            continue
        for f in t.fields:
            if f.name not in types:
                names.append(f.name)
                types[f.name] = f.dataType
    fields = []
    for name in names:
        cand = []
        if level.has("extended_entities", name):
            cand.append(level.col("extended_entities", name))
        if level.has("entities", name):
            cand.append(level.col("entities", name).cast(types[name]))
        fields.append((F.coalesce(*cand) if len(cand) > 1 else cand[0]).alias(name))
    return F.struct(*fields)


def merge_entities(df: DataFrame) -> DataFrame:
    """Replace both entity bags by ``new_full_entities`` at every level."""

    def edit(level: Level):
        bag = merged_bag(level)
        return {} if bag is None else {"new_full_entities": bag}

    merged = rewrite_levels(df, edit)
    return drop_bags(merged)


def drop_bags(df: DataFrame) -> DataFrame:
    from postmask.operators.nesting import levels

    def edit(level: Level):
        return {}

    out = df.drop(*[b for b in BAGS if b in df.columns])
    for lv in levels(out.schema)[1:]:
        c = F.col(".".join(f"`{p}`" for p in lv.parts))
        for b in BAGS:
            if lv.has(b):
                c = c.dropFields(b)
        if any(lv.has(b) for b in BAGS):
            out = _set_path(out, lv.parts, c)
    return out


def _set_path(df: DataFrame, parts: tuple[str, ...], value: Column) -> DataFrame:
    if len(parts) == 1:
        return df.withColumn(parts[0], value)
    top = F.col(f"`{parts[0]}`").withField(".".join(f"`{p}`" for p in parts[1:]), value)
    return df.withColumn(parts[0], top)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill null top-level values by type: '' for strings, 0 for numbers and
    an empty array for arrays.  Booleans, structs and nested fields stay."""
    changes = {}
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            changes[f.name] = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, NumericType):
            changes[f.name] = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, ArrayType):
            changes[f.name] = F.coalesce(c, F.array().cast(f.dataType))
    return df.withColumns(changes) if changes else df


def limit_posts(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` posts in a stated order, for a quick trial run.

    Spark plans ``orderBy(...).limit(n)`` as a top-k: each task keeps its own
    best ``n`` rows and only those reach the final merge.
    """
    if order is None:
        order = [
            F.col("id").asc_nulls_last(),
            F.col("retweet_count").asc_nulls_first(),
            F.col("favorite_count").asc_nulls_first(),
        ]
    return df.orderBy(*order).limit(n)
