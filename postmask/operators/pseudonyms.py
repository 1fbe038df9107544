"""Pseudonyms for authors and mentioned accounts, and the pseudonym dictionary.

The identity of an account is its display name, compared exactly.  A name's
pseudonym is the smallest one a stored dictionary gives it, else the keyed
hash of :func:`postmask.functions.hashing.pseudonym_hash`.

Scale notes.  Without a stored dictionary the rewrite is a pure projection:
no shuffle.  With one, the per-row lookup is done without collecting the
dictionary anywhere: each row gets a key derived from its set of names, the
distinct (key, name) pairs are joined to the dictionary (one row per name),
regrouped into a small map per key, and the map is joined back on the key.
Hot keys (one account writing a third of all posts) are pre-aggregated before
any shuffle, and the final join leaves skewed partitions to adaptive
execution (skew-join splitting, or a broadcast when the map side turns out
small at run time).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmask.functions.hashing import pseudonym_hash
from postmask.operators.nesting import BAGS, Level, level_array, rewrite_levels

ROLES = (("author", None), ("mention", "entities"), ("extended_mention", "extended_entities"))
IDENTITY_TYPE = (
    "struct<level:string,level_rank:int,role:string,role_rank:int,position:int,"
    "user_id:bigint,name:string,screen_name:string>"
)
_MAP = "__postmask_names"
_KEY = "__postmask_names_key"
_NAMES = "__postmask_name_list"
# Over how many keys the rows with one set of names are spread.
KEY_PARTS = 64


def _identity_struct(lv: Level, role: str, role_rank: int, position: Column, src: Column) -> Column:
    def get(field: str, cast: str) -> Column:
        base = "user" if role == "author" else None
        present = lv.has("user", field) if base else lv.has(BAGS[role_rank - 1], "user_mentions", field)
        return src[field].cast(cast) if present else F.lit(None).cast(cast)

    return F.struct(
        F.lit(lv.path).alias("level"),
        F.lit(lv.rank).alias("level_rank"),
        F.lit(role).alias("role"),
        F.lit(role_rank).alias("role_rank"),
        position.cast("int").alias("position"),
        get("id", "bigint").alias("user_id"),
        get("name", "string").alias("name"),
        get("screen_name", "string").alias("screen_name"),
    )


def _mention_builder(lv: Level, role: str, rank: int):
    def build(m: Column, i: Column) -> Column:
        return _identity_struct(lv, role, rank, i, m)

    return build


def identity_array_for_level(lv: Level) -> Column:
    """Authors and mentioned accounts of one level, in walk order."""
    empty = F.array().cast(f"array<{IDENTITY_TYPE}>")
    parts = []
    if lv.has("user"):
        u = lv.col("user")
        parts.append(
            F.when(u.isNotNull(), F.array(_identity_struct(lv, "author", 0, F.lit(0), u))).otherwise(empty)
        )
    for role, bag in ROLES[1:]:
        rank = 1 if bag == "entities" else 2
        if lv.has(bag, "user_mentions"):
            parts.append(
                F.coalesce(
                    F.transform(lv.col(bag, "user_mentions"), _mention_builder(lv, role, rank)),
                    empty,
                )
            )
    if not parts:
        return empty
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def identity_array(schema) -> Column:
    """All authors and mentioned accounts of a row, at every level, in walk order."""
    return level_array(schema, identity_array_for_level, f"array<{IDENTITY_TYPE}>")


def extract_identities(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per author and per mention element, at every level."""
    return df.select(F.col(key), F.inline(identity_array(df.schema)))


def names_array(schema) -> Column:
    """The distinct non-null names of a row's authors and mentions."""

    def build(lv: Level) -> Column:
        parts = []
        if lv.has("user", "name"):
            parts.append(F.array(lv.col("user", "name").cast("string")))
        for bag in BAGS:
            if lv.has(bag, "user_mentions", "name"):
                parts.append(lv.col(bag, "user_mentions", "name").cast("array<string>"))
        if not parts:
            return F.array().cast("array<string>")
        parts = [F.coalesce(p, F.array().cast("array<string>")) for p in parts]
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    names = level_array(schema, build, "array<string>")
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull()))


def stored_lookup(dictionary: DataFrame) -> DataFrame:
    """The stored dictionary reduced to one pseudonym per name (the smallest)."""
    return dictionary.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("pseudonym").alias("pseudonym")
    )


def name_pseudonyms(names: DataFrame, secret: str, dictionary: DataFrame | None) -> DataFrame:
    """``names`` (column ``name``, distinct) with ``pseudonym`` and ``stored`` added.

    The dictionary is joined by a shuffle: a broadcast would send it through the driver, once
    for each run or batch.
    """
    hashed = pseudonym_hash(F.col("name"), secret)
    if dictionary is None:
        return names.withColumns({"pseudonym": hashed, "stored": F.lit(False)})
    joined = names.join(stored_lookup(dictionary).hint("merge"), "name", "left")
    return joined.withColumns({
        "pseudonym": F.coalesce("pseudonym", hashed), "stored": F.col("pseudonym").isNotNull()})


def distinct_names(df: DataFrame) -> DataFrame:
    """Distinct non-null names of authors and mentions at every level."""
    return (
        df.select(F.explode(names_array(df.schema)).alias("name"))
        .distinct()
    )


def reissued_names(dictionary: DataFrame, secret: str) -> DataFrame:
    """Stored names whose pseudonym isn't their keyed hash with this secret.

    All other entries say what hashing the name gives anyway, so a lookup needs
    only these.
    """
    return stored_lookup(dictionary).where(F.col("pseudonym") != pseudonym_hash(F.col("name"), secret))


def attach_name_map(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add a per-row map from the row's names to their pseudonyms in ``lookup``.

    Rows with the same set of names share a key and a map; a key collision
    only enlarges a map with correct entries, so it cannot give a wrong
    pseudonym.  The key also holds one of ``KEY_PARTS`` numbers that follows from the row,
    so that the posts of one prolific author, or those without names, spread over
    several tasks.  It follows from short columns where there are any, so that collecting
    the names reads no texts.  The posts are dealt out for the maps, but not sorted.
    """
    short = [c for c in ("id", "created_at", "timestamp_ms") if c in df.columns]
    part = F.pmod(F.xxhash64(F.lit(0), *(short or [c for c in ("text",) if c in df.columns])), F.lit(KEY_PARTS))
    keyed = df.withColumn(_NAMES, names_array(df.schema)).withColumn(
        _KEY, F.xxhash64(F.array_sort(F.col(_NAMES)), part)
    )
    pairs = keyed.select(_KEY, F.explode(_NAMES).alias("name")).distinct()
    maps = (
        pairs.join(lookup, "name", "inner")
        .groupBy(_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("name", "pseudonym"))).alias(_MAP))
    )
    return keyed.drop(_NAMES).join(maps.hint("shuffle_hash"), _KEY, "left").drop(_KEY)


def pseudonym_of(name: Column, secret: str, with_map: bool) -> Column:
    hashed = pseudonym_hash(name, secret)
    if not with_map:
        return hashed
    return F.coalesce(F.try_element_at(F.col(_MAP), name), hashed)


def _mention_fixer(p, has_handle: bool):
    def fix(m: Column) -> Column:
        pn = p(m["name"])
        out = m.withField("name", pn)
        return out.withField("screen_name", pn) if has_handle else out

    return fix


def name_edit(secret: str, with_map: bool, authors: bool = True, mentions: bool = True):
    """A level edit that replaces author and mention names by pseudonyms."""
    return replace_names(lambda name: pseudonym_of(name, secret, with_map), authors, mentions)


def mapped_name(name: Column) -> Column:
    """What the row's map gives for a name, else null."""
    return F.try_element_at(F.col(_MAP), name.cast("string"))


def replace_names(p: Callable[[Column], Column], authors: bool = True, mentions: bool = True):
    """A level edit that writes ``p(name)`` as name and handle of authors and mentions."""

    def edit(lv: Level) -> dict[str, Column]:
        changes: dict[str, Column] = {}
        if authors and lv.has("user", "name"):
            u = lv.col("user")
            pn = p(u["name"])
            new_u = u.withField("name", pn)
            if lv.has("user", "screen_name"):
                new_u = new_u.withField("screen_name", pn)
            changes["user"] = new_u
        if mentions:
            for bag in BAGS:
                if not lv.has(bag, "user_mentions", "name"):
                    continue
                fix = _mention_fixer(p, lv.has(bag, "user_mentions", "screen_name"))
                changes[bag] = lv.col(bag).withField(
                    "user_mentions", F.transform(lv.col(bag, "user_mentions"), fix)
                )
        return changes

    return edit


def with_name_map(df: DataFrame, dictionary: DataFrame | None, secret: str) -> DataFrame:
    """``df`` with the per-row stored-name map attached when a dictionary is given."""
    return df if dictionary is None else attach_name_map(df, reissued_names(dictionary, secret))


def drop_name_map(df: DataFrame) -> DataFrame:
    return df.drop(_MAP) if _MAP in df.columns else df


def pseudonymize(
    df: DataFrame,
    secret: str,
    dictionary: DataFrame | None = None,
    authors: bool = True,
    mentions: bool = True,
) -> DataFrame:
    """Replace author and mention names and handles by pseudonyms at every level.

    ``user.name`` and ``user.screen_name`` both become the pseudonym of
    ``user.name``; each element of both mention lists likewise, keeping order
    and other fields.  A null name gives null for both fields.
    """
    src = with_name_map(df, dictionary, secret)
    out = rewrite_levels(src, name_edit(secret, dictionary is not None, authors, mentions))
    return drop_name_map(out)


# ---------------------------------------------------------------------------
# The dictionary.


def build_pseudonym_map(
    df: DataFrame,
    secret: str,
    dictionary: DataFrame | None = None,
    order_key: str = "id",
    order_cols: tuple[str, ...] | None = None,
) -> DataFrame:
    """This run's entries: one row per (pseudonym, name), the last handle winning.

    "Last" follows ``order_key`` ascending (nulls first), then the walk order
    within the post (level, author before mentions before extended mentions,
    list position), then the greatest handle with nulls least.  ``max_by`` is
    computed partially on each task before the shuffle, so a name that
    appears in a third of all rows costs one partial row per task, and the stored
    dictionary is joined to one row per name.
    """
    cols = tuple(order_cols) if order_cols else (order_key,)
    ordering = F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c in cols])
    ids = extract_identities(df.withColumn("__postmask_order", ordering), "__postmask_order")
    order = F.struct(
        F.col("__postmask_order"),
        F.col("level_rank"),
        F.col("role_rank"),
        F.col("position"),
        F.col("screen_name").isNotNull(),
        F.coalesce(F.col("screen_name"), F.lit("")),
    )
    latest = ids.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.max_by(F.col("screen_name"), order).alias("screen_name")
    )
    return name_pseudonyms(latest, secret, dictionary).select("pseudonym", "name", "screen_name")


def merge_pseudonym_map(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows (distinct) with source 'stored', plus new rows whose
    pseudonym is not any stored pseudonym, with source 'new'."""
    old = stored.select("pseudonym", "name", "screen_name").distinct()
    add = new.select("pseudonym", "name", "screen_name").join(
        old.select("pseudonym").distinct().hint("merge"), "pseudonym", "left_anti"
    )
    return old.withColumn("source", F.lit("stored")).unionByName(
        add.withColumn("source", F.lit("new"))
    )


def pseudonym_collisions(dictionary: DataFrame) -> DataFrame:
    """Pseudonyms that stand for two or more distinct names."""
    return (
        dictionary.groupBy("pseudonym")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .withColumn("n_names", F.size("names").cast("bigint"))
        .filter(F.col("n_names") >= 2)
        .select("pseudonym", "n_names", "names")
    )


def dictionary_lookup_view(dictionary: DataFrame) -> DataFrame:
    """One row per stored name: smallest pseudonym, number of pseudonyms and
    the greatest handle seen with that name and pseudonym."""
    per_name = dictionary.groupBy("name").agg(
        F.min("pseudonym").alias("pseudonym"),
        F.count_distinct("pseudonym").alias("n_pseudonyms"),
    )
    handles = dictionary.groupBy("name", "pseudonym").agg(F.max("screen_name").alias("screen_name"))
    return per_name.join(handles, ["name", "pseudonym"], "left").select(
        "name", "pseudonym", "n_pseudonyms", "screen_name"
    )


def name_conflicts(dictionary: DataFrame) -> DataFrame:
    """Names that the dictionary maps to several distinct pseudonyms."""
    return (
        dictionary.groupBy("name")
        .agg(F.array_sort(F.collect_set("pseudonym")).alias("pseudonyms"))
        .withColumn("n_pseudonyms", F.size("pseudonyms").cast("bigint"))
        .filter(F.col("n_pseudonyms") >= 2)
        .select("name", "n_pseudonyms", "pseudonyms", F.col("pseudonyms")[0].alias("kept"))
    )

