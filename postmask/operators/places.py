"""Finding the place names of a gazetteer in texts.

A gazetteer of up to ``MAX_PLACE_NAMES`` names is sent to every worker once, which
looks for all names in one pass.  A larger one stays a table that the texts'
spans are joined to.  Both find the same places.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmask.functions.patterns import WHITE
from postmask.functions.places import PlaceNames
from postmask.functions.text import find_spans

# Most distinct place names that workers hold in memory.
MAX_PLACE_NAMES = 200_000


def clean_place_names(gazetteer: DataFrame, column: str = "name") -> DataFrame:
    """Distinct place names with surrounding white space removed, empties dropped."""
    trimmed = F.regexp_replace(F.col(column), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return (
        gazetteer.select(trimmed.alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy(F.lower("name").alias("folded"))
        .agg(F.min("name").alias("name"))
        .select("name")
    )


# A name is a sequence of these: a run of word characters, or one other sign.
_TOKEN = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_" + WHITE + "]"
_KEY, _TOKENS, _HITS = "__postmask_text_key", "__postmask_tokens", "__postmask_places"


# Rows whose texts are Python strings at once; documents can be long.
ROWS = 64


def _by_parts(rows: pa.Array, change: Callable[[list], list], kind: pa.DataType) -> pa.Array:
    """What ``change`` makes of the rows, some at a time."""
    parts = [pa.array(change(rows.slice(at, ROWS).to_pylist()), kind) for at in range(0, len(rows), ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


@dataclass
class SharedPlaces:
    """A gazetteer that every worker holds.

    Texts come as arrays, one for each row, so that all texts of a row travel together.
    """

    names: Broadcast[PlaceNames]

    def spans(self, texts: Column) -> Column:
        """The places in each text, as ``array<array<struct<start int, end int>>>``."""
        names, returned = self.names, "array<array<struct<start:int,end:int>>>"

        @F.arrow_udf(returned)
        def find(rows: pa.Array) -> pa.Array:
            find, none = names.value.find, []
            span = lambda s: {"start": s[0], "end": s[1]}
            found = lambda part: [[none if t is None else list(map(span, find(t))) for t in row] for row in part]
            return _by_parts(rows, found, pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))))

        return find(texts)

    def replaced(self, texts: Column, placeholder: str) -> Column:
        """The texts with every place replaced."""
        names = self.names

        @F.arrow_udf("array<string>")
        def replace(rows: pa.Array) -> pa.Array:
            replace = names.value.replace
            changed = lambda part: [[None if t is None else replace(t, placeholder) for t in row] for row in part]
            return _by_parts(rows, changed, pa.list_(pa.string()))

        return replace(texts)


@dataclass
class PlaceTable:
    """A gazetteer kept as a table: lower-cased names and their longest token count."""

    names: DataFrame
    max_tokens: int


def place_table(names: DataFrame) -> PlaceTable:
    """Names (column ``name``, trimmed, distinct) as a table to join to."""
    longest = names.agg(F.max(F.size(F.regexp_extract_all("name", F.lit(_TOKEN), F.lit(0))))).first()[0]
    return PlaceTable(names.select(F.lower("name").alias("name")).distinct(), int(longest or 1))


def gazetteer_places(gazetteer: DataFrame | None, column: str = "name", max_names: int = MAX_PLACE_NAMES):
    """:class:`SharedPlaces` for a gazetteer within ``max_names``, else a :class:`PlaceTable`."""
    if gazetteer is None:
        return None
    names = clean_place_names(gazetteer, column)
    rows = names.limit(max_names + 1).collect()
    if len(rows) <= max_names:
        return SharedPlaces(gazetteer.sparkSession.sparkContext.broadcast(PlaceNames(r["name"] for r in rows)))
    return place_table(names)


def _candidates(text: Column, tokens: Column, k: int) -> Column:
    """All spans of up to ``k`` tokens that touch no further word character, with their text."""

    def ends_of(first: Column, i: Column) -> Column:
        ends = F.filter(F.slice(tokens, i + 1, F.lit(k)), lambda t: t["ends"])
        spans = F.transform(ends, lambda t: F.struct(
            first["start"].alias("start"), t["end"].alias("end"),
            F.lower(F.substring(text, first["start"] + 1, t["end"] - first["start"])).alias("name")))
        return F.when(first["starts"], spans).otherwise(F.array())

    return F.flatten(F.transform(tokens, ends_of))


def _bounded(tokens: Column) -> Column:
    """The tokens with whether a name may start or end at each."""

    def touches(a: Column, b: Column) -> Column:
        # Runs are as long as can be, so only a sign can touch a word character outside.
        return F.coalesce(a["end"] == b["start"], F.lit(False))

    def is_word(t: Column) -> Column:
        return F.coalesce(t["value"].rlike(r"^[\p{L}\p{Nd}_]"), F.lit(False))

    def bound(t: Column, i: Column) -> Column:
        before, after = F.get(tokens, i - 1), F.get(tokens, i + 1)
        return F.struct(
            t["start"], t["end"],
            (~(is_word(before) & touches(before, t))).alias("starts"),
            (~(is_word(after) & touches(t, after))).alias("ends"))

    return F.transform(tokens, bound)


def _choose(spans: Column) -> Column:
    """Leftmost, then longest, non-overlapping spans, in text order."""
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("neg_end")))
    )
    init = F.struct(F.lit(0).alias("pos"), F.array().cast("array<struct<start:int,end:int>>").alias("kept"))

    def step(acc: Column, s: Column) -> Column:
        start, end = s["start"], -s["neg_end"]
        take = start >= acc["pos"]
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        return F.struct(
            F.when(take, end).otherwise(acc["pos"]).alias("pos"),
            F.when(take, F.concat(acc["kept"], F.array(span))).otherwise(acc["kept"]).alias("kept"),
        )

    return F.aggregate(ordered, init, step)["kept"]


def with_place_spans(df: DataFrame, columns: list[str], table: SharedPlaces | PlaceTable, output: str) -> DataFrame:
    """Add ``output``: for each of ``columns`` by its position from 1, the places in its text.

    The value is an array of, or a map to, arrays of ``(start, end)``.  In a join, it is null for a
    row without places.  There a digest of the row's texts stands for them in every shuffle, and
    equal texts are joined to the names once.
    """
    if isinstance(table, SharedPlaces):
        return df.withColumn(output, table.spans(F.array(*[F.col(c) for c in columns])))
    keyed = df.withColumn(_KEY, F.md5(F.to_json(F.array(*[F.col(c) for c in columns]))))
    texts = keyed.select(_KEY, F.posexplode(F.array(*[F.col(c) for c in columns])).alias("slot", "t"))
    tokens = texts.where("t IS NOT NULL").withColumn(_TOKENS, find_spans(F.col("t"), _TOKEN))
    tokens = tokens.withColumn(_TOKENS, _bounded(F.col(_TOKENS)))
    spans = tokens.select(_KEY, "slot", F.inline(_candidates(F.col("t"), F.col(_TOKENS), table.max_tokens))).distinct()
    found = spans.join(table.names, "name").groupBy(_KEY, "slot").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    chosen = found.select(_KEY, F.struct(F.col("slot") + 1, _choose(F.col("spans")).alias("spans")).alias("entry"))
    maps = chosen.groupBy(_KEY).agg(F.map_from_entries(F.collect_list("entry")).alias(output))
    return keyed.join(maps, _KEY, "left").drop(_KEY)


def _replaced(text: Column, spans: Column, action: "str | Callable[[Column], Column]") -> Column:
    """``text`` with its spans replaced."""
    init = F.struct(F.lit(0).alias("pos"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["pos"] + 1, s["start"] - acc["pos"])
        place = F.substring(text, s["start"] + 1, s["end"] - s["start"])
        new = F.coalesce(action(place), F.lit("")) if callable(action) else F.lit(action)
        return F.struct(s["end"].alias("pos"), F.concat(acc["out"], before, new).alias("out"))

    done = F.aggregate(spans, init, step)
    return F.concat(done["out"], F.substring(text, done["pos"] + 1, F.length(text)))


def redact_places(df: DataFrame, columns: list[str], table: SharedPlaces | PlaceTable, action) -> DataFrame:
    """Replace place names in ``columns`` by ``action``: a text, or a function of the name."""
    if isinstance(table, SharedPlaces) and isinstance(action, str):
        out = df.withColumn(_HITS, table.replaced(F.array(*[F.col(c) for c in columns]), action))
        return out.withColumns({c: F.get(F.col(_HITS), i) for i, c in enumerate(columns)}).drop(_HITS)
    out = with_place_spans(df, columns, table, _HITS)
    spans = {c: F.try_element_at(F.col(_HITS), F.lit(i)) for i, c in enumerate(columns, 1)}
    changed = {c: F.when(s.isNull(), F.col(c)).otherwise(_replaced(F.col(c), s, action)) for c, s in spans.items()}
    return out.withColumns(changed).drop(_HITS)


def with_place_findings(df: DataFrame, text: str, table: SharedPlaces | PlaceTable, output: str) -> DataFrame:
    """``df`` with ``output``: the LOCATION findings of ``text`` as an array of
    ``(entity_type, start, end, value)``, empty when there are none."""
    out = with_place_spans(df, [text], table, _HITS)
    found = F.transform(
        F.try_element_at(F.col(_HITS), F.lit(1)),
        lambda s: F.struct(
            F.lit("LOCATION").alias("entity_type"), s["start"].alias("start"), s["end"].alias("end"),
            F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"]).alias("value")))
    return out.withColumn(output, F.coalesce(found, F.array().cast(
        "array<struct<entity_type:string,start:int,end:int,value:string>>"))).drop(_HITS)
