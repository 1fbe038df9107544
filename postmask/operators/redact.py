"""Redacting text fields of posts at every nesting level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postmask.functions.text import ColumnFn, Policy, compose_policy, default_policy
from postmask.functions.urls import expand_links
from postmask.operators.nesting import BAGS, Level, levels, rewrite_levels
from postmask.operators.places import redact_places

_TMP = "__postmask_text_"
_ARR = "__postmask_texts"


def apply_policy_bound(
    df: DataFrame,
    sources: dict[str, Column],
    place_pattern,
    policy: Policy | None = None,
    first: Sequence[ColumnFn] = (),
) -> DataFrame:
    """Add columns ``sources`` and run the policy over each, one projection
    per rule stage.  The steps in ``first`` make the texts that the rules get.

    Binding each stage's output to a column keeps the plan linear: a rule that
    reads its input several times (the card rule splits and re-joins the text)
    refers to a column, not to a copy of every earlier rule.  ``place_pattern``
    is a pattern string, None, or what :func:`gazetteer_places` returns; the
    place rule, which runs last, is then a step of its own.
    """
    pattern = place_pattern if isinstance(place_pattern, str) else None
    table = place_pattern if pattern is None else None
    steps = [*first, *compose_policy(None, pattern, policy)]
    if len(sources) == 1:
        out = df.withColumns(sources)
        for step in steps:
            out = out.withColumns({n: step(F.col(n)) for n in sources})
    else:
        # Several texts per row (one per post level) travel as one array, so
        # each stage is a single expression applied to every element rather
        # than one copy of the stage per text.
        names = list(sources)
        out = df.withColumn(_ARR, F.array(*[sources[n] for n in names]))
        for step in steps:
            out = out.withColumn(_ARR, F.transform(F.col(_ARR), step))
        out = out.withColumns({n: F.get(F.col(_ARR), i) for i, n in enumerate(names)}).drop(_ARR)
    action = (default_policy() if policy is None else policy).get("LOCATION")
    if table is not None and action is not None:
        out = redact_places(out, list(sources), table, action)
    return out


def _linked_text(level: Level, text: Column) -> Column:
    """A text with the links of its level's bags, in one form for all levels."""

    def listed(field: str) -> Column:
        lists = [level.col(b, "urls", field) for b in BAGS if level.has(b, "urls", field)]
        return F.concat(*[F.coalesce(x.cast("array<string>"), F.array().cast("array<string>")) for x in lists or [F.array()]])

    return F.struct(text.alias("text"), listed("url").alias("url"), listed("expanded_url").alias("expanded_url"))


def _expanded(linked: Column) -> Column:
    pair = lambda a, b: F.struct(a.alias("url"), b.alias("expanded_url"))
    return expand_links(linked["text"], F.zip_with(linked["url"], linked["expanded_url"], pair))


def level_links(level: Level) -> list[Column]:
    """The link lists of a level, entities first, then extended_entities."""
    return [level.col(b, "urls") for b in BAGS if level.has(b, "urls")]


def bind_texts(
    df: DataFrame,
    place_pattern,
    fields: Sequence[str] = ("text",),
    policy: Policy | None = None,
    expand_first: bool = False,
    first: ColumnFn | None = None,
) -> tuple[DataFrame, dict[tuple[str, str], str]]:
    """Redacted copies of ``fields`` at every level, as temporary columns.

    Returns the frame with the columns added and a map from (level path,
    field) to column name; :func:`text_edit` puts them back in place.
    """
    temps: dict[tuple[str, str], str] = {}
    sources: dict[str, Column] = {}
    for lv in levels(df.schema):
        for f in fields:
            parts = tuple(f.split("."))
            if not isinstance(lv.type_of(*parts), StringType):
                continue
            src = _linked_text(lv, lv.col(*parts)) if expand_first else lv.col(*parts)
            name = f"{_TMP}{len(temps)}"
            temps[(lv.path, f)] = name
            sources[name] = src
    if not temps:
        return df, temps
    # Links are expanded by one expression for the texts of all levels.
    steps = ([_expanded] if expand_first else []) + ([first] if first else [])
    return apply_policy_bound(df, sources, place_pattern, policy, steps), temps


def text_edit(temps: dict[tuple[str, str], str], fields: Sequence[str]):
    """A level edit that writes the bound texts back into their fields."""

    def edit(lv: Level) -> dict[str, Column]:
        changes: dict[str, Column] = {}
        for f in fields:
            key = (lv.path, f)
            if key not in temps:
                continue
            parts = f.split(".")
            value = F.col(temps[key])
            if len(parts) == 1:
                changes[f] = value
            else:
                base = changes.get(parts[0], lv.col(parts[0]))
                changes[parts[0]] = base.withField(".".join(parts[1:]), value)
        return changes

    return edit


def redact_fields(
    df: DataFrame,
    place_pattern,
    fields: Sequence[str] = ("text",),
    policy: Policy | None = None,
    expand_first: bool = False,
    first: ColumnFn | None = None,
) -> DataFrame:
    """Apply the redaction policy to ``fields`` at every level of every post.

    ``fields`` are dotted paths inside a post (``text``,
    ``extended_tweet.full_text``); paths absent from the schema are skipped.
    With ``expand_first`` the short links of the level's entity bags are
    expanded before redaction; then ``first`` rewrites the text.  Null values
    stay null.
    """
    out, temps = bind_texts(df, place_pattern, fields, policy, expand_first, first)
    if not temps:
        return df
    return rewrite_levels(out, text_edit(temps, fields)).drop(*temps.values())


def redact_column(
    df: DataFrame,
    column: str,
    place_pattern: str | None,
    policy: Policy | None = None,
    output: str | None = None,
) -> DataFrame:
    """Redact one flat text column (documents, conversation turns, ...)."""
    tmp = f"{_TMP}flat"
    out = apply_policy_bound(df, {tmp: F.col(column)}, place_pattern, policy)
    return out.withColumn(output or column, F.col(tmp)).drop(tmp)


def expand_urls(df: DataFrame) -> DataFrame:
    """Replace short links in ``text`` by their full links at every level."""

    def edit(lv: Level) -> dict[str, Column]:
        if not isinstance(lv.type_of("text"), StringType):
            return {}
        return {"text": expand_links(lv.col("text"), *level_links(lv))}

    return rewrite_levels(df, edit)


def redact_by_value(text: Column, findings: Column) -> Column:
    """The legacy replacement rule over precomputed findings.

    ``findings`` is the rule-ordered array of detect_pii.  For each finding in
    order, if its value still occurs in the current text, every occurrence of
    it is replaced by its replacement (the placeholder, or the cleaned form
    for a web address); otherwise it is skipped.
    """
    from postmask.functions import patterns as P

    ranked = F.transform(
        findings,
        lambda f: F.struct(
            _type_rank(f["entity_type"]).alias("r"),
            f["start"].alias("start"),
            f["end"].alias("end"),
            f["entity_type"].alias("entity_type"),
            f["value"].alias("value"),
        ),
    )
    ordered = F.array_sort(ranked)

    def replacement(f: Column) -> Column:
        url = F.regexp_replace(f["value"], F.lit(P.URL_PATTERN), F.lit(P.URL_REPLACEMENT))
        return F.when(f["entity_type"] == "URL", url).otherwise(
            F.concat(F.lit("<"), f["entity_type"], F.lit(">"))
        )

    out = F.aggregate(
        ordered,
        text,
        lambda t, f: F.when(F.instr(t, f["value"]) > 0, F.replace(t, f["value"], replacement(f))).otherwise(t),
    )
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(out)


def _type_rank(entity_type: Column) -> Column:
    from postmask.functions import patterns as P

    rank = F.lit(len(P.POLICY_ORDER))
    for i, t in reversed(list(enumerate(P.POLICY_ORDER))):
        rank = F.when(entity_type == t, F.lit(i)).otherwise(rank)
    return rank
