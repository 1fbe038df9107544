"""Walking the nested levels of a post.

A post may embed a retweeted and a quoted post of the same shape, and those
may embed further posts.  Spark types cannot be recursive, so the schema is
unrolled to a fixed depth; the functions here walk whatever depth the given
schema has, touch only fields that exist, and rebuild each level with
``withField`` so that every other field passes through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

EMBEDDED = ("retweeted_status", "quoted_status")
BAGS = ("entities", "extended_entities")


@dataclass(frozen=True)
class Level:
    """One post level: its path parts from the top and its struct type."""

    parts: tuple[str, ...]
    schema: StructType
    rank: int

    @property
    def path(self) -> str:
        """Dotted path of the level, '' for the top level."""
        return ".".join(self.parts)

    def col(self, *names: str) -> Column:
        """A column inside this level, e.g. ``level.col('user', 'name')``."""
        return F.col(".".join(f"`{p}`" for p in self.parts + names))

    def has(self, *names: str) -> bool:
        return field_type(self.schema, names) is not None

    def type_of(self, *names: str) -> DataType | None:
        return field_type(self.schema, names)


def field_type(schema: DataType, names) -> DataType | None:
    t = schema
    for n in names:
        if isinstance(t, ArrayType):
            t = t.elementType
        if not isinstance(t, StructType) or n not in t.fieldNames():
            return None
        t = t[n].dataType
    return t


def levels(schema: StructType) -> list[Level]:
    """All post levels of ``schema`` in pre-order: a post, then its retweeted
    post walked the same way, then its quoted post."""
    out: list[Level] = []

    def walk(parts, s):
        out.append(Level(parts, s, len(out)))
        for name in EMBEDDED:
            if name not in s.fieldNames():
                continue
            t = s[name].dataType
            if not isinstance(t, StructType):
                raise TypeError(
                    f"embedded post {'.'.join(parts + (name,))} has type {t.simpleString()}; "
                    "it must be read as a struct so that it can be rewritten"
                )
            walk(parts + (name,), t)

    walk((), schema)
    return out


def iter_children(level: Level, all_levels: list[Level]) -> Iterator[Level]:
    for lv in all_levels:
        if len(lv.parts) == len(level.parts) + 1 and lv.parts[:-1] == level.parts:
            yield lv


Edit = Callable[[Level], dict[str, Column]]


def rewrite_levels(df: DataFrame, edit: Edit) -> DataFrame:
    """Apply ``edit`` at every level and put the results back in place.

    ``edit(level)`` returns new values for top-level fields of that level
    (names of that level's struct).  Embedded posts are rebuilt bottom-up
    with ``withField``, which leaves a null embedded post null.
    """
    all_levels = levels(df.schema)

    def rebuilt(level: Level) -> dict[str, Column]:
        changes = dict(edit(level))
        for child in iter_children(level, all_levels):
            child_changes = rebuilt(child)
            if child_changes:
                c = level.col(child.parts[-1])
                for name, value in child_changes.items():
                    c = c.withField(name, value)
                changes[child.parts[-1]] = c
        return changes

    top = rebuilt(all_levels[0])
    return df.withColumns(top) if top else df


def level_array(df_schema: StructType, build: Callable[[Level], Column], element_type: str) -> Column:
    """Concatenate ``build(level)`` arrays over all levels into one array.

    Used to turn per-level items (identities, links, findings) into one array
    per row, so a single scan and an ``inline`` give the long table instead
    of one scan per level.
    """
    parts = [F.coalesce(build(lv), F.array().cast(element_type)) for lv in levels(df_schema)]
    return F.concat(*parts) if len(parts) > 1 else parts[0]
