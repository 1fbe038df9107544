"""Finding personal data: typed spans with code-point offsets."""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from postmask.functions import patterns as P
from postmask.functions.text import detect_pii, find_spans
from postmask.operators.places import with_place_findings

FINDING_TYPE = "array<struct<entity_type:string,start:int,end:int,value:string>>"
# Entity types the default policy handles; findings of other types are left
# in the text.
POLICY_TYPES = frozenset(P.POLICY_ORDER)


def with_findings(df: DataFrame, places, text: str = "text", output: str = "found") -> DataFrame:
    """``df`` with ``output``: the findings of the seven rules on ``text``, in rule order.

    ``places`` is a pattern, None, or what :func:`gazetteer_places` returns.
    """
    if places is None or isinstance(places, str):
        return df.withColumn(output, detect_pii(F.col(text), places))
    others = detect_pii(F.col(text), None, [t for t in P.POLICY_ORDER if t != "LOCATION"])
    located = with_place_findings(df, text, places, "__postmask_located")
    return located.withColumn(output, F.concat(others, F.col("__postmask_located"))).drop("__postmask_located")


def top_level_findings(df: DataFrame, places, key: str = "id", text: str = "text") -> DataFrame:
    """One row per finding of the seven rules on the top-level ``text``."""
    found = with_findings(df.select(key, text), places, text)
    # An outer inline, since Spark derives a filter from a plain one, which finds everything again.
    rows = found.select(key, F.inline_outer("found")).where("entity_type IS NOT NULL")
    return rows.select(key, "entity_type", "start", "end", "value")


def filter_findings(findings: DataFrame, types: Iterable[str] = POLICY_TYPES) -> DataFrame:
    """Keep findings whose entity type the policy handles (exact match)."""
    return findings.filter(F.col("entity_type").isin(list(types)))


# ---------------------------------------------------------------------------
# Extra pattern recognizers from a table.

# Word boundaries over ASCII word characters.  Java 17 evaluates \b against
# Unicode letters and digits; recognizer patterns mean the ASCII boundary.
ASCII_BOUNDARY = r"(?:(?<=[A-Za-z0-9_])(?![A-Za-z0-9_])|(?<![A-Za-z0-9_])(?=[A-Za-z0-9_]))"
ASCII_NON_BOUNDARY = r"(?:(?<=[A-Za-z0-9_])(?=[A-Za-z0-9_])|(?<![A-Za-z0-9_])(?![A-Za-z0-9_]))"


def ascii_boundaries(pattern: str) -> str:
    r"""``pattern`` with ``\b`` and ``\B`` outside character classes made ASCII."""
    out = []
    i, depth = 0, 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if depth == 0 and nxt == "b":
                out.append(ASCII_BOUNDARY)
            elif depth == 0 and nxt == "B":
                out.append(ASCII_NON_BOUNDARY)
            else:
                out.append(c + nxt)
            i += 2
            continue
        if c == "[":
            depth += 1
        elif c == "]" and depth > 0:
            depth -= 1
        out.append(c)
        i += 1
    return "".join(out)


_LOOK = re.compile(r"\(\?<?[=!]")


def without_conditions(pattern: str) -> str:
    """``pattern`` with everything that only looks around it made empty.

    What is left matches the empty string exactly if the pattern can do so
    somewhere in some text.
    """
    out, closing, i, in_class = [], [], 0, False
    while i < len(pattern):
        c = pattern[i]
        look = None if in_class else _LOOK.match(pattern, i)
        if c == "\\":
            anchor = not in_class and pattern[i + 1 : i + 2] in tuple("AbBGzZ")
            out.append("(?:)" if anchor else pattern[i : i + 2])
            i += 2
            continue
        if look:
            # A group repeated no times keeps the numbers of the groups in it.
            out.append("(?:(?:")
            closing.append("){0})")
            i = look.end()
            continue
        if in_class:
            in_class = c != "]"
        elif c == "[":
            in_class = True
        elif c in "^$":
            c = "(?:)"
        elif c == "(":
            closing.append(")")
        elif c == ")" and closing:
            c = closing.pop()
        out.append(c)
        i += 1
    return "".join(out)


def load_recognizers(recognizers: DataFrame) -> list[dict]:
    """The enabled recognizers, by pattern name; those that can match the empty string are refused.

    They are configuration, which becomes part of the query plan.
    """
    rows = [r.asDict() for r in recognizers.where("enabled").dropDuplicates(["pattern_name"]).collect()]
    for r in rows:
        r["pattern"] = ("(?i)" if r["ignore_case"] else "") + ascii_boundaries(r["regex"])
        r["bare"] = without_conditions(r["pattern"])
    if not rows:
        return []
    bare = recognizers.sparkSession.createDataFrame([(r["pattern_name"], r["bare"]) for r in rows], "name string, bare string")
    empty = F.regexp_like(F.lit(""), F.concat(F.lit("^(?:"), F.col("bare"), F.lit(")$")))
    refused = {r["name"] for r in bare.where(empty).collect()}
    for name in sorted(refused):
        warnings.warn(f"recognizer {name!r} refused: its pattern can match the empty string", stacklevel=2)
    return sorted((r for r in rows if r["pattern_name"] not in refused), key=lambda r: r["pattern_name"])


def _finding_builder(r: dict):
    def build(s: Column) -> Column:
        return F.struct(
            F.lit(r["entity_type"]).alias("entity_type"),
            F.lit(r["pattern_name"]).alias("pattern_name"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["value"].alias("value"),
            F.lit(float(r["score"])).cast("double").alias("score"),
        )

    return build


def custom_findings(df: DataFrame, recognizers: list[dict], key: str = "id", text: str = "text") -> DataFrame:
    """One row per match of each recognizer on ``text`` (left to right, no overlap)."""
    elem = "struct<entity_type:string,pattern_name:string,start:int,end:int,value:string,score:double>"
    parts = []
    for r in recognizers:
        spans = find_spans(F.col(text), r["pattern"])
        parts.append(F.transform(spans, _finding_builder(r)))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], f"{key} bigint, entity_type string, pattern_name string, start int, end int, value string, score double"
        )
    allf = F.concat(*parts) if len(parts) > 1 else parts[0]
    return df.select(F.col(key), F.inline(F.coalesce(allf, F.array().cast(f"array<{elem}>"))))


# ---------------------------------------------------------------------------
# A heavy detection model, set up once per task.

MODEL_OUTPUT = StructType(
    [
        StructField("id", LongType()),
        StructField("entity_type", StringType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
        StructField("value", StringType()),
        StructField("score", DoubleType()),
    ]
)

Detector = Callable[[str], Iterable[tuple[str, int, int, float]]]


def detect_with_model(
    df: DataFrame, model_factory: Callable[[], Detector], key: str = "id", text: str = "text"
) -> DataFrame:
    """Run a user-supplied detector over ``text``, built once per task.

    ``model_factory`` is shipped to the executors and called once per task
    (not per row); the detector it returns maps a text to
    ``(entity_type, start, end, score)`` spans in code points.  One with a method
    ``many`` gets the texts of a whole batch at once and gives a list for each.  Rows travel in
    Arrow batches through ``mapInPandas``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        many = getattr(model, "many", lambda texts: [model(t) for t in texts])
        for batch in batches:
            out = []
            batch = batch[batch[text].notna() & (batch[text] != "")]
            for k, t, spans in zip(batch[key], batch[text], many(batch[text].tolist())):
                for entity_type, start, end, score in spans:
                    out.append((k, entity_type, int(start), int(end), t[start:end], float(score)))
            yield pd.DataFrame(out, columns=[f.name for f in MODEL_OUTPUT.fields])

    src = df.select(F.col(key).cast("bigint").alias(key), F.col(text).alias(text))
    if key != "id":
        src = src.withColumnRenamed(key, "id")
        key = "id"
    return src.mapInPandas(run, MODEL_OUTPUT)
