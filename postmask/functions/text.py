"""Column functions that find and rewrite personal data in text.

Every function takes and returns ``pyspark.sql.Column`` objects, so the work
stays inside the JVM: regular-expression functions for matching, and
higher-order array functions where a match needs a check (the Luhn sum) or a
replacement computed from the matched text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmask.functions import patterns as P

ColumnFn = Callable[[Column], Column]


def replace_all(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match, left to right and without overlap."""
    return F.regexp_replace(text, F.lit(pattern), F.lit(replacement))


# Private-use characters that mark where a match opens and closes while a
# text is cut into pieces.  Texts that already hold either one take the
# two-pass route instead.
OPEN_MARK = "\ue000"
CLOSE_MARK = "\ue001"


def _pieces(text: Column, pattern: str) -> Column:
    """``array<struct<match string, gap string>>``: the text cut at matches.

    The first element holds the text before the first match (with a null
    match); each later one holds a match and the text after it.  One regex
    pass marks the matches (``regexp_replace``) and a split on a single
    literal character cuts the marked text.  Lambdas over the result refer
    only to their own element: Spark does not share subexpressions inside
    lambda functions, so an outer array named inside a lambda would be
    recomputed for every element.
    """
    marked = F.regexp_replace(text, F.lit(pattern), F.lit(OPEN_MARK + "$0" + CLOSE_MARK))
    parts = F.split(marked, OPEN_MARK, -1)
    fast = F.transform(
        parts,
        lambda p, k: F.when(
            k == 0, F.struct(F.lit(None).cast("string").alias("match"), p.alias("gap"))
        ).otherwise(
            F.struct(
                F.substring_index(p, CLOSE_MARK, 1).alias("match"),
                F.substring_index(p, CLOSE_MARK, -1).alias("gap"),
            )
        ),
    )
    gaps = F.split(text, pattern, -1)
    found = F.concat(F.array(F.lit(None).cast("string")), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    slow = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    has_marks = (F.instr(text, OPEN_MARK) > 0) | (F.instr(text, CLOSE_MARK) > 0)
    return F.when(has_marks, slow).otherwise(fast)


def replace_matches(text: Column, pattern: str, fn: ColumnFn) -> Column:
    """Replace every match of ``pattern`` by ``fn(match)``.

    ``regexp_replace`` has no callback, so the text is cut into the gaps
    between matches and the matches themselves, and put back together with
    each match transformed.  ``fn`` may return the match unchanged to keep
    it.  The pattern must not match the empty string.
    """
    return _rebuild(text, _pieces(text, pattern), fn)


def _rebuild(text: Column, pieces: Column, fn: ColumnFn) -> Column:
    """The text put together from its pieces, each match replaced by ``fn(match)``."""
    rebuilt = F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(
                F.when(p["match"].isNull(), F.lit("")).otherwise(F.coalesce(fn(p["match"]), F.lit(""))),
                p["gap"],
            ),
        ),
        "",
    )
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(rebuilt)


SPAN_TYPE = "array<struct<start:int,end:int,value:string>>"
PIECE_TYPE = "array<struct<match:string,gap:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as ``array<struct<start int, end int, value string>>``.

    Offsets are 0-based code points with an exclusive end.  They are the
    running lengths of the gaps and matches, because ``length`` counts code
    points while ``regexp_instr`` would count UTF-16 units and only find the
    first match.  A null text gives an empty array.
    """
    return _spans(_pieces(text, pattern))


def _spans(pieces: Column) -> Column:
    init = F.struct(F.lit(0).alias("pos"), F.array().cast(SPAN_TYPE).alias("spans"))

    def step(acc: Column, p: Column) -> Column:
        start = acc["pos"]
        end = start + F.coalesce(F.length(p["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), p["match"].alias("value"))
        spans = F.when(p["match"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span)))
        return F.struct((end + F.length(p["gap"])).alias("pos"), spans.alias("spans"))

    spans = F.aggregate(pieces, init, step)["spans"]
    return F.coalesce(spans, F.array().cast(SPAN_TYPE))


def luhn_valid(value: Column) -> Column:
    """True when the digits of ``value`` pass the Luhn check."""
    digits = F.filter(F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), "")), lambda c: c != "")
    init = F.struct(F.lit(0).alias("i"), F.lit(0).alias("sum"))

    def add(acc: Column, c: Column) -> Column:
        d = c.cast("int")
        doubled = d * 2
        term = F.when(acc["i"] % 2 == 1, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(d)
        return F.struct((acc["i"] + 1).alias("i"), (acc["sum"] + term).alias("sum"))

    total = F.aggregate(digits, init, add)
    return (total["i"] > 0) & (total["sum"] % 10 == 0)


def _cards_in(groups: Column) -> Column:
    """The pieces of a run of digit groups, cut at its card numbers.

    Every place where a number may start is tried from left to right.  One that
    passes the Luhn check takes its characters; one that fails takes none, so it
    never hides a number that starts inside it.
    """
    marked = F.regexp_replace(groups, F.lit(P.CREDIT_CARD_START), F.lit(OPEN_MARK + "$1" + CLOSE_MARK))
    starts = F.transform(
        F.split(marked, OPEN_MARK, -1),
        lambda p, k: F.struct(
            F.when(k > 0, F.substring_index(p, CLOSE_MARK, 1)).alias("number"),
            F.substring_index(p, CLOSE_MARK, -1).alias("text"),
        ),
    )
    checked = F.transform(
        starts, lambda s: F.struct(s["number"], s["text"], F.coalesce(luhn_valid(s["number"]), F.lit(False)).alias("valid"))
    )
    init = F.struct(F.lit(0).alias("taken"), F.array().cast(PIECE_TYPE).alias("pieces"))

    def step(acc: Column, s: Column) -> Column:
        card = s["valid"] & (acc["taken"] == 0)
        taken = F.when(card, F.length(s["number"])).otherwise(acc["taken"])
        piece = F.struct(
            F.when(card, s["number"]).alias("match"), F.substring(s["text"], taken + 1, F.length(s["text"])).alias("gap")
        )
        return F.struct(
            F.greatest(taken - F.length(s["text"]), F.lit(0)).alias("taken"),
            F.concat(acc["pieces"], F.array(piece)).alias("pieces"),
        )

    return F.aggregate(checked, init, step)["pieces"]


def _card_pieces(text: Column) -> Column:
    """The pieces of a text, cut at its valid card numbers."""

    def cut(p: Column) -> Column:
        gap = F.array(F.struct(F.lit(None).cast("string").alias("match"), p["gap"].alias("gap")))
        return F.when(p["match"].isNull(), gap).otherwise(F.concat(_cards_in(p["match"]), gap))

    return F.flatten(F.transform(_pieces(text, P.DIGIT_GROUPS_PATTERN), cut))


# ---------------------------------------------------------------------------
# The seven default rules, one function each.


def redact_url(text: Column) -> Column:
    """Replace every web address by its cleaned form without the scheme."""
    return replace_all(text, P.URL_PATTERN, P.URL_REPLACEMENT)


def redact_email(text: Column) -> Column:
    return replace_all(text, P.EMAIL_PATTERN, P.PLACEHOLDERS["EMAIL_ADDRESS"])


def redact_mention(text: Column) -> Column:
    return replace_all(text, P.MENTION_PATTERN, P.PLACEHOLDERS["MENTION"])


def redact_credit_card(text: Column, replacement: ColumnFn | None = None) -> Column:
    """Replace card numbers that pass the Luhn check; other digit runs stay."""
    repl = replacement or (lambda m: F.lit(P.PLACEHOLDERS["CREDIT_CARD"]))
    # Most texts hold nothing of that shape and needn't be cut up.
    return F.when(text.rlike(P.CREDIT_CARD_PATTERN), _rebuild(text, _card_pieces(text), repl)).otherwise(text)


def redact_date_time(text: Column) -> Column:
    return replace_all(text, P.DATE_TIME_PATTERN, P.PLACEHOLDERS["DATE_TIME"])


def redact_phone(text: Column) -> Column:
    return replace_all(text, P.PHONE_PATTERN, P.PLACEHOLDERS["PHONE_NUMBER"])


def redact_location(text: Column, place_pattern: str | None) -> Column:
    """Replace every gazetteer place name; ``None`` means an empty gazetteer."""
    if not place_pattern:
        return text
    return replace_all(text, place_pattern, P.PLACEHOLDERS["LOCATION"])


# ---------------------------------------------------------------------------
# Policies: entity type -> replacement.  A policy value is either a string
# (a constant placeholder, or for URL the group template) or a function of the
# matched text returning a Column.

Policy = dict[str, "str | ColumnFn | None"]


def default_policy() -> Policy:
    policy: Policy = {"URL": P.URL_REPLACEMENT}
    policy.update(P.PLACEHOLDERS)
    return policy


def rule_pattern(entity_type: str, place_pattern: str | None) -> str | None:
    return {
        "URL": P.URL_PATTERN,
        "EMAIL_ADDRESS": P.EMAIL_PATTERN,
        "MENTION": P.MENTION_PATTERN,
        "CREDIT_CARD": P.CREDIT_CARD_PATTERN,
        "DATE_TIME": P.DATE_TIME_PATTERN,
        "PHONE_NUMBER": P.PHONE_PATTERN,
        "LOCATION": place_pattern,
    }[entity_type]


def _constant(value: str) -> ColumnFn:
    def fn(m: Column) -> Column:
        return F.lit(value)

    return fn


def apply_rule(text: Column, entity_type: str, action, place_pattern: str | None) -> Column:
    """Apply one rule of a policy to ``text``.

    ``action`` None keeps the matches as written (the rule is off); a string is
    a ``regexp_replace`` template; a callable computes the replacement from the
    matched text.
    """
    pattern = rule_pattern(entity_type, place_pattern)
    if action is None or not pattern:
        return text
    if entity_type == "CREDIT_CARD":
        fn = action if callable(action) else _constant(action)
        return redact_credit_card(text, fn)
    if callable(action):
        return replace_matches(text, pattern, action)
    return replace_all(text, pattern, action)


def _reads_once(entity_type: str, action) -> bool:
    """Whether a rule reads its input text only once (a plain regexp_replace)."""
    return action is None or (entity_type != "CREDIT_CARD" and not callable(action))


def compose_policy(
    text: Column | None, place_pattern: str | None, policy: Policy | None = None
) -> list[Callable[[Column], Column]]:
    """The rules of ``policy`` as a list of stages in the fixed rule order.

    Consecutive rules that read their input once are nested into one stage;
    a rule that reads it several times (split and re-join) gets a stage of
    its own.  Callers bind each stage's output to a column, so the
    expression tree stays linear in the number of rules.
    """
    policy = default_policy() if policy is None else policy
    stages: list[list] = []
    for entity_type in P.POLICY_ORDER:
        if entity_type not in policy:
            continue
        action = policy[entity_type]
        rule = (entity_type, action)
        if stages and _reads_once(*rule) and all(_reads_once(*r) for r in stages[-1]):
            stages[-1].append(rule)
        else:
            stages.append([rule])
    return [_stage(rules, place_pattern) for rules in stages]


def _stage(rules, place_pattern):
    def run(c: Column) -> Column:
        for entity_type, action in rules:
            c = apply_rule(c, entity_type, action, place_pattern)
        return c

    return run


def redact_text(text: Column, place_pattern: str | None, policy: Policy | None = None) -> Column:
    """The whole policy as one nested expression (for a single column)."""
    out = text
    for step in compose_policy(text, place_pattern, policy):
        out = step(out)
    return out


def rule_findings(text: Column, entity_type: str, place_pattern: str | None) -> Column:
    """Findings of one rule on ``text``: array of (entity_type, start, end, value)."""
    if place_pattern is not None and not isinstance(place_pattern, str):
        raise ValueError("place findings need the gazetteer as one pattern; this gazetteer exceeds its bound")
    pattern = rule_pattern(entity_type, place_pattern)
    out_type = "array<struct<entity_type:string,start:int,end:int,value:string>>"
    if not pattern:
        return F.array().cast(out_type)
    if entity_type == "CREDIT_CARD":
        spans = F.when(text.rlike(pattern), _spans(_card_pieces(text))).otherwise(F.array().cast(SPAN_TYPE))
    else:
        spans = find_spans(text, pattern)
    return F.transform(
        spans,
        lambda s: F.struct(
            F.lit(entity_type).alias("entity_type"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["value"].alias("value"),
        ),
    )


def detect_pii(text: Column, place_pattern: str | None, types=P.POLICY_ORDER) -> Column:
    """Findings of every rule, each run on the original text, in rule order.

    One scan cuts out the few stretches that can hold a match; the rules look only
    at those.  Place names can be anywhere and take a scan of their own.
    """
    inside = [t for t in types if t != "LOCATION"]

    def of_area(area: Column) -> Column:
        def of_rule(rank: int, entity_type: str) -> Column:
            return F.transform(rule_findings(area["value"], entity_type, None), lambda f: F.struct(
                F.lit(rank).alias("rank"), (f["start"] + area["start"]).alias("start"),
                (f["end"] + area["start"]).alias("end"), f["entity_type"], f["value"]))

        return F.concat(*[of_rule(i, t) for i, t in enumerate(inside)])

    parts = []
    if inside:
        # A quick look spares most texts the scan.
        signs = [F.contains(text, F.lit("@")), F.contains(text, F.lit("://")), F.contains(F.lower(text), F.lit("www."))]
        telling = text.rlike("[0-9]") | signs[0] | signs[1] | signs[2]
        areas = F.when(telling, find_spans(text, P.CANDIDATE_PATTERN)).otherwise(F.array().cast(SPAN_TYPE))
        ranked = F.array_sort(F.flatten(F.transform(areas, of_area)))
        parts.append(F.transform(ranked, lambda f: F.struct(f["entity_type"], f["start"], f["end"], f["value"])))
    if "LOCATION" in types:
        parts.append(rule_findings(text, "LOCATION", place_pattern))
    return F.concat(*parts) if len(parts) > 1 else parts[0]
