"""Column functions for links: expanding short links and cleaning full ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmask.functions.patterns import LINK_PARTS_PATTERN


def clean_url(url: Column) -> Column:
    """``'cleaned_url: netloc path params query fragment'`` for one full link.

    Only the scheme and the delimiters are dropped; an empty part keeps its
    separating space.  A null link gives null.
    """
    parts = [F.regexp_extract(url, LINK_PARTS_PATTERN, i) for i in range(1, 6)]
    return F.when(url.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("cleaned_url: "), F.concat_ws(" ", *parts))
    )


def expand_links(text: Column, *link_lists: Column) -> Column:
    """Replace each short link in ``text`` by its full link.

    Lists are applied in the order given, each element in order: every literal
    occurrence of ``url`` becomes ``expanded_url``.  Elements with a null or
    empty ``url`` or a null ``expanded_url`` are skipped, as are null lists.
    """
    out = text
    for links in link_lists:
        usable = F.filter(
            F.coalesce(links, F.array()),
            lambda u: u.isNotNull()
            & u["url"].isNotNull()
            & (u["url"] != "")
            & u["expanded_url"].isNotNull(),
        )
        out = F.aggregate(usable, out, lambda t, u: F.replace(t, u["url"], u["expanded_url"]))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(out)
