"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the tables are
read as ``<tables_dir>/<name>.parquet``.  Jobs that issue pseudonyms also take
``secret`` (see :func:`postmask.plans.anonymize.resolve_secret`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmask.functions import text as T
from postmask.functions.hashing import pseudonym_hash
from postmask.functions.urls import clean_url
from postmask.operators import detect, pseudonyms, redact, shaping
from postmask.operators.nesting import Level, level_array
from postmask.operators.places import gazetteer_places
from postmask.operators.tagger import tagger_factory, train_tagger
from postmask.plans.anonymize import (
    anonymize_posts,
    resolve_secret,
    run_anonymization,
    summary_columns,
    update_dictionary,
)
from postmask.session import work_dir
from postmask.sources import dictionary as store


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over all task slots when its scan gives fewer partitions.

    A Parquet row group is the unit of a scan split, so a file written as one
    large row group lands in one task; only then is a round-robin shuffle
    worth its cost.  Inputs already split across many files pass unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots * 4)
    return df


def places(spark: SparkSession, tables_dir: str):
    """The gazetteer as one pattern, or as a join table when it is too large."""
    return gazetteer_places(table(spark, tables_dir, "gazetteer"))


def _text_job(spark, tables_dir, rule) -> DataFrame:
    tweets = table(spark, tables_dir, "tweets")
    return tweets.select(F.col("id"), rule(F.col("text")).alias("text"))


# ---------------------------------------------------------------------------
# Single redaction rules on the top-level text.


def redact_mention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every @-mention in post text becomes <MENTION>."""
    return _text_job(spark, tables_dir, T.redact_mention)


def redact_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every e-mail address in post text becomes <EMAIL_ADDRESS>."""
    return _text_job(spark, tables_dir, T.redact_email)


def redact_phone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone number in post text becomes <PHONE_NUMBER>."""
    return _text_job(spark, tables_dir, T.redact_phone)


def redact_credit_card_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card numbers passing the Luhn check become <CREDIT_CARD>."""
    return _text_job(spark, tables_dir, lambda c: T.redact_credit_card(c))


def redact_date_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric and worded dates and clock times become <DATE_TIME>."""
    return _text_job(spark, tables_dir, T.redact_date_time)


def redact_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer place names become <LOCATION>."""
    pattern = places(spark, tables_dir)
    tweets = table(spark, tables_dir, "tweets").select("id", "text")
    return redact.redact_column(tweets, "text", pattern, {"LOCATION": "<LOCATION>"})


def redact_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web addresses become their cleaned form without scheme."""
    return _text_job(spark, tables_dir, T.redact_url)


def redact_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole default policy on the top-level text."""
    pattern = places(spark, tables_dir)
    tweets = table(spark, tables_dir, "tweets").select("id", "text")
    return redact.redact_column(tweets, "text", pattern)


def redact_custom_policy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller-supplied policy: card numbers keep their last four digits,
    e-mail addresses keep their lower-cased domain, phone numbers stay."""
    pattern = places(spark, tables_dir)
    policy = T.default_policy()
    policy["CREDIT_CARD"] = lambda m: F.concat(
        F.lit("<CREDIT_CARD:"), F.substring(F.regexp_replace(m, "[^0-9]", ""), -4, 4), F.lit(">")
    )
    policy["EMAIL_ADDRESS"] = lambda m: F.concat(
        F.lit("<EMAIL_ADDRESS:"), F.lower(F.substring_index(m, "@", -1)), F.lit(">")
    )
    policy["PHONE_NUMBER"] = None
    tweets = table(spark, tables_dir, "tweets").select("id", "text")
    return redact.redact_column(tweets, "text", pattern, policy)


def hash_entities_in_text_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """As the default policy, but each mention becomes a keyed pseudonym of its handle."""
    secret = resolve_secret(spark, secret)
    pattern = places(spark, tables_dir)
    policy = T.default_policy()
    policy["MENTION"] = lambda m: F.concat(
        F.lit("<MENTION:"), pseudonym_hash(F.substring(m, 2, 1 << 30), secret).cast("string"), F.lit(">")
    )
    tweets = table(spark, tables_dir, "tweets").select("id", "text")
    return redact.redact_column(tweets, "text", pattern, policy)


def redact_by_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy rule: each detected value is replaced wherever it still occurs."""
    pattern = places(spark, tables_dir)
    tweets = table(spark, tables_dir, "tweets").select("id", "text")
    found = detect.with_findings(tweets, pattern)
    return found.select("id", redact.redact_by_value(F.col("text"), F.col("found")).alias("text"))


def redact_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The policy applied to text and extended_tweet.full_text at every level."""
    pattern = places(spark, tables_dir)
    tweets = table(spark, tables_dir, "tweets")
    out = redact.redact_fields(tweets, pattern, fields=("text", "extended_tweet.full_text"))
    return out.select(
        "id",
        "text",
        F.col("extended_tweet.full_text").alias("full_text"),
        F.col("retweeted_status.extended_tweet.full_text").alias("rt_full_text"),
    )


def redact_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default policy over every shared document, with a changed flag.

    Documents can be very long and a Parquet file may hold them all in one
    row group, so rows are spread over tasks before the regex work when the
    scan alone would not use every task slot.
    """
    pattern = places(spark, tables_dir)
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    docs = spread(docs)
    out = redact.redact_column(docs, "text", pattern, output="redacted")
    return out.select(
        "doc_id",
        "lang",
        F.col("redacted").alias("text"),
        F.when(F.col("text").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("redacted") != F.col("text"))
        .alias("changed"),
    )


def redact_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default policy over every conversation turn."""
    pattern = places(spark, tables_dir)
    conv = table(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")
    return redact.redact_column(conv, "text", pattern)


# ---------------------------------------------------------------------------
# Links.


def clean_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct full link of the top-level entities with its cleaned form."""
    tweets = table(spark, tables_dir, "tweets")
    urls = tweets.select(F.explode(F.col("entities.urls")).alias("u")).select(
        F.col("u.expanded_url").alias("url")
    )
    urls = urls.filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", clean_url(F.col("url")).alias("cleaned"))


def clean_page_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page address with its cleaned form."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return pages.select("page_id", "url", clean_url(F.col("url")).alias("cleaned"))


def expand_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short links in the top-level text replaced by their full links."""
    tweets = table(spark, tables_dir, "tweets")
    return redact.expand_urls(tweets).select("id", "text")


def expand_and_clean_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every post at every level: short, full and cleaned form."""
    tweets = table(spark, tables_dir, "tweets")
    elem = "struct<level:string,position:int,url:string,expanded_url:string>"

    def build(lv: Level):
        if not lv.has("entities", "urls"):
            return F.array().cast(f"array<{elem}>")
        links = F.transform(
            lv.col("entities", "urls"),
            lambda u, i: F.struct(
                F.lit(lv.path).alias("level"),
                i.cast("int").alias("position"),
                u["url"].alias("url"),
                u["expanded_url"].alias("expanded_url"),
                u.isNull().alias("missing"),
            ),
        )
        return F.transform(
            F.filter(links, lambda s: ~s["missing"]),
            lambda s: F.struct(s["level"], s["position"], s["url"], s["expanded_url"]),
        )

    rows = tweets.select(F.col("id"), F.inline(level_array(tweets.schema, build, f"array<{elem}>")))
    return rows.select("id", "level", "position", "url", "expanded_url", clean_url(F.col("expanded_url")).alias("cleaned"))


# ---------------------------------------------------------------------------
# Findings.


def detect_pii_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed personal-data spans in the top-level post text."""
    pattern = places(spark, tables_dir)
    return detect.top_level_findings(table(spark, tables_dir, "tweets"), pattern)


def detect_pii_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed personal-data spans in the shared documents' texts."""
    pattern = places(spark, tables_dir)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = spread(docs)
    return detect.top_level_findings(docs, pattern, key="doc_id")


def detect_custom_pattern_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of the enabled extra recognizers listed in the recognizers table."""
    recognizers = detect.load_recognizers(table(spark, tables_dir, "recognizers"))
    tweets = table(spark, tables_dir, "tweets").select("id", "text")
    return detect.custom_findings(tweets, recognizers)


def filter_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built-in and extra findings, keeping only the types the policy handles."""
    pattern = places(spark, tables_dir)
    tweets = table(spark, tables_dir, "tweets")
    builtin = detect.top_level_findings(tweets, pattern)
    recognizers = detect.load_recognizers(table(spark, tables_dir, "recognizers"))
    extra = detect.custom_findings(tweets.select("id", "text"), recognizers).select(
        "id", "entity_type", "start", "end", "value"
    )
    return detect.filter_findings(builtin.unionByName(extra))


def type_counts(found: Column) -> Column:
    """``array<struct<entity_type, n>>``: findings per entity type in one array.

    ``found`` should be a bound column: it is named inside a lambda, where
    Spark would recompute an expression for every element.
    """
    types = F.array_distinct(F.transform(found, lambda f: f["entity_type"]))
    return F.transform(
        types,
        lambda t: F.struct(
            t.alias("entity_type"),
            F.size(F.filter(found, lambda f: f["entity_type"] == t)).cast("bigint").alias("n"),
        ),
    )


def level_texts(posts: DataFrame) -> DataFrame:
    """One row per post level with a text: ``post`` (level rank), ``level``,
    ``lang`` and ``text``.

    Unpivoting the levels into rows is a narrow step (no shuffle) and lets one
    detection expression serve every level, instead of one copy per level.
    """
    elem = "struct<post:int,level:string,lang:string,text:string>"

    def build(lv: Level) -> Column:
        if not lv.has("text"):
            return F.array().cast(f"array<{elem}>")
        lang = lv.col("lang").cast("string") if lv.has("lang") else F.lit(None).cast("string")
        row = F.struct(
            F.lit(lv.rank).alias("post"), F.lit(lv.path).alias("level"), lang.alias("lang"),
            lv.col("text").cast("string").alias("text"),
        )
        return F.when(lv.col("text").isNotNull(), F.array(row)).otherwise(F.array().cast(f"array<{elem}>"))

    return posts.select(F.inline(level_array(posts.schema, build, f"array<{elem}>")))


def findings_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings per (lang, entity type) over all levels of all posts.

    Levels are unpivoted into rows, findings are bound to a column, then
    counted per type, so a post level counts once per type.  The only
    shuffle is the final aggregation, pre-aggregated on each task.
    """
    pattern = places(spark, tables_dir)
    texts = level_texts(table(spark, tables_dir, "tweets"))
    per_level = text_type_counts(texts, pattern, ["lang"])
    return per_level.groupBy("lang", "entity_type").agg(
        F.sum("n").alias("findings"), F.count(F.lit(1)).alias("posts")
    )


def text_type_counts(texts: DataFrame, places, keep: list[str], text: str = "text") -> DataFrame:
    """One row per (text row, entity type) with findings: ``keep`` columns,
    ``entity_type`` and ``n`` (findings of that type in the text).
    """
    found = detect.with_findings(texts.select(*keep, text), places, text)
    return found.select(*keep, F.inline(type_counts(F.col("found"))))


def pii_exposure_by_author_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Posts per (pseudonymous author, entity type) whose text carries that type."""
    secret = resolve_secret(spark, secret)
    pattern = places(spark, tables_dir)
    tweets = table(spark, tables_dir, "tweets").filter(F.col("user.name").isNotNull())
    stored = table(spark, tables_dir, "pseudonym_dict")
    tweets = detect.with_findings(tweets.select("user.name", "text"), pattern)
    types = F.array_distinct(F.transform("found", lambda f: f["entity_type"]))
    per_post = tweets.select("name", F.explode(types).alias("entity_type"))
    # Pre-aggregate by name before the dictionary lookup: one row per
    # (name, type) reaches the join however many posts an author wrote.
    per_name = per_post.groupBy("name", "entity_type").agg(F.count(F.lit(1)).alias("posts"))
    lookup = pseudonyms.name_pseudonyms(per_name.select("name").distinct(), secret, stored)
    return (
        per_name.join(lookup, "name")
        .groupBy(F.col("pseudonym").alias("author"), "entity_type")
        .agg(F.sum("posts").alias("posts"))
    )


def approx_distinct_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct display names per post-level language (HyperLogLog++)."""
    tweets = table(spark, tables_dir, "tweets")
    elem = "struct<lang:string,name:string>"

    def build(lv: Level):
        lang = lv.col("lang") if lv.has("lang") else F.lit(None).cast("string")
        ids = pseudonyms.identity_array_for_level(lv)
        return F.transform(
            F.filter(ids, lambda s: s["name"].isNotNull()),
            lambda s: F.struct(lang.alias("lang"), s["name"].alias("name")),
        )

    names = tweets.select(F.inline(level_array(tweets.schema, build, f"array<{elem}>")))
    return names.groupBy("lang").agg(
        F.approx_count_distinct("name", rsd=0.01).cast("double").alias("names")
    )


# ---------------------------------------------------------------------------
# Shaping.


def merge_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both entity bags merged into one at every level (extended lists win)."""
    merged = shaping.merge_entities(table(spark, tables_dir, "tweets"))
    bag = F.col("new_full_entities")
    return merged.select(
        "id",
        F.transform(bag["urls"], lambda u: u["url"]).alias("urls"),
        F.transform(bag["user_mentions"], lambda m: m["name"]).alias("mention_names"),
        F.transform(bag["hashtags"], lambda h: h["text"]).alias("hashtags"),
    )


def fill_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null top-level values filled by type."""
    filled = shaping.fill_defaults(table(spark, tables_dir, "tweets"))
    return filled.select(
        "id", "id_str", "text", "lang", "retweet_count", "quoted_status_id", "contributors",
        "truncated", F.col("user.name").alias("user_name"),
    )


def select_field_groups_job(spark: SparkSession, tables_dir: str, group: str = "reply") -> DataFrame:
    """Only the fields of one named group."""
    return shaping.select_field_groups(table(spark, tables_dir, "tweets"), group)


def limit_tweets_job(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first n posts by id (nulls last), retweet_count, favorite_count."""
    tweets = table(spark, tables_dir, "tweets").select("id", "retweet_count", "favorite_count")
    return shaping.limit_posts(tweets, n)


# ---------------------------------------------------------------------------
# Identities and pseudonyms.


def extract_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author and mentioned account at every level, with where it occurs."""
    ids = pseudonyms.extract_identities(table(spark, tables_dir, "tweets"))
    return ids.select("id", "level", "role", "position", "user_id", "name", "screen_name")


def pseudonym_hash_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The keyed pseudonym of every distinct author and mention name."""
    secret = resolve_secret(spark, secret)
    names = pseudonyms.distinct_names(table(spark, tables_dir, "tweets"))
    return names.select("name", pseudonym_hash(F.col("name"), secret).alias("pseudonym"))


def pseudonymize_author_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Author name and handle replaced by the keyed pseudonym of the name."""
    secret = resolve_secret(spark, secret)
    tweets = table(spark, tables_dir, "tweets")
    p = pseudonym_hash(F.col("user.name"), secret)
    return tweets.select(
        "id", F.col("user.id").alias("user_id"), p.alias("user_name"), p.alias("user_screen_name")
    )


def pseudonymize_mentions_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Mention names and handles in both bags replaced by keyed pseudonyms."""
    secret = resolve_secret(spark, secret)
    tweets = table(spark, tables_dir, "tweets").select("id", "entities", "extended_entities")
    out = pseudonyms.pseudonymize(tweets, secret, None, authors=False)
    return out.select(
        "id",
        F.transform(F.col("entities.user_mentions"), lambda m: m["name"]).alias("mention_names"),
        F.transform(F.col("extended_entities.user_mentions"), lambda m: m["name"]).alias("ext_mention_names"),
        F.transform(F.col("entities.user_mentions"), lambda m: m["id"]).alias("mention_ids"),
    )


def lookup_pseudonym_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Each distinct name with its stored pseudonym, else its keyed hash."""
    secret = resolve_secret(spark, secret)
    names = pseudonyms.distinct_names(table(spark, tables_dir, "tweets"))
    return pseudonyms.name_pseudonyms(names, secret, table(spark, tables_dir, "pseudonym_dict"))


def build_pseudonym_map_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """This run's dictionary entries, the last occurrence's handle winning."""
    secret = resolve_secret(spark, secret)
    return pseudonyms.build_pseudonym_map(
        table(spark, tables_dir, "tweets"), secret, table(spark, tables_dir, "pseudonym_dict")
    ).select("pseudonym", "name", "screen_name")


def merge_pseudonym_map_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Stored dictionary plus this run's entries with new pseudonyms."""
    return merged_dictionary(spark, tables_dir, secret).drop("source")


def merged_dictionary(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The stored dictionary with this run's entries, and the source of each row."""
    secret = resolve_secret(spark, secret)
    tweets = table(spark, tables_dir, "tweets")
    stored = table(spark, tables_dir, "pseudonym_dict")
    return update_dictionary(tweets, secret, stored)


def update_pseudonym_dictionary_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Writes the merged dictionary as a new version and returns it with the source of each row.

    Pseudonyms that stand for several names are written beside it, in ``ambiguous``.
    """
    folder = work_dir(spark, "dictionary")
    merged_dictionary(spark, tables_dir, secret).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    versions = f"{folder}/versions"
    store.write_version(merged.where("source = 'stored'"), versions, 1)
    store.add_entries(spark, merged.where("source = 'new'"), versions)
    pseudonyms.pseudonym_collisions(merged).write.parquet(f"{folder}/ambiguous")
    return merged


def pseudonym_collisions_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Pseudonyms of the merged dictionary that stand for several names."""
    return pseudonyms.pseudonym_collisions(merged_dictionary(spark, tables_dir, secret))


def dictionary_name_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored names with several pseudonyms, and the one lookups keep."""
    return pseudonyms.name_conflicts(table(spark, tables_dir, "pseudonym_dict"))


def scan_pseudonym_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dictionary as a name lookup."""
    return pseudonyms.dictionary_lookup_view(table(spark, tables_dir, "pseudonym_dict"))


def pseudonymize_customer_names_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The shared customer names replaced by keyed pseudonyms."""
    secret = resolve_secret(spark, secret)
    customer = table(spark, tables_dir, "customer")
    return customer.select("c_custkey", pseudonym_hash(F.col("c_name"), secret).alias("pseudonym"))


def pseudonymous_mention_edges_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Who-mentions-whom counts between pseudonyms.

    Edges are counted by name pair first (pre-aggregated on each task), so
    the dictionary lookup sees one row per distinct pair, not per mention.
    """
    secret = resolve_secret(spark, secret)
    tweets = table(spark, tables_dir, "tweets")
    elem = "struct<src:string,dst:string>"

    def build(lv: Level):
        ids = pseudonyms.identity_array_for_level(lv)
        author = lv.col("user", "name") if lv.has("user", "name") else F.lit(None).cast("string")
        ments = F.filter(ids, lambda s: (s["role"] != "author") & s["name"].isNotNull())
        return F.when(
            author.isNotNull(),
            F.transform(ments, lambda s: F.struct(author.alias("src"), s["name"].alias("dst"))),
        ).otherwise(F.array().cast(f"array<{elem}>"))

    pairs = tweets.select(F.inline(level_array(tweets.schema, build, f"array<{elem}>")))
    counted = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mentions"))
    names = counted.select(F.col("src").alias("name")).unionByName(counted.select(F.col("dst").alias("name"))).distinct()
    lookup = pseudonyms.name_pseudonyms(names, secret, table(spark, tables_dir, "pseudonym_dict"))
    s = lookup.select(F.col("name").alias("src"), F.col("pseudonym").alias("src_p"))
    d = lookup.select(F.col("name").alias("dst"), F.col("pseudonym").alias("dst_p"))
    return (
        counted.join(s, "src").join(d, "dst")
        .groupBy(F.col("src_p").alias("src"), F.col("dst_p").alias("dst"))
        .agg(F.sum("mentions").alias("mentions"))
    )


# ---------------------------------------------------------------------------
# The whole pipeline.


@dataclass
class Release:
    """What an anonymization run wrote: its folder, posts and dictionary."""

    folder: str
    posts: DataFrame
    dictionary: DataFrame


def release_tweets(spark: SparkSession, tables_dir: str, secret: str | None, **options) -> Release:
    """Run the pipeline into a new folder; ``options`` go to ``run_anonymization``."""
    secret = resolve_secret(spark, secret)
    folder = work_dir(spark, "anonymized")
    versions = f"{folder}/dictionary"
    tweets, pattern = table(spark, tables_dir, "tweets"), places(spark, tables_dir)
    store.write_version(table(spark, tables_dir, "pseudonym_dict").distinct(), versions, 1)
    run = run_anonymization(spark, tweets, f"{folder}/posts", versions, secret, pattern, **options)
    posts = spark.read.schema(run.posts_schema).json(run.posts_path)
    return Release(folder, posts, store.read_version(spark, versions))


def anonymize_tweets_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Writes every post anonymized at every level, and the dictionary's next version.

    Returns a compact summary of the posts as they were written.
    """
    posts = release_tweets(spark, tables_dir, secret).posts
    return posts.select(*summary_columns(posts))


def reidentify_authors_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Released authors mapped back to names through the dictionary that their run stored."""
    run = release_tweets(spark, tables_dir, secret)
    released = run.posts.select(*summary_columns(run.posts)).filter(F.col("user_name").isNotNull())
    best = run.dictionary.groupBy("pseudonym").agg(
        F.max_by(
            F.struct("name", "screen_name"),
            F.struct(F.col("screen_name").isNotNull(), F.coalesce("screen_name", F.lit("")), F.col("name")),
        ).alias("row")
    )
    return released.join(best, released["user_name"] == best["pseudonym"], "left").select(
        released["id"],
        released["user_name"].alias("pseudonym"),
        F.col("row.name").alias("name"),
        F.col("row.screen_name").alias("screen_name"),
    )


def pseudonym_coverage_check_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Pseudonyms in released posts that the run's dictionary lacks."""
    secret = resolve_secret(spark, secret)
    pattern = places(spark, tables_dir)
    tweets = table(spark, tables_dir, "tweets")
    stored = table(spark, tables_dir, "pseudonym_dict")
    released = anonymize_posts(tweets, secret, pattern, stored)
    ids = pseudonyms.extract_identities(released)
    values = ids.select(F.explode(F.array(F.col("name"), F.col("screen_name"))).alias("v")).filter(F.col("v").isNotNull())
    counted = values.groupBy(F.col("v").cast("bigint").alias("pseudonym")).agg(F.count(F.lit(1)).alias("occurrences"))
    dictionary = update_dictionary(tweets, secret, stored).select("pseudonym").distinct()
    return counted.join(dictionary, "pseudonym", "left_anti")


def residual_name_audit_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Names of a post's own accounts that still appear in its redacted text."""
    secret = resolve_secret(spark, secret)
    pattern = places(spark, tables_dir)
    tweets = table(spark, tables_dir, "tweets")
    stored = table(spark, tables_dir, "pseudonym_dict")

    def trimmed(c):
        return F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")

    names = F.array_distinct(
        F.filter(
            F.transform(pseudonyms.names_array(tweets.schema), trimmed),
            lambda n: F.length(n) >= 3,
        )
    )
    with_names = tweets.withColumn("__names", names)
    released = anonymize_posts(with_names, secret, pattern, stored)
    elem = "struct<level:string,text:string>"

    def build(lv: Level):
        if not lv.has("text"):
            return F.array().cast(f"array<{elem}>")
        return F.array(F.struct(F.lit(lv.path).alias("level"), lv.col("text").alias("text")))

    texts = released.select("id", "__names", F.inline(level_array(released.schema, build, f"array<{elem}>")))
    texts = texts.filter(F.col("text").isNotNull())
    hits = texts.select("id", "level", F.explode(F.filter("__names", lambda n: F.instr(F.col("text"), n) > 0)).alias("name"))
    return hits


def detect_with_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and dates found by a tagger trained on these posts, unlisted names included."""
    tweets = table(spark, tables_dir, "tweets").select("id", "text")
    return detect.detect_with_model(tweets, tagger_factory(train_tagger(tweets, places(spark, tables_dir))))
