"""Equivalent SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes the same rows as the job named in ``EQUIVALENT_SQL`` over
views named after the tables.  Tests run both and compare them.  The
pseudonym secret in these statements is ``k``.
"""

from __future__ import annotations

# The link-parts pattern of postmask.functions.patterns.LINK_PARTS_PATTERN.
_LINK = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?((?:[^?#]*/)?[^/;?#]*)(?:;([^/?#]*))?(?:\?([^#]*))?(?:#(.*))?$"


def _cleaned(col: str) -> str:
    parts = " || ' ' || ".join(f"regexp_extract({col}, '{_LINK}', {i})" for i in range(1, 6))
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE 'cleaned_url: ' || {parts} END"


CLEANED_PAGE_URLS_SQL = f"""
SELECT page_id, url, {_cleaned('url')} AS cleaned FROM pages
"""

CLEANED_TWEET_LINKS_SQL = f"""
WITH links AS (
  SELECT DISTINCT u.expanded_url AS url
  FROM (SELECT unnest(entities.urls) AS u FROM tweets)
  WHERE u.expanded_url IS NOT NULL
)
SELECT url, {_cleaned('url')} AS cleaned FROM links
"""

CUSTOMER_PSEUDONYMS_SQL = """
SELECT c_custkey, ('0x' || substr(sha256('k:' || c_name), 1, 15))::BIGINT AS pseudonym FROM customer
"""

AUTHOR_PSEUDONYMS_SQL = """
SELECT id, "user".id AS user_id,
       ('0x' || substr(sha256('k:' || "user".name), 1, 15))::BIGINT AS user_name,
       ('0x' || substr(sha256('k:' || "user".name), 1, 15))::BIGINT AS user_screen_name
FROM tweets
"""

STORED_NAME_CONFLICTS_SQL = """
SELECT name, count(DISTINCT pseudonym) AS n_pseudonyms,
       list_sort(list(DISTINCT pseudonym)) AS pseudonyms, min(pseudonym) AS kept
FROM pseudonym_dict GROUP BY name HAVING count(DISTINCT pseudonym) >= 2
"""

STORED_NAME_LOOKUP_SQL = """
WITH per_name AS (
  SELECT name, min(pseudonym) AS pseudonym, count(DISTINCT pseudonym) AS n_pseudonyms
  FROM pseudonym_dict GROUP BY name
), handles AS (
  SELECT name, pseudonym, max(screen_name) AS screen_name FROM pseudonym_dict GROUP BY name, pseudonym
)
SELECT p.name, p.pseudonym, p.n_pseudonyms, h.screen_name
FROM per_name p LEFT JOIN handles h ON p.name = h.name AND p.pseudonym = h.pseudonym
"""

FIRST_POSTS_SQL = """
SELECT id, retweet_count, favorite_count FROM tweets
ORDER BY id ASC NULLS LAST, retweet_count ASC NULLS FIRST, favorite_count ASC NULLS FIRST
LIMIT 100
"""

REPLY_FIELDS_SQL = """
SELECT in_reply_to_status_id, in_reply_to_status_id_str, in_reply_to_user_id,
       in_reply_to_user_id_str, in_reply_to_screen_name
FROM tweets
"""

FILLED_DEFAULTS_SQL = """
SELECT coalesce(id, 0) AS id, coalesce(id_str, '') AS id_str, coalesce(text, '') AS text,
       coalesce(lang, '') AS lang, coalesce(retweet_count, 0) AS retweet_count,
       coalesce(quoted_status_id, 0) AS quoted_status_id,
       coalesce(contributors, []::BIGINT[]) AS contributors, truncated, "user".name AS user_name
FROM tweets
"""

MERGED_TOP_LEVEL_BAGS_SQL = """
SELECT id,
  list_transform(coalesce(extended_entities.urls, entities.urls), lambda u: u.url) AS urls,
  list_transform(coalesce(extended_entities.user_mentions, entities.user_mentions), lambda m: m.name) AS mention_names,
  list_transform(coalesce(extended_entities.hashtags, entities.hashtags), lambda h: h.text) AS hashtags
FROM tweets
"""

EMAILS_REDACTED_SQL = r"""
SELECT id, regexp_replace(text, '[\p{L}\p{Nd}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+', '<EMAIL_ADDRESS>', 'g') AS text
FROM tweets
"""

MENTIONS_REDACTED_SQL = r"""
SELECT id, regexp_replace(text, '@[\p{L}\p{M}\p{Nd}_]+', '<MENTION>', 'g') AS text FROM tweets
"""

EQUIVALENT_SQL = {
    "clean_page_urls": CLEANED_PAGE_URLS_SQL,
    "clean_url": CLEANED_TWEET_LINKS_SQL,
    "pseudonymize_customer_names": CUSTOMER_PSEUDONYMS_SQL,
    "pseudonymize_author": AUTHOR_PSEUDONYMS_SQL,
    "dictionary_name_conflicts": STORED_NAME_CONFLICTS_SQL,
    "scan_pseudonym_map": STORED_NAME_LOOKUP_SQL,
    "limit_tweets": FIRST_POSTS_SQL,
    "select_field_groups": REPLY_FIELDS_SQL,
    "fill_defaults": FILLED_DEFAULTS_SQL,
    "merge_entities": MERGED_TOP_LEVEL_BAGS_SQL,
    "redact_email": EMAILS_REDACTED_SQL,
    "redact_mention": MENTIONS_REDACTED_SQL,
}
