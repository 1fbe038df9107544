"""Regular expressions of the default redaction policy.

All patterns use Java regex syntax, because Spark evaluates them on the JVM
(``regexp_replace``, ``regexp_extract_all``, ``split``).  Java's ``\\b`` and
``\\s`` do not follow Unicode the way the policy needs, so word boundaries are
written as explicit look-arounds over Unicode letters, decimal digits and the
underscore, and white space as the Unicode ``White_Space`` property.

Looking at the next character for one that can start a match comes first, since
it costs much less than looking back, and most characters end there.
"""

from __future__ import annotations

# A character that may not touch a match: a letter or decimal digit of any
# script, or the underscore.
WORD_CHAR = r"[\p{L}\p{Nd}_]"
NO_WORD_BEFORE = r"(?<![\p{L}\p{Nd}_])"
NO_WORD_AFTER = r"(?![\p{L}\p{Nd}_])"

# Unicode white space, no-break spaces included (for use inside a class).
WHITE = r"\p{IsWhite_Space}"

# Web addresses: an http(s) address, or one starting with "www." after a
# character that is neither a letter nor a digit.  Groups: 1 network location,
# 2 the "www." prefix, 3 path, 4 parameters, 5 query, 6 fragment.
URL_PATTERN = (
    r"(?i)(?=[hw])(?:https?://([^/?#" + WHITE + r"]*)|(www\.)(?<![\p{L}\p{Nd}]www\.))"
    r"((?:[^?#" + WHITE + r"]*/)?[^/;?#" + WHITE + r"]*)"
    r"(?:;([^/?#" + WHITE + r"]*))?"
    r"(?:\?([^#" + WHITE + r"]*))?"
    r"(?:#([^" + WHITE + r"]*))?"
)
# The cleaned form of a matched address, without its scheme.
URL_REPLACEMENT = "cleaned_url: $1 $2$3 $4 $5 $6"

# A whole link (one value, not running text) split into its parts, the way a
# standard URL parser splits it: 1 network location (user info and port
# included), 2 path, 3 parameters of the last segment, 4 query, 5 fragment.
LINK_PARTS_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?((?:[^?#]*/)?[^/;?#]*)"
    r"(?:;([^/?#]*))?(?:\?([^#]*))?(?:#(.*))?$"
)

# A local part starts where the text before it ends one, so that a long run of
# letters is tried once and not from each of its places; possessive repeats
# keep long hosts off the regex engine's stack.
_LOCAL = r"[\p{L}\p{Nd}._%+-]"
EMAIL_PATTERN = r"(?:\G|(?<!" + _LOCAL + "))" + _LOCAL + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

MENTION_PATTERN = r"@[\p{L}\p{M}\p{Nd}_]+"

_CARD = r"(?:[0-9]{13,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
CREDIT_CARD_PATTERN = "(?=[0-9])" + NO_WORD_BEFORE + _CARD + NO_WORD_AFTER
# Where a card number may start, and what it would be.
CREDIT_CARD_START = "(?=[0-9])" + NO_WORD_BEFORE + "(?=(" + _CARD + ")" + NO_WORD_AFTER + ")"
# A run of digit groups of the lengths that card numbers have.  Card numbers
# that overlap lie in the same run.
_GROUP = r"(?:[0-9]{4,6}|[0-9]{13,16})" + NO_WORD_AFTER
DIGIT_GROUPS_PATTERN = "(?=[0-9])" + NO_WORD_BEFORE + _GROUP + "(?:[ -]" + _GROUP + ")*+"

# English month names and their three-letter abbreviations, longest first so
# that the longer word wins at a position.
MONTH_WORDS = (
    "january|february|march|april|may|june|july|august|september|october|november|december"
    "|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec"
)

DATE_TIME_PATTERN = (
    r"(?i)(?=[0-9jfmasond])" + NO_WORD_BEFORE + r"(?:"
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"
    r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}"
    r"|[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?(?: ?[ap]m)?"
    r"|(?:" + MONTH_WORDS + r") [0-9]{1,2}(?:, [0-9]{4})?"
    r"|[0-9]{1,2} (?:" + MONTH_WORDS + r")"
    r")" + NO_WORD_AFTER
)

PHONE_PATTERN = (
    r"(?=[+(0-9])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|" + NO_WORD_BEFORE + r"[0-9]{3}[ .-])"
    r"[0-9]{3}[ .-][0-9]{4}" + NO_WORD_AFTER
    + r"|\+[0-9]{8,15}" + NO_WORD_AFTER + ")"
)

# Stretches of text that can hold a match of the rules above, place names aside:
# words (between ASCII white space) with a digit, an @ or the start of an
# address, the word on either side (a month, "pm"), and single words in between.
# No match crosses the edge of a stretch, and what stands there doesn't matter to it.
_TELLING = r"\S*?(?:[0-9@]|://|[wW]{3}\.)\S*+"
CANDIDATE_PATTERN = (
    r"(?<!\S)(?:" + _TELLING + r"|\S++ " + _TELLING + r")(?:(?: \S++)?? " + _TELLING + r")*+(?: \S++)?+"
)

# Placeholders written in place of redacted values.
PLACEHOLDERS = {
    "EMAIL_ADDRESS": "<EMAIL_ADDRESS>",
    "MENTION": "<MENTION>",
    "CREDIT_CARD": "<CREDIT_CARD>",
    "DATE_TIME": "<DATE_TIME>",
    "PHONE_NUMBER": "<PHONE_NUMBER>",
    "LOCATION": "<LOCATION>",
}

# Entity types the default policy rewrites, in the order the rules run.
POLICY_ORDER = (
    "URL",
    "EMAIL_ADDRESS",
    "MENTION",
    "CREDIT_CARD",
    "DATE_TIME",
    "PHONE_NUMBER",
    "LOCATION",
)
