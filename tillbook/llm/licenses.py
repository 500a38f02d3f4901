"""Rule-based licence detection using only Spark SQL functions, with no shuffle.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010). Each text is split into sentences. Sentences containing a legal term
are normalised and mapped to the IDs of known licence sentences, and the resulting ID sequence is
matched against an ordered list of rules.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from tillbook.llm.batches import unique_column_name
from tillbook.llm.license_rules import (
    GRANT_PREFIX_PATTERN,
    LEGAL_TERMS,
    LICENSE_NAME_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenseRule,
)

ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Don't split on a single line break (licence headers are hard-wrapped) or after "v.".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r*#/]*\n"

# (pattern, replacement) pairs applied in order to normalise a lowercased sentence.
_NORMALISATION_RULES = (
    (r"(?m)^[^\w\n]*(?:spdx-license-identifier|licen[cs]e):(.*)", " under $1 license "),
    (r"(?<=[0-9])\+", " or later"),
    (r"[^\p{L}0-9]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=pl))v ?(?=[0-9])", " version "),
    (r"  ", " "),
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` (in order of appearance) and ``license`` (the first one).

    ``sentence_ids`` lists the matched sentences in order, with ``unknown`` for an unrecognised
    legal sentence. "All rights reserved" is reported only when no licence is granted, since many
    permissive headers also start with it. Null or empty texts and texts with no matches get empty
    arrays and a null ``license``. ``licenses`` is deduplicated.

    Only ``text`` is read, without truncation, so duplicate rows get the same result and nulls in
    other columns have no effect. Existing columns with the output names are overwritten. Empty
    input returns an empty DataFrame.
    """
    lower_text_col = unique_column_name(docs, "lower_text")
    text = lower(coalesce(col("text").cast("string"), lit("")))
    return (
        docs.withColumn(lower_text_col, text)
        .withColumn("sentence_ids", _extract_sentence_ids(col(lower_text_col)))
        .withColumn("licenses", _match_licenses(col("sentence_ids"), rules))
        .withColumn("license", get("licenses", 0))
        .drop(lower_text_col)
    )


def _extract_sentence_ids(text: Column) -> Column:
    sentences = split(
        when(_contains_legal_terms(text), text).otherwise(""), _SENTENCE_END_PATTERN
    )
    normalised = transform(
        F.filter(sentences, _contains_legal_terms), _normalise_sentence
    )
    return flatten(transform(normalised, _match_known_sentences))


def _contains_legal_terms(text: Column) -> Column:
    return reduce(or_, (text.contains(term) for term in LEGAL_TERMS))


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_known_sentences(sentence: Column) -> Column:
    """Map a normalised sentence to sentence IDs. Several can match if full stops are missing."""
    name_pattern = f"(?:{'|'.join(LICENSE_NAME_PATTERNS.values())})"
    grant_pattern = rf"{GRANT_PREFIX_PATTERN}{name_pattern}|\G(?!^) (?:license )?(?:or|and) (?:the )?{name_pattern}"
    combined_pattern = (
        rf"\b(?:{'|'.join(SENTENCE_PATTERNS.values())}|{grant_pattern})\b"
    )
    grants_by_id = {
        f"under:{name}": f" {pattern}$"
        for name, pattern in LICENSE_NAME_PATTERNS.items()
    }
    sentences_by_id = {
        name: f"^(?:{pattern})$" for name, pattern in SENTENCE_PATTERNS.items()
    }
    phrases = regexp_extract_all(sentence, lit(combined_pattern), 0)
    sentence_ids = transform(
        phrases, lambda phrase: _first_match(phrase, sentences_by_id | grants_by_id)
    )
    return when(sentence.rlike(combined_pattern), sentence_ids).otherwise(
        array(lit(UNKNOWN))
    )


def _first_match(phrase: Column, patterns: Mapping[str, str]) -> Column:
    matches = (when(phrase.rlike(pattern), name) for name, pattern in patterns.items())
    return coalesce(*matches)


def _match_licenses(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's ID sequence with a licence grant, then extract the distinct licences."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule in rules:
        token_patterns = (
            f"(?:<{token[:-1]}>)?" if token.endswith("?") else f"<{token}>"
            for token in rule.sequence.split()
        )
        sequence = regexp_replace(
            sequence, "".join(token_patterns), f"<under:{rule.license}>"
        )
    reserved_only_pattern = "^(?!.*<under:).*<reserved>"
    sequence = regexp_replace(
        sequence, reserved_only_pattern, f"<under:{ALL_RIGHTS_RESERVED}>"
    )
    return array_distinct(regexp_extract_all(sequence, lit("<under:([^>]+)>"), 1))
