"""Detect licences by matching sequences of known sentences in a text.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010). The scan is a column expression: it needs no shuffle or Python UDF.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    btrim,
    col,
    concat,
    exists,
    flatten,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from repotide.llm.license_rules import CATEGORIES, RULEBOOK, Rule, Rulebook

# Terminal punctuation (except after an abbreviation), or a line without letters or digits.
_SENTENCE_END = (
    r"""[.!?](?<!(?i:\b(?:v|inc|ltd|co|corp))\.)["')]*+(?:\s|$)|\n[\p{Punct}\h\r]*+\n"""
)
_WILDCARD_PATTERN = r"[\s\S]{1,1200}?"


def scan_licenses(
    documents: DataFrame, rulebook: Rulebook = RULEBOOK, max_gap: int = 3
) -> DataFrame:
    """Scan each ``text`` in full and add columns describing the detected licences.

    ``license_sentences`` lists the known sentences as ``number`` and ``id``. ``license_matches``
    lists every span where their ids match a rule, with at most ``max_gap`` other sentences between
    consecutive ones. ``license`` and ``license_category`` come from the most restrictive match;
    "all rights reserved" applies only if nothing else matches, since it often precedes a grant.

    A known sentence must span whole lines or clauses, so "not licensed under ..." does not match.
    Case, comment markers and line wrapping are ignored. Ties are broken by licence name. Null or
    empty texts, and texts without a licence, get empty arrays and nulls. All rows are preserved,
    including duplicates. The four new columns overwrite existing columns of the same name.
    """
    sentences = _extract_known_sentences(col("text"), rulebook)
    scanned = documents.withColumn("license_sentences", sentences)
    matches = _match_rules(col("license_sentences"), rulebook.rules, max_gap)
    scanned = scanned.withColumn("license_matches", matches)

    def build_sort_key(match: Column) -> Column:
        strictness = array_position(lit(list(CATEGORIES[:-1])), match["category"])
        return struct(-strictness, match["license"].alias("name"), match.alias("match"))

    strictest = array_min(transform("license_matches", build_sort_key))["match"]
    return scanned.withColumns(
        {"license": strictest["license"], "license_category": strictest["category"]}
    )


def _extract_known_sentences(text: Column, rulebook: Rulebook) -> Column:
    def identify_sentence(sentence: Column, index: Column) -> Column:
        ids = _bind_once(
            _normalise_sentence(sentence),
            lambda normalised: _match_sentence_ids(normalised, rulebook.sentences),
        )
        entries = transform(
            ids, lambda name: struct(index.alias("number"), name.alias("id"))
        )
        return when(_contains_keyword(sentence, rulebook.cues), entries).otherwise(
            array()
        )

    sentences = F.filter(split(text, _SENTENCE_END), lambda part: part.rlike(r"\p{L}"))
    known_sentences = flatten(transform(sentences, identify_sentence))
    return when(_contains_keyword(text, rulebook.cues), known_sentences).otherwise(
        array()
    )


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return exists(
        array(F.lower(text)),
        lambda lower: reduce(operator.or_, map(lower.contains, keywords)),
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to lowercase words separated by spaces, or newlines at line and clause breaks."""
    text = replace(F.lower(sentence), lit("licenc"), lit("licens"))
    text = regexp_replace(text, r"[^\p{L}\p{N}\n:;]++", " ")
    text = regexp_replace(text, r" ?[\n:;][ \n:;]*+", "\n")
    return btrim(text, lit(" \n"))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the patterns that match a normalised sentence, ordered by position.

    Several can match, since a heading without a full stop is not split from the next sentence.
    """

    def match_pattern(name: str, pattern: str) -> Column:
        pattern = pattern.replace(" ", r"\s").replace("…", _WILDCARD_PATTERN)
        position = regexp_instr(sentence, lit(f"(?m)^(?:{pattern})$"))
        return struct(position.alias("place"), lit(name).alias("id"))

    results = array(
        *(match_pattern(name, pattern) for name, pattern in patterns.items())
    )
    return sort_array(F.filter(results, lambda result: result["place"] > 0))["id"]


def _match_rules(sentences: Column, rules: Sequence[Rule], max_gap: int) -> Column:
    """Serialise the sentences as `` id@number`` and match each rule against the result.

    A ``|`` separator prevents matches across gaps larger than ``max_gap``.
    """

    def serialise_sentence(sentence: Column, index: Column) -> Column:
        gap = sentence["number"] - get(sentences, index - 1)["number"] - 1
        separator = when(gap > max_gap, " |").otherwise("")
        return format_string("%s %s@%s", separator, sentence["id"], sentence["number"])

    def match_rule(sequence: Column, rule: Rule) -> Column:
        terms = [
            re.fullmatch(r"(.+?)(\??)", term).groups()
            for term in rule.sentences.split()
        ]
        pattern = "".join(
            rf"(?: {re.escape(name)}@\d+){quantifier}" for name, quantifier in terms
        )
        return transform(
            regexp_extract_all(sequence, lit(pattern), 0),
            lambda match: struct(
                regexp_extract(match, r"@(\d+)", 1).cast("int").alias("first_sentence"),
                substring_index(match, "@", -1).cast("int").alias("last_sentence"),
                lit(rule.license).alias("license"),
                lit(rule.category).alias("category"),
            ),
        )

    sequence = array_join(transform(sentences, serialise_sentence), "")
    matches = _bind_once(
        sequence, lambda text: concat(*(match_rule(text, rule) for rule in rules))
    )
    return when(size(sentences) > 0, sort_array(matches)).otherwise(array())


def _bind_once(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
