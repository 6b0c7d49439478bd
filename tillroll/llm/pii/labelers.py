"""Weak supervision labeling functions. Each votes on a candidate: 1 for PII, -1 for not PII, null or 0 to abstain."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, struct, transform, when

from tillroll.llm.pii import word_lists
from tillroll.llm.pii.candidates import KINDS, extract_candidates
from tillroll.llm.pii.word_lists import any_word_pattern

# Gazetteer lookup pattern for each kind. The card pattern matches the prefixes of the major issuers.
_GAZETTEER_PATTERNS = {
    "email": rf"(?i)\.{any_word_pattern(word_lists.TOP_LEVEL_DOMAINS)}$",
    "card": r"^(?:4|5[1-5]|3[47]|6011).{11}",
    "address": rf"(?i) {any_word_pattern(word_lists.STREET_WORDS)}(?: |$)",
    "credential": rf"^{any_word_pattern(word_lists.KEY_PREFIXES)}",
    "name": rf"(?iu)(?:^| ){any_word_pattern(word_lists.GIVEN_NAMES)} ",
}


def _dispatch_by_kind(match: Column, conditions: Mapping[str, Column]) -> Column:
    """Evaluate the condition for the candidate's kind, or return null if there is none."""
    return coalesce(
        *(
            when(match["kind"] == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def regex_form(match: Column) -> Column:
    """Vote 1 if the value passes its kind's strict format check, and -1 if it fails."""
    format_checks = {
        kind.name: kind.well_formed(match["value"])
        for kind in KINDS
        if kind.well_formed
    }
    return 2 * _dispatch_by_kind(match, format_checks).cast("int") - 1


def regex_fragment(match: Column) -> Column:
    """Vote -1 if the match is part of a longer word, number or path."""
    return when(
        match["before"].rlike(r"[\p{L}0-9/#_]\z")
        | match["after"].rlike(r"^(?:[\p{L}0-9/_]|\.[0-9])"),
        -1,
    )


def regex_placeholder(match: Column) -> Column:
    """Vote -1 if the value looks like a placeholder from a form or manual."""
    return when(match["value"].rlike(r"(\w)\1{6}|1234567"), -1)


def gazetteer_entry(match: Column) -> Column:
    """Vote 1 if the value has a known top-level domain, card issuer, street type, key prefix or given name."""
    return when(
        _dispatch_by_kind(
            match,
            {
                kind: match["value"].rlike(pattern)
                for kind, pattern in _GAZETTEER_PATTERNS.items()
            },
        ),
        1,
    )


def gazetteer_family_name(match: Column) -> Column:
    """Vote 1 if a name ends with a known family name."""
    return when(
        (match["kind"] == "name")
        & match["value"].rlike(rf"(?iu) {any_word_pattern(word_lists.FAMILY_NAMES)}$"),
        1,
    )


def gazetteer_impersonal(match: Column) -> Column:
    """Vote -1 if a name refers to an organisation, a place or a licence."""
    has_non_person_word = match["value"].rlike(
        rf"(?i)(?:^| ){any_word_pattern(word_lists.NON_PERSON_WORDS)}(?: |$)"
    )
    return when((match["kind"] == "name") & has_non_person_word, -1)


def _is_preceded_by(match: Column, words: str) -> Column:
    """Check whether one of ``words`` precedes the match, with at most two filler words in between."""
    filler_pattern = r"(?:\P{L}+(?:at|is|me|no|number|on|to|us)){0,2}\P{L}*"
    return match["before"].rlike(
        rf"(?<!\p{{L}}){any_word_pattern(words)}{filler_pattern}\z"
    )


def context_cue(match: Column) -> Column:
    """Vote 1 if the value follows a positive context word for its kind."""
    return when(
        _dispatch_by_kind(
            match,
            {
                kind: _is_preceded_by(match, cues)
                for kind, cues in word_lists.POSITIVE_CONTEXT_WORDS.items()
            },
        ),
        1,
    )


def context_counter_cue(match: Column) -> Column:
    """Vote -1 if a name follows an article, or if any other kind follows a negative context word."""
    follows_article = when(match["kind"] == "name", _is_preceded_by(match, "a an the"))
    return when(
        follows_article.otherwise(
            _is_preceded_by(match, word_lists.NEGATIVE_CONTEXT_WORDS)
        ),
        -1,
    )


LABELERS = (
    regex_form,
    regex_fragment,
    regex_placeholder,
    gazetteer_entry,
    gazetteer_family_name,
    gazetteer_impersonal,
    context_cue,
    context_counter_cue,
)
# Span classifier features in addition to the votes, each defined as (match field, regex).
CANDIDATE_FEATURES = {
    "is_long": ("value", r"^.{20}"),
    "begins_sentence": ("before", r"(?:\A|[.!?]\s+|\n)\z"),
    "is_assigned": ("before", r"""[:=]\s*["']?\z"""),
    "ends_clause": ("after", r"""^(?:[.,;"'\n]|\z)"""),
}


def label_candidates(text: Column) -> Column:
    """Return the candidates in a text with ``kind``, ``start``, ``end``, ``votes`` and features (``traits``)."""

    def apply_labelers(match: Column) -> Column:
        return struct(
            *(match[name].alias(name) for name in ("kind", "start", "end")),
            array(*(coalesce(labeler(match), lit(0)) for labeler in LABELERS)).alias(
                "votes"
            ),
            array(
                *(
                    match[field].rlike(pattern).cast("int")
                    for field, pattern in CANDIDATE_FEATURES.values()
                )
            ).alias("traits"),
        )

    return transform(extract_candidates(text), apply_labelers)
