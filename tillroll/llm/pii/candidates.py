"""Extract candidate PII spans from text. Offsets are zero-based code point indices with exclusive ends.

Patterns use possessive quantifiers and match only at the start of a run, so they take linear time on any text.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tillroll.llm.columns import let, prefix_scan
from tillroll.llm.pii import word_lists
from tillroll.llm.pii.word_lists import any_word_pattern

# Number of characters before a span to use as context.
CONTEXT_CHARS = 32

_OCTET_PATTERN = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_TITLE_PATTERN = any_word_pattern(word_lists.TITLES.title())
_OPENER_PATTERN = any_word_pattern(f"{word_lists.TITLES} {word_lists.OPENERS}".title())


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern`` in texts that pass the ``needs`` prefilter.
    For ``certain`` kinds, a candidate is PII if and only if it is ``well_formed``. For other kinds, that
    check is one vote among several, and is null when the format is inconclusive.
    """

    name: str
    pattern: str
    needs: str
    well_formed: Callable[[Column], Column] | None = None
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def to_luhn_value(digit: Column, idx: Column) -> Column:
        return (
            when(idx % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_values = transform(split(reverse(_extract_digits(value)), ""), to_luhn_value)
    checksum = aggregate(luhn_values, lit(0), lambda acc, digit: acc + digit)
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _full_match_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _true_if_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: when(value.rlike(pattern), True)


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        lambda value: lit(True),
        certain=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "digit",
        _full_match_validator(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        certain=True,
    ),
    PiiKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "digit", _is_card_number, certain=True
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "digit",
        lambda value: length(_extract_digits(value)).between(9, 15),
        certain=True,
    ),
    PiiKind(
        "local_number",
        r"(?=[0-9(])(?<![0-9+(])(?<![0-9)][ .-])"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        "digit",
        _true_if_matches(r"^(?:\(|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$)"),
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "digit",
        _full_match_validator(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    ),
    PiiKind(
        "address",
        rf"(?<![0-9.,-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        "digit",
    ),
    PiiKind(
        "credential",
        r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{12,}+",
        "digit",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}0-9])(?!{_OPENER_PATTERN}\b)"
        rf"(?:{_CAPITALISED_WORD_PATTERN}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}|(?<=\b{_TITLE_PATTERN}\.? ){_CAPITALISED_WORD_PATTERN})",
        "anything",
    ),
)
CERTAIN_KINDS = [kind.name for kind in KINDS if kind.certain]


def _extract_matches(text: Column, kind: PiiKind) -> Column:
    """Return a struct of ``kind``, the matched ``values`` and the ``gaps`` around them, or null if nothing matches."""

    def build_match_struct(values: Column) -> Column:
        fields = (
            lit(kind.name).alias("kind"),
            values.alias("values"),
            split(text, kind.pattern).alias("gaps"),
        )
        return when(size(values) > 0, struct(*fields))

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_match_struct)


def _locate_matches(matches: Column) -> Column:
    values, gaps = matches["values"], matches["gaps"]

    def build_candidate(end: Column, idx: Column) -> Column:
        return struct(
            matches["kind"].alias("kind"),
            (end - length(values[idx])).alias("start"),
            end.alias("end"),
            values[idx].alias("value"),
            lower(substring(gaps[idx], -CONTEXT_CHARS, CONTEXT_CHARS)).alias("before"),
            substring(gaps[idx + 1], 1, 2).alias("after"),
        )

    offset_deltas = transform(
        values, lambda value, idx: length(gaps[idx]) + length(value)
    )
    return transform(prefix_scan(offset_deltas, operator.add), build_candidate)


def extract_candidates(text: Column) -> Column:
    """Return an array of candidate spans, ordered by kind and then by start offset.

    Each has ``kind``, ``start``, ``end``, ``value`` and the context immediately ``before`` and ``after`` it.
    """

    def extract_by_kind(flags: Column) -> Column:
        return array(
            *(when(flags[kind.needs], _extract_matches(text, kind)) for kind in KINDS)
        )

    prefilters = {
        "at_sign": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "anything": text != "",
    }
    matches_by_kind = let(
        struct(*(condition.alias(name) for name, condition in prefilters.items())),
        extract_by_kind,
    )
    return flatten(transform(array_compact(matches_by_kind), _locate_matches))
