"""Extract lending limits from a sentence of policy text.

A sentence is split into clauses, one per measure. A clause defines a limit only if it sets a lower
bound on credit score or an upper bound on another measure, and does not describe a past rule,
pricing or an example. Each value is then assigned to the segments mentioned next to it.
"""

import re
from collections.abc import Iterator
from decimal import Decimal
from itertools import product

from hearthbook import domain

ANY = "Any"

# Patterns that match each measure, its unit, and each employment type and loan purpose in policy text.
MEASURE_PATTERNS = {
    "ltv": r"ltv|lvr|loan[ -]to[ -]value",
    "dti": r"dti|debt[ -]to[ -]income",
    "credit_score": r"credit (?:scores?|ratings?)|fico|(?<=minimum )score",
    "income_multiple": r"income multiple",
}
_PERCENT = r" ?(?:%|per ?cent\b)"
_TIMES = r" ?(?:times|x)\b"
_UNIT_PATTERNS = {
    "ltv": _PERCENT,
    "dti": _PERCENT,
    "credit_score": rf"(?!{_PERCENT}|{_TIMES})",
    "income_multiple": rf"(?!{_PERCENT})",
}
_SEGMENT_PATTERNS = (
    {domain.PAYG: r"payg|salaried", domain.SELF_EMPLOYED: r"self[ -]employed"},
    {
        domain.OWNER_OCCUPIER: r"owner[ -]occupie(?:d|rs?)",
        domain.INVESTMENT: r"investments?|investors?",
    },
)

_NEGATION = (
    r"(?:(?:must|may|shall|should|can) ?not|never)(?: be| go| rise| fall| drop)?"
)
_PROHIBITION_LOOKAHEAD = r"(?=.* (?:is|are) (?:not (?:permitted|allowed|accepted|acceptable)|prohibited|declined))"
# Phrases that mark the number immediately after them as an upper or lower bound.
_UPPER_BOUND = (
    rf"\b(?:{_NEGATION} (?:exceed|above|over|(?:more|higher) than)|(?:maximum|limit|ceiling|cap)\b\D*?(?: is| of|:)"
    rf"|capped at|limited to|at most|no (?:more|higher) than|(?:above|over|exceeding){_PROHIBITION_LOOKAHEAD}) "
)
_LOWER_BOUND = (
    rf"\b(?:{_NEGATION} (?:below|under|(?:less|lower) than)|minimum\b\D*?(?: is| of|:)"
    rf"|(?:must|shall|needs?|requires?)\b\D* at least|no (?:less|lower) than|(?:below|under){_PROHIBITION_LOOKAHEAD}) "
)
_NON_RULE_MARKERS = r"\b(?:former(?:ly)?|previous(?:ly)?|no longer|was|were|for (?:example|instance)|fees?|discounts?|moves? by)\b"
_MEASURE = "|".join(MEASURE_PATTERNS.values())
_CLAUSE_SEPARATOR = rf"(?:[,;]? (?:and|but|while)|;) (?=(?:the |an? |any )?(?:(?:maximum|minimum)\b|loan amount|{_MEASURE}))"
_PARENTHETICAL = r", (?:as|which|when|once|including|calculated|based)\b\D*,(?= (?:must|may|shall|should|cannot|is)\b)"
# Numbers that are cross-references, years or durations.
_IGNORED_NUMBERS = r"\b(?:section|clause|schedule|table) \d[\d.]*|\b\d+ (?:day|week|month|year)s?\b|\b\d{4,}\b"
_NUMBER = r"(?<![\w.$])(?<!\d,)(\d++(?:\.\d+)?+)(?!,\d)"

Segment = tuple[str, str]


def _extract_segment_values(text: str, defaults: list[list[str]]) -> list[list[str]]:
    """Return the employment types and loan purposes mentioned in the text, each falling back to its default."""
    matched_values = [
        [
            value
            for value, pattern in patterns.items()
            if re.search(rf"\b(?:{pattern})\b", text)
        ]
        for patterns in _SEGMENT_PATTERNS
    ]
    return [values or default for values, default in zip(matched_values, defaults)]


def _subtract_segments(
    segment: Segment, exclusions: list[list[str]]
) -> Iterator[Segment]:
    """Yield the disjoint segments that remain after removing ``exclusions`` from ``segment``."""
    remaining = [segment]
    for axis, (patterns, excluded_values) in enumerate(
        zip(_SEGMENT_PATTERNS, exclusions)
    ):
        if excluded_values != [ANY]:
            expansions = [
                (parent, value)
                for parent in remaining
                for value in patterns
                if parent[axis] in (ANY, value)
            ]
            subsegments = [
                (*parent[:axis], value, *parent[axis + 1 :])
                for parent, value in expansions
            ]
            yield from (
                subsegment
                for subsegment in subsegments
                if subsegment[axis] not in excluded_values
            )
            remaining = [
                subsegment
                for subsegment in subsegments
                if subsegment[axis] in excluded_values
            ]


def _detect_measure(clause: str) -> str | None:
    if re.search(rf"\d{_TIMES}.*\b(?:income|salary)\b", clause):
        return "income_multiple"
    matches = {
        name: re.search(rf"\b(?:{pattern})\b", clause)
        for name, pattern in MEASURE_PATTERNS.items()
    }
    mentions = [(match.start(), name) for name, match in matches.items() if match]
    return min(mentions)[1] if mentions else None


def _parse_clause_limits(
    clause: str, rule_name: str, scope: list[list[str]]
) -> Iterator[tuple[Segment, str]]:
    value_pattern = _NUMBER + _UNIT_PATTERNS[rule_name]
    rule_text, _, exception_text = clause.partition(" except ")
    exclusions = _extract_segment_values(exception_text, [[ANY], [ANY]])
    for phrase in re.split(r"(?:,? and|,) (?=\d)", rule_text):
        if match := re.search(value_pattern, phrase):
            for segment in product(*_extract_segment_values(phrase, scope)):
                subsegments = (
                    _subtract_segments(segment, exclusions)
                    if exclusions != [[ANY], [ANY]]
                    else [segment]
                )
                yield from ((subsegment, match[1]) for subsegment in subsegments)
    if (match := re.search(value_pattern, exception_text)) and exclusions != [
        [ANY],
        [ANY],
    ]:
        yield from (
            (segment, match[1])
            for segment in product(*_extract_segment_values(exception_text, scope))
        )


def extract_limits(sentence: str) -> Iterator[tuple[str, str, str, Decimal]]:
    """Yield the rule name, employment type, loan purpose and value of each limit. ``ANY`` is a wildcard."""
    text = re.sub(
        f"{_PARENTHETICAL}|{_IGNORED_NUMBERS}", "", " ".join(sentence.lower().split())
    )
    scope_match = re.match(r"\W*for [^,\d]*,", text)
    scope = _extract_segment_values(
        scope_match[0] if scope_match else "", [[ANY], [ANY]]
    )
    for clause in re.split(_CLAUSE_SEPARATOR, text):
        rule_name = _detect_measure(clause)
        bound_pattern = _LOWER_BOUND if rule_name == "credit_score" else _UPPER_BOUND
        if (
            rule_name
            and re.search(bound_pattern + _NUMBER + _UNIT_PATTERNS[rule_name], clause)
            and not re.search(_NON_RULE_MARKERS, clause)
        ):
            for segment, value in _parse_clause_limits(clause, rule_name, scope):
                yield rule_name, *segment, Decimal(value)
