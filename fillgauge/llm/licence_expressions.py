"""SPDX licence expressions, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``.

An expression is worth its *openness*: from 0 for text that must not be reused to 1 for text without conditions.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Openness score per licence family, keyed by lower-case identifier prefix. The longest matching prefix applies.
OPENNESS_SCORES = {
    **dict.fromkeys(["cc0", "unlicense", "0bsd", "public-domain"], 1.0),
    **dict.fromkeys(
        ["mit", "bsd", "isc", "apache", "zlib", "bsl", "python", "postgresql"], 0.9
    ),
    **dict.fromkeys(["cc-by", "odc-by"], 0.8),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], 0.6),
    **dict.fromkeys(["gpl", "gfdl", "eupl", "cc-by-sa", "odbl"], 0.5),
    "agpl": 0.4,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "busl", "sspl"], 0.2),
    **dict.fromkeys(["reserved", "proprietary"], 0.0),
}
UNKNOWN = 0.3
# A WITH exception waives some obligations of a copyleft licence, which is then scored as weak copyleft.
_COPYLEFT = OPENNESS_SCORES["agpl"]
_WEAK_COPYLEFT = OPENNESS_SCORES["lgpl"]

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def openness(licence: str) -> float:
    families = [
        family
        for family in OPENNESS_SCORES
        if f"{licence.rstrip('+')}-".startswith(f"{family}-")
    ]
    return OPENNESS_SCORES[max(families, key=len)] if families else UNKNOWN


@dataclass(frozen=True)
class LicenceResult:
    """The ``licences`` referenced by an expression, and the ``openness`` of its most permissive option."""

    licences: frozenset[str]
    openness: float


def _tokenize(text: str) -> Iterator[str]:
    position = 0
    while token := _TOKEN.match(text, position):
        yield token[1]
        position = token.end()


def to_postfix(text: str) -> list[str]:
    """Convert the expression at the start of ``text`` to postfix (shunting-yard algorithm), ignoring trailing prose."""
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in _tokenize(text.lower()):
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token not in (")", *_PRECEDENCE):
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("A licence or a closing parenthesis is missing.")
    return output + operator_stack[::-1]


def _resolve_operand(operand: str | LicenceResult) -> LicenceResult:
    return (
        LicenceResult(frozenset([operand]), openness(operand))
        if isinstance(operand, str)
        else operand
    )


def _apply_operator(
    operator: str, left: str | LicenceResult, right: str | LicenceResult
) -> LicenceResult:
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("WITH joins one licence and one exception.")
        score = openness(left)
        return LicenceResult(
            frozenset([left]),
            _WEAK_COPYLEFT if _COPYLEFT <= score < _WEAK_COPYLEFT else score,
        )
    left = _resolve_operand(left)
    right = _resolve_operand(right)
    combine = min if operator == "and" else max
    return LicenceResult(
        left.licences | right.licences, combine(left.openness, right.openness)
    )


def evaluate(text: str) -> LicenceResult:
    """Evaluate an expression: AND takes the lower openness and OR the higher. Raises ``ValueError`` if malformed."""
    stack: list[str | LicenceResult] = []
    for token in to_postfix(text):
        if token in _PRECEDENCE:
            stack[-2:] = [_apply_operator(token, *stack[-2:])]
        else:
            stack.append(token)
    return _resolve_operand(stack[0])
