"""Parse and evaluate SPDX licence expressions.

Example: ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0 AND Zlib)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# Score for each category of licence terms. Higher means fewer restrictions on reuse.
PERMISSIVENESS = {
    "none": 0.0,
    "reserved": 0.1,
    "unknown": 0.2,
    "restricted": 0.3,
    "copyleft": 0.5,
    "weak-copyleft": 0.7,
    "permissive": 0.9,
    "public-domain": 1.0,
}

# Licence families (SPDX identifier prefixes), grouped by the terms they grant.
_FAMILIES_BY_TERMS = {
    "public-domain": "cc0 unlicense 0bsd pddl wtfpl public-domain",
    "permissive": "mit apache bsd isc zlib bsl psf python artistic cc-by odc-by",
    "weak-copyleft": "lgpl mpl epl cddl",
    "copyleft": "gpl agpl gfdl eupl odbl cc-by-sa",
    "restricted": "cc-by-nc cc-by-nd cc-by-nc-sa cc-by-nc-nd sspl busl",
    "reserved": "all-rights-reserved",
}
TERMS_BY_FAMILY = {
    family: terms
    for terms, names in _FAMILIES_BY_TERMS.items()
    for family in names.split()
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")
_FAMILY = re.compile(
    f"({'|'.join(sorted(TERMS_BY_FAMILY, key=len, reverse=True))})(?:$|[-+]|v?[0-9])"
)


def get_licence_family(identifier: str) -> str:
    """Return the longest family prefix that matches a lower-case identifier, or "unknown"."""
    match = _FAMILY.match(identifier)
    return match[1] if match else "unknown"


def to_postfix(text: bytes, start: int = 0) -> list[str] | None:
    """Convert the expression at ``start`` to postfix by shunting-yard. Return None if malformed.

    Operators are case-insensitive, with precedence WITH > AND > OR. Parsing stops at the end of
    the line, or earlier at a closing comment delimiter or trailing prose.
    """
    output, operator_stack = [], []
    expects_operand = True
    depth = 0
    previous = ("", "")
    for token in _tokens(text, start):
        if expects_operand:
            if (
                token == ")"
                or token in _PRECEDENCE
                or (token, previous[1]) == ("(", "with")
            ):
                return None
            expects_operand = token == "("
            depth += expects_operand
            (operator_stack if expects_operand else output).append(token)
        elif token in _PRECEDENCE:
            if token == "with" and (previous[0] == "with" or previous[1] == ")"):
                return None
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
        previous = previous[1], token
    return None if expects_operand or depth else output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> tuple[str, set[str]]:
    """Return the most permissive terms an expression allows and the licence families it names.

    OR takes the more permissive operand, AND takes the stricter one, and a WITH exception relaxes
    copyleft to weak copyleft.
    """
    stack, families = [], set()
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token == "with":
            stack[-1] = "weak-copyleft" if stack[-1] == "copyleft" else stack[-1]
        elif token in _PRECEDENCE:
            combine = max if token == "or" else min
            stack.append(combine(stack.pop(), stack.pop(), key=PERMISSIVENESS.get))
        elif next_token != "with":
            families.add(get_licence_family(token))
            stack.append(TERMS_BY_FAMILY.get(get_licence_family(token), "unknown"))
    return stack[0], families


def _tokens(text: bytes, position: int) -> Iterator[str]:
    while match := _TOKEN.match(text, position):
        yield match[1].decode().lower()
        position = match.end()
