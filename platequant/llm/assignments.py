"""A lexer that finds source code and configuration assignments anywhere in a text.

It is language-agnostic and supports common syntax: ``name = value`` with its typed, quoted and
indexed variants, ``:``, ``:=``, ``=>``, ``<-`` and ``+=``, ``#define``, XML elements, pairs of ``name`` and
``value`` attributes, calls like ``setName(value)`` and ``getenv("name", value)``, YAML block scalars, and URL
passwords. A value consists of strings, bare words and variables, concatenated with ``+``, ``.``, ``||`` or
implicitly, and may span multiple lines. Strings are lexed recursively, since connection strings and URLs contain
nested assignments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_STRING_PATTERN = r"""(?<![\w\\])[rbfuRBFU@]{0,2}(?:
    \"\"\"(?P<long_double>[\s\S]*?)\"\"\"
  | '''(?P<long_single>[\s\S]*?)'''
  | "(?P<double>[^"\\\n]*(?:\\.[^"\\\n]*)*)"
  | '(?P<single>[^'\\\n]*(?:\\.[^'\\\n]*)*)'
  | `(?P<backtick>[^`\n]*)`
)"""
_TOKEN_RE = re.compile(
    rf"""{_STRING_PATTERN}
  | <(?P<tag>[\w.:-]+)>(?P<element>[^<>\n]+)</(?P=tag)>
  | \#define[ \t]+(?P<macro>\w+)
  | (?P<name>\w[\w.-]*)
  | (?<=\w)(?P<arguments>\()
  | (?P<operator>\]?[ \t]{{0,80}}(?:
        :=|=>|<-|[?+.]?=(?!=)
      | :[ \t]?&?\w[\w.\[\]<>|?]{{0,80}}[ \t]=(?!=)
      | :(?![:/])
    ))""",
    re.VERBOSE,
)
_OPERAND_RE = re.compile(
    rf"""[ \t]*(?:{_STRING_PATTERN}
      | \$\{{?(?P<variable>[A-Za-z_][\w.]*)\}}?
      | (?P<bare>[^\s"'`,;&<>()\[\]{{}}]+(?<!:))(?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
_CONCAT_RE = re.compile(r"[ \t]*(?:\+|\|\||\.(?=\s*[$\"']))\s*|[ \t]*(?=[\"'])|(?=\$)")
_LINE_CONTINUATION_RE = re.compile(
    r"""(?<==)[ \t]*(?:(?P<parenthesis>\()|\\?\r?\n)\s*(?=[rbfuRBFU@]{0,2}["'])"""
)
_PARENTHESIZED_CONCAT_RE = re.compile(r"""\s*(?:\+\s*|(?=[rbfuRBFU@]{0,2}["']))""")
_APPEND_OPERATORS = ("+=", ".=")
_INTERPOLATION_RE = re.compile(r"[$#]?\{([A-Za-z_][\w.]*)\}")
_ACCESSOR_RE = re.compile(
    r"(?i)\b(?:(?P<setter>set|with)|get|put|add|define|fetch|env)\w*\Z"
)
_MAX_ACCESSOR_LENGTH = 80
_KEY_ARGUMENT_RE = re.compile(r"""[ \t]*(["'])(?P<key>\w[\w.-]*)\1[ \t]*,""")
_KEYWORD_ARGUMENT_RE = re.compile(r"[ \t]*\w+[ \t]*[=:]")
_BLOCK_SCALAR_RE = re.compile(
    r"(?m)^[ \t-]*(?P<key>\w[\w.-]*):[ \t]*[|>][+-]?\r?\n(?P<indent>[ \t]+)(?P<value>\S.*(?:\n(?P=indent).*)*)"
)
URL_PASSWORD_RE = re.compile(r"""://[^\s:/@"']*:(?P<value>[^\s/@"'?#]+)@""")

STRING = "string"
BARE = "bare"
VARIABLE = "variable"


class Operand(NamedTuple):
    """Part of a value, with its offsets in the text. A bare word may be a literal or the name of a constant."""

    kind: str
    text: str
    start: int
    end: int


class Assignment(NamedTuple):
    """A target name and the operands concatenated to form its value. A computed value has no operands."""

    target: str
    operands: list[Operand]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, then YAML block scalars and URL passwords, which may overlap them."""
    yield from _parse_statements(text, 0)
    for block in _BLOCK_SCALAR_RE.finditer(text):
        yield Assignment(
            block["key"],
            _split_interpolated_string(block["value"].rstrip(), block.start("value")),
        )
    for url in URL_PASSWORD_RE.finditer(text):
        yield Assignment(
            "URL password", _parse_value(url["value"], 0, url.start("value"))[0]
        )


def _parse_statements(text: str, offset: int) -> Iterator[Assignment]:
    """Yield the assignments in a text or nested string, with positions shifted by ``offset``."""
    pending_key = None
    for target, operands in _parse_key_value_pairs(text, offset):
        yield Assignment(
            pending_key if pending_key and target.lower() == "value" else target,
            operands,
        )
        pending_key = (
            operands[0].text if operands and target.lower() in ("name", "key") else None
        )


def _parse_key_value_pairs(text: str, offset: int) -> Iterator[Assignment]:
    position, candidate, candidate_end = 0, "", -1
    while token := _TOKEN_RE.search(text, position):
        kind, position = token.lastgroup, token.end()
        if kind == "element":
            yield Assignment(
                token["tag"],
                _split_interpolated_string(token[kind], offset + token.start(kind)),
            )
            continue
        target = token["macro"]
        if kind == "operator" and token.start() == candidate_end:
            target = candidate
        elif kind == "arguments":
            target, position = _parse_accessor_call(text, token)
        if target is not None:
            operands, position = _parse_value(text, position, offset)
            target_ref = Operand(
                VARIABLE, target, offset + token.start(), offset + token.start()
            )
            yield Assignment(
                target,
                (
                    [target_ref, *operands]
                    if token[0].endswith(_APPEND_OPERATORS)
                    else operands
                ),
            )
            for operand in operands:
                if operand.kind == STRING:
                    yield from _parse_statements(operand.text, operand.start)
            if operands:
                candidate = operands[-1].text
                candidate_end = position
        elif kind not in ("operator", "arguments"):
            candidate, candidate_end = token[kind], position
            if kind != "name":
                yield from _parse_statements(candidate, offset + token.start(kind))


def _parse_accessor_call(text: str, open_paren: re.Match) -> tuple[str | None, int]:
    """Return the name for which a call supplies a value or default, or None, and the start position of that value."""
    start, end = open_paren.span()
    callee = _ACCESSOR_RE.search(text, max(0, start - _MAX_ACCESSOR_LENGTH), start)
    key = _KEY_ARGUMENT_RE.match(text, end)
    if not callee or _KEYWORD_ARGUMENT_RE.match(text, key.end() if key else end):
        return None, end
    if key:
        return key["key"], key.end()
    return callee[0] if callee["setter"] else None, end


def _parse_value(text: str, position: int, offset: int) -> tuple[list[Operand], int]:
    """Return the operands and end position of the value at ``position``. Parsing stops at a call's argument list."""
    operands = []
    end = position
    concat_re = _CONCAT_RE
    if line_wrap := _LINE_CONTINUATION_RE.match(text, position):
        position = line_wrap.end()
        concat_re = _PARENTHESIZED_CONCAT_RE if line_wrap["parenthesis"] else _CONCAT_RE
    while (operand := _OPERAND_RE.match(text, position)) and (
        kind := operand.lastgroup
    ) != "call":
        start = offset + operand.start(kind)
        end = operand.end()
        if kind in (BARE, VARIABLE):
            operands.append(
                Operand(kind, operand[kind], start, offset + operand.end(kind))
            )
        else:
            operands.extend(_split_interpolated_string(operand[kind], start))
        if not (concat_match := concat_re.match(text, end)):
            return operands, end
        position = concat_match.end()
    return operands, operand.start("call") if operand else end


def _split_interpolated_string(content: str, start: int) -> list[Operand]:
    """Split a string into literal segments and interpolated variables."""
    parts, position = [], 0
    for variable in _INTERPOLATION_RE.finditer(content):
        parts.append(
            Operand(
                STRING,
                content[position : variable.start()],
                start + position,
                start + variable.start(),
            )
        )
        parts.append(
            Operand(
                VARIABLE,
                variable[1],
                start + variable.start(1),
                start + variable.end(1),
            )
        )
        position = variable.end()
    parts.append(
        Operand(STRING, content[position:], start + position, start + len(content))
    )
    return [part for part in parts if part.text]
