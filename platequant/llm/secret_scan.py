"""Detect and redact credentials based on their format and the names they are assigned to.

Three regexes cover the simple cases: a long value right after a keyword like ``password`` (kind ``assign``), an
access key id (``access``), and a long hex string (``hex``). The scanner also parses assignments and applies
constant propagation. A literal is scored by the most sensitive name that it flows into, and by how closely
the resulting value resembles a secret. It is reported as ``literal`` if it is assigned to that name
directly, and as ``propagated`` if it gets there through other variables.

The regexes also match numbers, commit hashes and code. These false positives are still reported, but score too low
to be redacted.
"""

from __future__ import annotations

import bisect
import re
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from platequant.llm.assignments import (
    BARE,
    STRING,
    URL_PASSWORD_RE,
    Operand,
    parse_assignments,
)
from platequant.llm.blocks import select_id_and_text, limit_arrow_batch_size

MIN_SCORE = 0.5
MASK = "[SECRET]"

# A finding is the pattern's last capture group, or the full match if it has no groups. Findings shorter than
# ``MIN_PATTERN_LENGTH`` are dropped, and the search for that kind resumes after the match.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_PATTERN_LENGTH = 12
KINDS = (*PATTERNS, "literal", "propagated")

# Sensitivity weights for the words and word pairs in a name that indicate a secret.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "api key": 1.0,
    "access key": 1.0,
    "private key": 1.0,
    "secret key": 1.0,
    "signing key": 1.0,
    "encryption key": 1.0,
    "pwd": 0.9,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "authorization": 0.9,
    "pass": 0.7,
    "auth": 0.7,
}
# Words that are too common to mark a name as sensitive, but do flag a hex string that follows them.
HEX_KEY_WORDS = {"key": 0.7, "bearer": 0.9, "session": 0.7}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env field file hint id label length message name path policy prompt size type uri url".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)^<.*>$|\{\{|%\(|x{4}|\*{3}|change_?me|example|placeholder|redacted|your[_ -]|\[secret]"
)
# Non-secret text around a secret: an HTTP auth scheme, or a format string with only fields and punctuation.
_WRAPPING = re.compile(r"(?:(?:Basic|Bearer|Token) )?(?:(?:%[ds]|\{})[ ,.:/-]?)*")
_CODE = re.compile(r"=*[A-Za-z_][\w.]*[(\[]|=*[A-Za-z_]+(\.[A-Za-z_]+)+\W?", re.ASCII)
# Matches a name binding: an assignment target, a parameter or an import.
_BOUND_NAME = re.compile(
    r"(?:^|[(,])[ \t]*([A-Za-z_]+)(?=[ \t]*[=:,)])|\bimport +([A-Za-z_]+)\b",
    re.MULTILINE,
)
_ENCODED_KEY = re.compile(r"[A-Za-z0-9+/]{40}")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = [
    re.compile(char_class) for char_class in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.,-]")
]
_COMPILED = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
_ANY_SENSITIVE_WORD = "(?i)" + "|".join(
    words.replace(" ", "[^a-z]*") for words in SENSITIVE_WORDS
)
_SHORTEST_SECRET, _LONG_SECRET = 6, 24
_CONTEXT_CHARS = 32

_FINDINGS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
            "lead_in": pa.int64(),
        }
    )
)


class Finding(NamedTuple):
    """A potential secret at code point offsets ``[start, end)``. ``name`` is None for regex findings.

    Attributes:
        lead_in: Number of code points matched before the secret itself, such as ``token = "``.
    """

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0
    lead_in: int = 0


@dataclass
class _Constant:
    """Summary of an assigned value. It is never materialized, since chained concatenation can grow exponentially."""

    literals: list[Operand] = field(default_factory=list)
    sources: list[_Constant] = field(default_factory=list)
    length: int = 0
    classes: set[re.Pattern] = field(default_factory=set)
    is_phrase: bool = False
    best_use: Finding = Finding("literal", 0, 0, None, 0.0)

    def append(
        self, length: int, char_classes: set[re.Pattern], is_phrase: bool
    ) -> None:
        """Update the summary with a concatenated part."""
        self.length = min(self.length + length, _LONG_SECRET)
        self.classes |= char_classes
        self.is_phrase |= is_phrase

    @property
    def plausibility(self) -> float:
        """Secret likelihood from 0 to 1, favoring long values with mixed character classes and penalizing prose."""
        if self.length < _SHORTEST_SECRET:
            return 0.0
        score = min(
            1.0, 0.15 + 0.5 * self.length / _LONG_SECRET + 0.15 * len(self.classes)
        )
        return 0.45 * score if self.is_phrase else score


def find_secrets(docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start offset and then by ``KINDS`` order.

    Each finding has the fields of ``Finding``. Findings of different kinds may overlap.
    Duplicate rows and rows with a null id are also scanned.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS))
    def scan_udf(texts: pa.Array) -> pa.Array:
        findings_by_row = dict(
            _scan_candidates(texts, min_score, lambda _, findings: findings)
        )
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))], _FINDINGS
        )

    return select_id_and_text(docs_df).select(
        "doc_id", scan_udf("text").alias("findings")
    )


def redact_secrets(
    docs_df: DataFrame, min_score: float = MIN_SCORE, mask: str = MASK
) -> DataFrame:
    """Mask findings in ``text`` that score at least ``min_score``, merging overlapping or adjacent ones.

    Other columns and null texts are unchanged. Duplicate rows and rows with a null id are also redacted.
    """

    def redact(text: str, findings: list[Finding]) -> str | None:
        likely_secrets = [finding for finding in findings if finding.score >= min_score]
        return _mask_findings(text, likely_secrets, mask) if likely_secrets else None

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted_by_row = dict(_scan_candidates(texts, min_score, redact))
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    return limit_arrow_batch_size(docs_df).withColumn(
        "text", F.coalesce(redact_udf("text"), "text")
    )


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings for one text, skipping literals already covered by an ``assign`` finding."""
    pattern_findings = [
        Finding(
            kind,
            *match.span(pattern.groups),
            lead_in=match.start(pattern.groups) - match.start(),
        )
        for kind, pattern in _COMPILED.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= MIN_PATTERN_LENGTH
    ]
    assign_findings = [
        finding for finding in pattern_findings if finding.kind == "assign"
    ]
    variables = _find_variable_names(
        {text[finding.start : finding.end] for finding in assign_findings}, text
    )
    findings = [
        finding._replace(score=_pattern_score(finding, text, variables))
        for finding in pattern_findings
    ]
    for literal in _scored_literals(text):
        idx = bisect.bisect_right(
            assign_findings, literal.start, key=lambda finding: finding.start
        )
        if literal.score >= min_score and not (
            idx and assign_findings[idx - 1].end >= literal.end
        ):
            findings.append(literal)
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name, in any casing style, indicates a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    ngrams = {*words, *(first + second for first, second in zip(words, words[1:]))}
    return max(
        (
            weight
            for keyword, weight in SENSITIVE_WORDS.items()
            if keyword.replace(" ", "") in ngrams
        ),
        default=0.0,
    )


def _find_variable_names(values: set[str], text: str) -> set[str]:
    """Return the values that are sensitive variable names, like ``old_password``, bound somewhere in the text."""
    names = {value for value in values if score_name_sensitivity(value)}
    return names and names & {
        match[match.lastindex] for match in _BOUND_NAME.finditer(text)
    }


def _pattern_score(finding: Finding, text: str, variables: set[str]) -> float:
    """Score from 0 to 1 how likely a regex finding is to be a secret, based on its context.

    A hex string counts only after a keyword on the same line, and never as the fractional part of a number. An assigned
    value counts unless it is unquoted and looks like a call, a subscript, an attribute access or one of ``variables``.
    """
    kind, start, end, *_ = finding
    context = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    if kind == "hex":
        is_fractional_part = context.endswith(".") and text[start:end].isdigit()
        weights = (
            HEX_KEY_WORDS.get(word.lower(), 0.0) for word in _NAME_WORD.findall(context)
        )
        return (
            0.0
            if is_fractional_part
            else max([score_name_sensitivity(context), *weights])
        )
    is_unquoted = kind == "assign" and not context.endswith(("'", '"'))
    return (
        0.0
        if is_unquoted
        and (text[start:end] in variables or _CODE.fullmatch(text, start, end + 1))
        else 1.0
    )


def _scan_candidates(
    texts: pa.Array, min_score: float, callback: Callable[[str, list[Finding]], object]
) -> Iterator[tuple[int, object]]:
    """Yield the index and callback result of each row with findings. Arrow prefilters texts that cannot have any."""
    binary_texts = texts.cast(pa.large_binary())
    is_candidate = pc.match_substring_regex(
        binary_texts,
        "|".join([*PATTERNS.values(), _ANY_SENSITIVE_WORD, URL_PASSWORD_RE.pattern]),
    )
    for row in pc.indices_nonzero(is_candidate).to_pylist():
        text = binary_texts[row].as_py().decode(errors="replace")
        if findings := scan_text(text, min_score):
            yield row, callback(text, findings)


def _scored_literals(text: str) -> list[Finding]:
    """Return one finding per literal that flows into a sensitive name. Values propagate forward and scores backward."""
    findings = []
    for constant in reversed(_resolve_constants(text)):
        use = constant.best_use
        for source in constant.sources:
            if use.score > source.best_use.score:
                source.best_use = use._replace(kind="propagated")
        if use.score:
            findings += (
                use._replace(start=literal.start, end=literal.end)
                for literal in constant.literals
            )
    return list(
        {
            (use.start, use.end): use
            for use in sorted(findings, key=lambda use: use.score)
        }.values()
    )


def _resolve_constants(text: str) -> list[_Constant]:
    """Evaluate each assignment and return the constants in dependency order.

    A name resolves to its latest value. Config files and function bodies may also contain forward references,
    so assignments that have them are re-evaluated after the whole text has been parsed.
    """
    symbol_table: dict[str, _Constant] = {}
    constants, deferred = [], []

    def assign(
        target: str, operands: list[Operand], bindings: Mapping[str, _Constant]
    ) -> None:
        symbol_table[target] = constant = _evaluate(operands, bindings)
        constant.best_use = Finding(
            "literal",
            0,
            0,
            target,
            score_name_sensitivity(target) * constant.plausibility,
        )
        constants.append(constant)

    for target, operands in parse_assignments(text):
        names = {operand.text for operand in operands if operand.kind != STRING}
        bindings = {name: symbol_table[name] for name in names if name in symbol_table}
        if unresolved := names - bindings.keys() - {target}:
            deferred.append((target, operands, bindings, unresolved))
        assign(target, operands, bindings)
    for target, operands, bindings, unresolved in reversed(deferred):
        if any(name in symbol_table for name in unresolved):
            assign(target, operands, ChainMap(bindings, symbol_table))
    return constants


def _evaluate(operands: list[Operand], bindings: Mapping[str, _Constant]) -> _Constant:
    """Build a constant from literals and bound names, ignoring placeholders and unresolved names."""
    constant = _Constant()
    for operand in operands:
        char_classes = {
            char_class
            for char_class in _CHARACTER_CLASSES
            if char_class.search(operand.text)
        }
        if operand.kind != STRING and (source := bindings.get(operand.text)):
            constant.sources.append(source)
            constant.append(source.length, source.classes, source.is_phrase)
        elif _is_literal(operand, char_classes):
            constant.literals.append(operand)
            is_phrase = operand.text.count(" ") > 1 and not _ENCODED_KEY.search(
                operand.text
            )
            constant.append(len(operand.text), char_classes, is_phrase)
    return constant


def _is_literal(operand: Operand, char_classes: set[re.Pattern]) -> bool:
    """Check whether an operand is a literal value. Unquoted, letters-only words are treated as prose or variables."""
    has_digit_or_symbol = not char_classes.isdisjoint(_CHARACTER_CLASSES[2:])
    is_value = operand.kind == STRING or (operand.kind == BARE and has_digit_or_symbol)
    return (
        is_value
        and not _PLACEHOLDER.search(operand.text)
        and not _WRAPPING.fullmatch(operand.text)
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, position = [], 0
    for finding in findings:
        if finding.start > position or not parts:
            parts += [text[position : finding.start], mask]
        position = max(position, finding.end)
    return "".join([*parts, text[position:]])
