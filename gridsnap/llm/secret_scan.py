"""Credential detection and redaction using regex patterns and assignment analysis.

Three patterns cover the simple cases. The lexer (see `assignments`) adds literals assigned to a
sensitive name, directly or through constant propagation. Each is scored by the name's sensitivity
and by how much the value resembles a secret. Texts are scanned independently, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridsnap.llm.assignments import Assignment, parse_assignments
from gridsnap.llm.corpus import make_text_udf, sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal", "propagated")
REDACTED = "[SECRET]"

# Maps each pattern kind to (regex, capture group of the secret, minimum secret length).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Sensitivity weights by name suffix, matched after normalising the name to snake_case.
_SENSITIVE_NAMES = [
    (
        re.compile(
            rf"{suffix}(?:_?(?:\d|s|value|string|str|hex|b64|base64|prod|live))*\Z"
        ),
        weight,
    )
    for suffix, weight in (
        (r"(?:pass_?(?:word|wd|phrase)|secret)", 1.0),
        (
            r"(?:token|credential|(?:api|access|auth|master|private|secret|signing)_?key)",
            0.9,
        ),
        (r"(?<![a-z])(?:pwd|pw|pass|auth|authorization)", 0.7),
    )
]
_WORD_BREAK = re.compile(r"[.-]|(?<=[a-z0-9])(?=[A-Z])")

# Placeholder values: keywords, masks, variable references, template fields and hints.
_PLACEHOLDER = re.compile(
    r"""none|null|nil|true|false|undefined|required|optional|string|example|change_?me|redacted
      | (.)\1* | [<\[{].*[>\]}] | \$\{.*\} | (?-i:\$[A-Za-z_]+) | %\w+% | your[\w -]*
      | (?:process\.env|os\.environ|self|this|args|config|settings)\.[\w.]+""",
    re.IGNORECASE | re.VERBOSE,
)
# Weighted indicators of a secret: lowercase letters, non-initial capitals, digits and
# non-trailing punctuation.
_SECRET_FEATURES = [
    (re.compile(pattern), weight)
    for pattern, weight in (
        (r"[a-z]", 0.2),
        (r".[A-Z]", 0.2),
        (r"\d", 0.35),
        (r"[^\w\s].", 0.2),
    )
]

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "target": pa.string(),
            "lead": pa.int64(),
        }
    )
)


class Finding(NamedTuple):
    """A secret at code points `[start, end)`; `target` is the sensitive name it is assigned to.

    The full pattern match begins `lead` code points before `start`, at the variable name.
    """

    kind: str
    start: int
    end: int
    score: float = 1.0
    target: str | None = None
    lead: int = 0


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return each row's `doc_id` and its `findings` from `find_secrets`.

    Null or empty text has no findings. Returns one row per input row, including duplicates and rows
    with null ids. Other columns are ignored, and empty input produces empty output. Long texts and
    lines are not truncated, so scan time grows with their length.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text, min_score) for text in texts.to_pylist()],
            _FINDINGS_TYPE,
        )

    findings = make_text_udf(lambda: scan, from_arrow_type(_FINDINGS_TYPE))(
        sanitize_text()
    )
    return docs.select("doc_id", findings.alias("findings"))


def redact_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    mask: str = REDACTED,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each contiguous span of findings in `text` with `mask`, keeping all rows and columns.

    Rows without findings, including those with null text, are unchanged. In redacted rows,
    `length_column`, if present, is updated to the new length in code points.
    """

    def redact(texts: pa.Array) -> pa.Array:
        masked = [
            _mask_findings(text, find_secrets(text, min_score), mask)
            for text in texts.to_pylist()
        ]
        return pa.array(masked, pa.string())

    redacted = make_text_udf(lambda: redact, "string")(sanitize_text())
    updates = {"text": F.coalesce(redacted, "text")}
    if length_column in docs.columns:
        length = F.length(redacted).cast(docs.schema[length_column].dataType)
        updates[length_column] = F.coalesce(length, length_column)
    return docs.withColumns(updates)


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return findings sorted by start offset, then by `KINDS` order. Findings may overlap.

    Each pattern contributes its leftmost, non-overlapping matches, regardless of `min_score`. A
    `literal` is assigned directly to a sensitive name; a `propagated` one is assigned through other
    variables. Both are skipped if a pattern has already matched exactly the same span.
    """
    findings = [
        Finding(kind, *match.span(group), lead=match.start(group) - match.start())
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    matched_spans = {(finding.start, finding.end) for finding in findings}
    findings += [
        finding
        for finding in _find_sensitive_literals(text)
        if finding.score >= min_score
        and (finding.start, finding.end) not in matched_spans
    ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_sensitive_literals(text: str) -> Iterator[Finding]:
    """Yield each literal that flows into a sensitive name once, for its most sensitive target."""
    weighted = [
        (_score_name_sensitivity(parsed.name), parsed)
        for parsed in parse_assignments(text)
    ]
    visited: set[Assignment] = set()
    for weight, target in sorted(
        weighted, key=lambda pair: (-pair[0], -pair[1].length)
    ):
        stack = [target] if weight else []
        while stack:
            if (assignment := stack.pop()) in visited:
                continue
            visited.add(assignment)
            stack += assignment.sources
            kind = "literal" if assignment is target else "propagated"
            for literal in assignment.literals:
                value = text[literal.start : literal.end]
                if score := weight * _score_secret_likelihood(
                    value, literal.delimited, target.length
                ):
                    yield Finding(
                        kind, literal.start, literal.end, round(score, 3), target.name
                    )


def _score_name_sensitivity(name: str) -> float:
    normalised = _WORD_BREAK.sub("_", name).lower()
    return next(
        (weight for pattern, weight in _SENSITIVE_NAMES if pattern.search(normalised)),
        0.0,
    )


def _score_secret_likelihood(value: str, delimited: bool, total_length: int) -> float:
    """Score how likely a literal is to be all or part of a secret of length `total_length`.

    An unquoted plain word scores below 0.5, because such words routinely follow colons in prose.
    """
    if not value or total_length < 4 or _PLACEHOLDER.fullmatch(value):
        return 0.0
    feature_score = sum(
        weight for pattern, weight in _SECRET_FEATURES if pattern.search(value)
    )
    return min(1.0, 0.3 * delimited + feature_score + 0.25 * min(1, total_length / 12))


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str | None:
    """Return the text with its findings masked, or None if there are no findings."""
    parts, position = [], 0
    for finding in findings:
        if finding.start > position or not parts:
            parts += [text[position : finding.start], mask]
        position = max(position, finding.end)
    return "".join(parts) + text[position:] if parts else None
