"""Find and redact secrets: three fixed formats, plus high-entropy credentials.

A value in a credential context is often a placeholder such as ``changeme`` or ``xxxxxxxx``. Guess
cost distinguishes these from real passwords, regardless of length and character set. Scanning is
a single pass with no shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import make_text_udf
from tripmart.llm.guess_cost import GuessModel

FORMAT_KINDS = ("assign", "access", "hex")
KINDS = (*FORMAT_KINDS, "password")
# About a billion guesses.
MIN_BITS = 30.0

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _IGNORE_CASE_FLAGS,
)
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile("[0-9a-f]{32,}")

# Contexts in which credentials appear; the matching capture group holds the value.
_NAME_PATTERN = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret).?key)"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CONTEXT_PATTERN = re.compile(
    "|".join(
        [
            rf"""{_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
            rf"--{_NAME_PATTERN} +{_VALUE_PATTERN}",
            rf"(?:{_NAME_PATTERN} is|bearer) +(?=[^\s0-9]*[0-9]){_VALUE_PATTERN}",
            r"://[^\s/:@]+:([^\s/@]+)@",
        ]
    ),
    _IGNORE_CASE_FLAGS,
)
# Every assignment or context match contains one of these, and substring search is much faster.
_PREFILTER_KEYWORDS = (
    b"pass",
    b"pwd",
    b"secret",
    b"token",
    b"credential",
    b"key",
    b"bearer",
    b"://",
)
# Variables, templates, function calls and redaction markers are references, not literal values.
_REFERENCE_PATTERN = re.compile(
    r"\$[A-Z_]+|\$?[{(<\[].*[})>\]]|%\w+%|[a-z_]+(\.[a-z_]+)+[(\[].*"
)


class Secret(NamedTuple):
    """A finding as a zero-based, end-exclusive code point span. A name may precede the value."""

    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float | None = None


def find_secrets(
    docs: DataFrame, model: GuessModel = GuessModel(), min_bits: float = MIN_BITS
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` detected by :func:`scan`.

    Null and empty texts have no findings. Rows are scanned independently and in full, so null ids,
    duplicate rows and long texts need no special handling. Other columns are ignored.
    """
    scan_udf = make_text_udf(
        partial(scan, model=model, min_bits=min_bits),
        "array<struct<kind: string, start: long, end: long,"
        " value_start: long, guess_bits: double>>",
    )
    return docs.select("doc_id", scan_udf("text").alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    model: GuessModel = GuessModel(),
    min_bits: float = MIN_BITS,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret value in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping findings are merged into one marker. If present, ``n_chars`` is recomputed for
    redacted rows. Rows without secrets, including those with null text, are unchanged.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (s.value_start, s.end) for s in scan(text, model, min_bits)
        ):
            if start >= cursor:
                parts += [text[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    redacted_text = make_text_udf(redact, "string")("text")
    columns = {"text": F.coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.length(redacted_text), "n_chars")
    return docs.withColumns(columns)


def scan(text: str, model: GuessModel, min_bits: float = MIN_BITS) -> list[Secret]:
    """Return the secrets in ``text``, sorted by start offset and then in ``KINDS`` order.

    ``assign`` is a credential name with a value of 8 or more characters, ``access`` an access key
    of 16 or more, and ``hex`` 32 or more lowercase hex digits. ``password`` is a value in any
    credential context with a guess cost of at least ``min_bits``. Different kinds may overlap.
    """
    findings = [
        Secret(kind, *match.span(), match.start())
        for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN))
        for match in pattern.finditer(text)
    ]
    lowercase_text = text.encode().lower()
    if any(keyword in lowercase_text for keyword in _PREFILTER_KEYWORDS):
        assignments = (
            match for match in _ASSIGNMENT_PATTERN.finditer(text) if len(match[2]) >= 8
        )
        findings += [
            Secret("assign", *match.span(), match.start(2)) for match in assignments
        ]
        findings += _find_high_entropy_secrets(text, model, min_bits)
    return sorted(findings, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _find_high_entropy_secrets(
    text: str, model: GuessModel, min_bits: float
) -> Iterator[Secret]:
    for match in _CONTEXT_PATTERN.finditer(text):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if (
            not _REFERENCE_PATTERN.fullmatch(value)
            and (bits := model.bits(value)) >= min_bits
        ):
            yield Secret("password", start, end, start, bits)
