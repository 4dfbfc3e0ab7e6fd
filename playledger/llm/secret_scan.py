"""Detect credentials, including multi-part ones that are only recognizable by co-occurrence.

*Strong* candidates and private keys are always reported. A *weak* candidate, such as a short
password, username or host, is reported only if a complementary candidate is nearby: a secret needs
an identifier or an endpoint, and vice versa. Nearby means in the same scope (a paragraph or config
file section of any length), optionally limited to ``reach`` characters. Scopes never cross
documents, so this interval join runs in the task that reads the text and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from playledger.llm.batches import map_texts
from playledger.llm.documents import update_text, sanitize_text

STRONG_KINDS = ("assign", "access", "hex")
IDENTIFIER, SECRET, ENDPOINT = WEAK_KINDS = ("identifier", "secret", "endpoint")
PRIVATE_KEY_KIND = "pem"
MASK = "[SECRET]"

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGN_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

_ASSIGNMENT_PATTERN = re.compile(
    rf"(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)",
    _IGNORE_CASE_FLAGS,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")

# Match through the END line or, for a truncated key, through the last Base64 line.
_PRIVATE_KEY_PATTERN = re.compile(
    r"""-----BEGIN[A-Z\x20]{1,20}PRIVATE\x20KEY(?:\x20BLOCK)?-----(?=.{0,200}?[A-Za-z0-9+/]{32})
    (?:(?:[^-]++|-(?!----))*+-----END[A-Z\x20]++-----
        |(?:(?:\s|\\[rn])++(?:[A-Za-z0-9+/=]{16,}|(?:Proc-Type|DEK-Info):\x20[\w,-]+))++)""",
    re.DOTALL | re.VERBOSE,
)

# The key-value separator in a command-line option, an XML element or an assignment.
_SETTING_SEPARATOR_PATTERN = (
    rf"""(?(1)\x20++["']?(?!-)|(?(2)>|{_ASSIGN_OPERATOR_PATTERN}))"""
)

# In these patterns, each named group is named after the role of the value it captures.
_SETTING_PATTERN = re.compile(
    rf"""(?:(--)|(<)|(?<![a-z0-9]))(?:
        (?:user(?:[_-]?(?:name|id))?|uid|login|account(?:[_-]?(?:name|s?id))?
            |(?:client|app|tenant|key)[_-]?id){_SETTING_SEPARATOR_PATTERN}(?P<identifier>[\w.@+-]{{2,}})
        |(?:pass(?:word|wd|phrase)?|pwd|(?:client)?secret|(?:access|auth)?token
            |(?:api|secret|access|account|private)[_-]?key)
            {_SETTING_SEPARATOR_PATTERN}(?P<secret>[^\s"';,<>\[\]{{}}]{{4,}})
        |(?:host(?:name)?|server|endpoint){_SETTING_SEPARATOR_PATTERN}(?P<endpoint>[\w.-]{{3,}}+(?::\d+)?)(?!://)
    )""",
    _IGNORE_CASE_FLAGS | re.VERBOSE,
)
_AUTH_HEADER_PATTERN = re.compile(
    rf"authorization{_ASSIGN_OPERATOR_PATTERN}(?:bearer|basic|token)\x20+(?P<secret>[\w.~+/-]{{4,}}=*)",
    _IGNORE_CASE_FLAGS,
)
_URL_PATTERN = re.compile(
    r"://(?:(?P<identifier>[^\s:/@]+)?(?::(?P<secret>[^\s/@]+))?@)?(?P<endpoint>[\w.-]*\w(?::\d+)?)"
)
_IP_HOST_PATTERN = re.compile(
    r"(?<![\w.])(?P<endpoint>\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?)(?!\.?\w)", re.ASCII
)
_TEMPORARY_ACCESS_KEY_PATTERN = re.compile(r"(?P<identifier>ASIA[A-Z0-9]{16,})")
_BARE_TOKEN_PATTERN = re.compile(r"(?<![\w+/.-])[\w+/-]{20,}={0,2}", re.ASCII)
_MIN_ENTROPY = 4.0

_SCOPE_BREAK_PATTERN = re.compile(
    r"\n[\x20\t\r]*(?=\n|\[[^\n\[\]]+\]\r?$|---\r?$)", re.MULTILINE
)

# Matches any text with an identifier, endpoint, key or strong candidate, but skips most prose.
_PREFILTER_PATTERN = r"[:=]|--[A-Za-z]|<[\w-]+>|A[KS]IA|[0-9a-f]{16}|\d(\.\d+){3}"


class Span(NamedTuple):
    """A candidate at zero-based code point offsets ``[start, end)``.

    For weak candidates, ``kind`` equals ``role``.
    """

    start: int
    end: int
    kind: str
    role: str | None


def find_spans(text: str, reach: int | None = None) -> list[Span]:
    """Return all strong candidates and linked weak candidates, sorted by start and then kind."""
    reach = len(text) if reach is None else reach
    scope_boundaries = [match.end() for match in _SCOPE_BREAK_PATTERN.finditer(text)]
    kind_order = (*STRONG_KINDS, PRIVATE_KEY_KIND, *WEAK_KINDS)
    candidates = sorted(
        {*_find_strong_spans(text), *_find_weak_spans(text)},
        key=lambda span: (span.start, kind_order.index(span.kind), span),
    )
    scopes = groupby(
        candidates, lambda span: bisect_right(scope_boundaries, span.start)
    )
    return [
        span
        for _, scope in scopes
        for span in _filter_linked_weak_spans(list(scope), reach)
    ]


def spans(text: Column, reach: int | None = None) -> Column:
    """Apply :func:`find_spans` to a text column, returning an array of structs per row."""
    return_type = "array<struct<start bigint, end bigint, kind string, role string>>"
    return map_texts(partial(_find_spans_batch, reach=reach), text, return_type)


def scan_secrets(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row. Null or empty text has no spans.

    Spans of different kinds may overlap. Null ids and duplicate rows are scanned normally, and
    other columns are ignored. Texts of any length are scanned in full. Empty input returns no rows.
    """
    return docs.select("doc_id", spans(sanitize_text(), reach).alias("spans"))


def redact_secrets(
    docs: DataFrame, reach: int | None = None, mask: str = MASK
) -> DataFrame:
    """Replace detected spans with ``mask``, merging any that overlap.

    Only the value of an assignment is masked, which preserves keys and quotes in code and JSON. All
    rows and columns are returned, with ``n_chars`` updated to match the text. Texts without spans,
    including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        pairs = zip(texts, _find_spans_batch(texts, reach))
        return [
            mask.join(_iter_text_outside_spans(text.as_py(), hits)) if hits else None
            for text, hits in pairs
        ]

    return update_text(docs, map_texts(redact_batch, sanitize_text(), "string"))


def _find_spans_batch(texts: pa.Array, reach: int | None) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_spans(text.as_py(), reach) if matched else []
        for text, matched in zip(texts, prefilter_mask)
    ]


def _find_strong_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Span(*match.span(), "assign", SECRET)
    for match in _ACCESS_KEY_PATTERN.finditer(text):
        yield Span(*match.span(), "access", IDENTIFIER)
    for match in _HEX_PATTERN.finditer(text):
        # Report all-digit matches without a role so they do not promote nearby weak candidates.
        yield Span(*match.span(), "hex", None if match[0].isdigit() else SECRET)
    for match in _PRIVATE_KEY_PATTERN.finditer(text):
        yield Span(*match.span(), PRIVATE_KEY_KIND, SECRET)


def _find_weak_spans(text: str) -> Iterator[Span]:
    for pattern in (
        _SETTING_PATTERN,
        _AUTH_HEADER_PATTERN,
        _URL_PATTERN,
        _IP_HOST_PATTERN,
        _TEMPORARY_ACCESS_KEY_PATTERN,
    ):
        for match in pattern.finditer(text):
            roles = (role for role, value in match.groupdict().items() if value)
            yield from (Span(*match.span(role), role, role) for role in roles)
    for match in _BARE_TOKEN_PATTERN.finditer(text):
        if _looks_random(match[0]):
            yield Span(*match.span(), SECRET, SECRET)


def _looks_random(value: str) -> bool:
    char_probs = [count / len(value) for count in Counter(value).values()]
    has_mixed_chars = all(
        any(map(check, value)) for check in (str.islower, str.isupper, str.isdigit)
    )
    return (
        has_mixed_chars and -sum(p * math.log2(p) for p in char_probs) >= _MIN_ENTROPY
    )


def _filter_linked_weak_spans(scope: Sequence[Span], reach: int) -> Iterator[Span]:
    """Yield a scope's strong spans, plus weak spans with a complementary span within ``reach``.

    Weak spans contained in a strong span are dropped.
    """
    max_strong_end = _build_max_end_lookup(
        [span for span in scope if span.kind not in WEAK_KINDS]
    )
    max_secret_end = _build_max_end_lookup(
        [span for span in scope if span.role == SECRET]
    )
    max_locator_end = _build_max_end_lookup(
        [span for span in scope if span.role in (IDENTIFIER, ENDPOINT)]
    )
    for span in scope:
        max_complement_end = max_locator_end if span.role == SECRET else max_secret_end
        is_linked = max_complement_end(span.end + reach) >= span.start - reach
        if span.kind not in WEAK_KINDS or (
            is_linked and max_strong_end(span.start) < span.end
        ):
            yield span


def _build_max_end_lookup(sorted_spans: Sequence[Span]) -> Callable[[int], float]:
    """Build a lookup for the maximum end offset of the spans starting at or before a position."""
    starts = [span.start for span in sorted_spans]
    max_ends = list(
        accumulate((span.end for span in sorted_spans), max, initial=-math.inf)
    )
    return lambda position: max_ends[bisect_right(starts, position)]


def _iter_text_outside_spans(
    text: str, detected_spans: Sequence[Span]
) -> Iterator[str]:
    def get_redaction_range(span: Span) -> tuple[int, int]:
        return (
            _ASSIGNMENT_PATTERN.match(text, span.start).span(2)
            if span.kind == "assign"
            else span[:2]
        )

    position = 0
    for start, end in sorted(map(get_redaction_range, detected_spans)):
        if start >= position:
            yield text[position:start]
        position = max(position, end)
    yield text[position:]
