"""Scan documents for licenses in a single pass, without a shuffle."""

import bisect
import functools
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.llm.licenses.rules import RULES, Rule
from flagfall.llm.support.text import PUNCTUATION_SPLIT_TABLE, SPACE, to_code_points
from flagfall.llm.support.workers import apply_text_udf

# Literal phrases that are always reported, regardless of rule matches or exclusions around them.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_FINDINGS_SQL_TYPE = (
    "array<struct<label: string, start: bigint, end: bigint, confidence: double>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
    }
)
_SCAN_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(_FINDING_ARROW_TYPE),
        "detections": pa.list_(_FINDING_ARROW_TYPE),
    }
)


class Finding(NamedTuple):
    label: str | None
    start: int
    end: int
    confidence: float


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``phrases`` (``PHRASES`` matches) and ``detections`` (rule matches) per row.

    Both arrays are sorted by position. Each element has a label, zero-based start and end word offsets (end
    exclusive), and a confidence. Words are runs of digits, letters and non-ASCII characters. Null and empty texts
    produce zero words and empty arrays. Texts are never truncated, and duplicate input rows produce duplicate
    output rows.
    """
    return_type = f"struct<n_words: bigint, phrases: {_FINDINGS_SQL_TYPE}, detections: {_FINDINGS_SQL_TYPE}>"
    scan_col = apply_text_udf(
        functools.partial(_scan_texts, tuple(rules)), return_type, "text"
    )
    return docs.select("doc_id", scan_col.alias("scan")).select("doc_id", "scan.*")


class LicenseScanner:
    """Scanner that prefilters compiled rules with a keyword index, so most texts skip regex matching."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = [
            (rule, _compile_whole_word_pattern(rule.expression)) for rule in rules
        ]
        self._phrases = _compile_whole_word_pattern("|".join(PHRASES))
        self._rules_by_keyword = defaultdict(
            list, {phrase.split()[-1].encode(): [] for phrase in PHRASES}
        )
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._rules_by_keyword[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._rules_by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[Finding], list[Finding]]:
        words = text.translate(PUNCTUATION_SPLIT_TABLE).split()
        keywords = self._keywords.intersection(words)
        if not keywords:
            return len(words), [], []
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        phrases = [
            Finding(PHRASES[match[0][1:]], *match.span(), 1.0)
            for match in self._phrases.finditer(normalized)
        ]
        matches = []
        for rule_id in sorted(
            {
                rule_id
                for keyword in keywords
                for rule_id in self._rules_by_keyword[keyword]
            }
        ):
            rule, pattern = self._rules[rule_id]
            for match in pattern.finditer(normalized):
                start = (
                    match.end("lead") if "lead" in pattern.groupindex else match.start()
                )
                matches.append(Finding(rule.label, start, match.end(), rule.confidence))
        return (
            len(words),
            _to_word_offsets(phrases, normalized),
            _to_word_offsets(resolve_overlaps(matches), normalized),
        )


def resolve_overlaps(matches: list[Finding]) -> list[Finding]:
    """Drop matches that overlap a higher-confidence or same-label match, or are nested in one of equal confidence.

    Confidence ties are broken by length (longest first), then by input order.
    """
    accepted: list[Finding] = []
    for match in sorted(
        matches, key=lambda match: (-match.confidence, match.start - match.end)
    ):
        # No accepted match contains another, so the list is sorted by both start and end offset.
        first_overlap = bisect.bisect_right(
            accepted, match.start, key=lambda other: other.end
        )
        overlapping = accepted[
            first_overlap : bisect.bisect_left(
                accepted, match.end, key=lambda other: other.start
            )
        ]
        if not any(
            other.confidence > match.confidence
            or other.label == match.label
            or (other.start <= match.start and match.end <= other.end)
            for other in overlapping
        ):
            bisect.insort(accepted, match, key=lambda other: other.start)
    return [match for match in accepted if match.label]


def _compile_whole_word_pattern(expression: str) -> re.Pattern:
    """Compile a whole-word pattern whose matches include the leading space but not the trailing one."""
    return re.compile(f" (?:{expression})(?= )")


def _to_word_offsets(findings: list[Finding], normalized: str) -> list[Finding]:
    if not findings:
        return []
    to_word_index = np.flatnonzero(to_code_points(normalized) == SPACE).searchsorted
    return [
        finding._replace(
            start=int(to_word_index(finding.start)), end=int(to_word_index(finding.end))
        )
        for finding in findings
    ]


_get_scanner = functools.lru_cache(4)(LicenseScanner)


def _scan_texts(rules: tuple[Rule, ...], texts: list[bytes]) -> pa.Array:
    return pa.array(map(_get_scanner(rules).scan, texts), _SCAN_ARROW_TYPE)
