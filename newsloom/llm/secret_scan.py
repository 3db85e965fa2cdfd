"""Detect credentials using an Aho-Corasick keyword prefilter, regex matching at each hit, and checksum validation."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length
from pyspark.sql.pandas.types import from_arrow_type

from newsloom.llm import checksums
from newsloom.llm.documents import select_id_and_text, text_or_empty
from newsloom.session import ship_package


class Rule(NamedTuple):
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords``, ignoring case. A hexadecimal digit in a
    keyword matches any hexadecimal digit. The secret is the pattern's last capture group, or the whole match if
    there are no groups. It is reported if it has at least ``min_length`` characters and passes ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    is_valid: Callable[[str], bool] | None = None


# Secrets detected by pattern alone, with no checksum to validate.
SHAPE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

# Published credential formats that embed a checksum.
CHECKSUM_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        is_valid=checksums.has_crc32_suffix,
    ),
    Rule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", is_valid=checksums.has_crc32_suffix),
    Rule(
        "card",
        ("0" * 14, "0000 0000 0000", "0000-0000-0000"),
        r"(?<!\d\.)\b[2-6]\d{3}(?:\d{10,15}|(?:[ -]\d{4}){3})\b",
        is_valid=checksums.passes_luhn,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{checksums.BASE58}]{{107}}",
        is_valid=checksums.is_base58check,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        is_valid=checksums.is_bech32,
    ),
    Rule(
        "pgp",
        ("-----BEGIN PGP PRIVATE",),
        r"-----BEGIN PGP PRIVATE KEY BLOCK-----(?:[^-]|-(?!--))*+-----END PGP PRIVATE KEY BLOCK-----",
        is_valid=checksums.has_armor_crc24,
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES
PLACEHOLDER = "[{kind}]"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_KEYWORD_FOLD_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


def _fold(text: str) -> str:
    """Normalize text for keyword matching: one lowercase ASCII character per code point, hex digits mapped to 0."""
    return text.encode("ascii", "replace").translate(_KEYWORD_FOLD_TABLE).decode()


class _Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.automaton = ahocorasick.Automaton()
        entries_by_keyword = defaultdict(set)
        for rule_idx, rule in enumerate(rules):
            # Hits are ordered by end offset. Truncating a rule's keywords to equal length also orders them by start.
            prefix_length = min(map(len, rule.keywords))
            for keyword in rule.keywords:
                entries_by_keyword[_fold(keyword[:prefix_length])].add(
                    (prefix_length - 1, rule_idx)
                )
        for keyword, entries in entries_by_keyword.items():
            self.automaton.add_word(keyword, entries)
        self.automaton.make_automaton()

    def spans(
        self, text: str, whole_matches: bool = False
    ) -> list[tuple[str, int, int]]:
        hits = (
            (end_idx - offset, rule_idx)
            for end_idx, entries in self.automaton.iter(_fold(text))
            for offset, rule_idx in entries
        )
        findings, resume_at = [], [0] * len(self.rules)
        for start, rule_idx in hits:
            if start >= resume_at[rule_idx] and (
                match := self.patterns[rule_idx].match(text, start)
            ):
                rule = self.rules[rule_idx]
                group = match.re.groups
                resume_at[rule_idx] = match.end()
                if len(match[group]) >= rule.min_length and (
                    rule.is_valid is None or rule.is_valid(match[group])
                ):
                    span_start, span_end = match.span(0 if whole_matches else group)
                    findings.append((span_start, rule_idx, span_end))
        return [
            (self.rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(findings)
        ]


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], placeholder.replace("{kind}", kind)
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, whole_matches: bool = False
) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and the ``spans`` (kind, start, end) of detected secrets.

    Spans are end-exclusive code point offsets, sorted by start and then by rule order. Secret values are not
    returned. Each rule's matches are leftmost and non-overlapping, and those that fail the length or checksum check
    are dropped; spans from different rules may overlap. With ``whole_matches``, a span covers the rule's entire
    match (such as the variable name in an assignment) rather than just the secret.

    Rows are scanned independently, so null and duplicate ids pass through. Null and empty texts have no spans, and
    empty input returns no rows. Other columns are ignored, regardless of name.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for batch in texts:
            yield pa.array(
                [scanner.spans(text.as_py(), whole_matches) for text in batch],
                _SPANS_TYPE,
            )

    ship_package(docs.sparkSession)
    return select_id_and_text(docs).select("doc_id", scan("text").alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each span found by :func:`scan_secrets` with ``placeholder``, substituting ``{kind}`` in it.

    Overlapping spans are merged and take the kind of the first. ``n_chars`` is recomputed if present. Texts without
    secrets, including nulls, are unchanged, as are all other columns, regardless of name. Rows are processed
    independently and texts are never truncated. Empty input returns no rows.
    """

    @arrow_udf("string")
    def redact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for batch in texts:
            scanned = (
                (text, scanner.spans(text))
                for text in map(pa.StringScalar.as_py, batch)
            )
            yield pa.array(
                [
                    _redact_spans(text, spans, placeholder) if spans else None
                    for text, spans in scanned
                ],
                pa.string(),
            )

    ship_package(docs.sparkSession)
    redacted = docs.withColumn("text", coalesce(redact(text_or_empty()), "text"))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )
