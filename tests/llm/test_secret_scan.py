"""Test the keyword prefilter against plain regex searches. All credentials here are fake test data."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

from newsloom.llm import checksums, queries
from newsloom.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.rows import awkward_documents, documents, prose
from tests.support import assert_rows, collect_by_key, read_rows, collect_rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def searched(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts):
    spans = collect_by_key(
        scan_secrets(documents(spark, dict(enumerate(texts)))), "doc_id", "spans"
    )
    return [
        [tuple(span.values()) for span in spans[doc_id]] for doc_id in range(len(texts))
    ]


def encode_in_alphabet(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def test_prefilter_has_no_false_negatives(spark):
    fragments = [
        *" \n=:\"'_.é\U0001f600",
        "secret",
        "secre",
        "token",
        "ToKen",
        "to\u212aen",
        "passwd",
        "PASSWORD",
        "api",
    ]
    fragments += [
        "key",
        "AKIA",
        "akia",
        "Z9Z9Z9Z9",
        "0123456789ab",
        "ABCDEF012345",
        "xyz",
        " = ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(8000)]
    texts += [
        "f" * 300_000,
        f"{prose(0, 50_000)} token=abcdefgh",
        "token=token =abcdefgh",
    ]
    expected = list(map(searched, texts))
    assert min(Counter(kind for spans in expected for kind, *_ in spans).values()) > 20
    assert scan_texts(spark, texts) == expected


def test_reports_only_credentials_with_valid_checksum(spark):
    body = "MadeUpForThisTest" + "x" * 13
    with_crc = body + encode_in_alphabet(zlib.crc32(body.encode()), checksums.BASE62, 6)
    key = bytes.fromhex("0488ade4") + bytes(74)
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    # 21CF02 is the published CRC-24 check value for "123456789".
    armor = f"Comment: made-up\n\n{base64.b64encode(b'123456789').decode()}\n=Ic8C\n"
    valid = {
        "github": f"ghp_{with_crc}",
        "npm": f"npm_{with_crc}",
        "card": "4111 1111 1111 1111",
        "wallet": encode_in_alphabet(int.from_bytes(key), checksums.BASE58, 111),
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
        "pgp": "-----BEGIN {0}-----\n{1}-----END {0}-----".format(
            "PGP PRIVATE KEY BLOCK", armor
        ),
    }
    corrupted = [
        text[: len(text) // 2 + 1] + "9" + text[len(text) // 2 + 2 :]
        for text in valid.values()
    ]
    expected = [[(kind, 2, 2 + len(text))] for kind, text in valid.items()] + [
        []
    ] * len(corrupted)
    assert (
        scan_texts(
            spark, [f"\U0001f600 {text}." for text in [*valid.values(), *corrupted]]
        )
        == expected
    )


def test_scan_handles_edge_cases_and_empty_input(awkward, no_documents):
    rows = collect_rows(scan_secrets(awkward))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, *_ in awkward_documents()
    )
    assert all(row["spans"] == [] for row in rows)
    assert scan_secrets(no_documents).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = {
        1: f"\U0001f600 token={'ab' * 15}.x, then AKIA{'Z' * 16}{'0' * 24}ff!",
        2: f"{'f' * 24}AKIA{'Z' * 16}",
        3: f"{prose(0, 30_000)} password: 'made-up-value' token=short",
    }
    expected = {
        1: "\U0001f600 token=[assign], then [access]!",
        2: "[hex][access]",
        3: f"{prose(0, 30_000)} password: '[assign]' token=short",
    }
    redacted_df = redact_secrets(documents(spark, texts))
    assert collect_by_key(redacted_df, "doc_id", "text") == expected
    assert collect_by_key(redacted_df, "doc_id", "n_chars") == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    assert (
        collect_by_key(
            redact_secrets(documents(spark, texts), placeholder=""), "doc_id", "text"
        )[2]
        == ""
    )


def test_redaction_preserves_edge_case_rows(awkward, no_documents):
    assert collect_rows(redact_secrets(awkward).drop("n_chars")) == collect_rows(
        awkward.drop("n_chars")
    )
    assert redact_secrets(no_documents).isEmpty()


def test_redacted_corpus_contains_no_secrets(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    redacted_df = queries.without_secrets(spark, sample_dir)
    changed = {
        doc_id: text != texts[doc_id]
        for doc_id, text in collect_by_key(redacted_df, "doc_id", "text").items()
    }
    spans = collect_by_key(queries.secret_spans(spark, sample_dir), "doc_id", "spans")
    assert changed == {doc_id: bool(doc_spans) for doc_id, doc_spans in spans.items()}
    assert scan_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


def test_secret_spans_query_matches_reference(spark, sample_dir):
    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda span: span[1])
        )

    def is_luhn_valid(number):
        return (
            sum(
                int("0246813579"[int(a)]) + int(b)
                for a, b in zip(number[::2], number[1::2])
            )
            % 10
            == 0
        )

    def build_expected_row(doc_id, text):
        spans = searched(text, whole_matches=True)
        cards = [
            ("card", *match.span())
            for match in re.finditer(r"\b[2-6]\d{15}\b", text)
            if is_luhn_valid(match[0])
        ]
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind, *_ in SECRET_PATTERNS
        }
        base_digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        return {
            "doc_id": doc_id,
            **counts,
            "base_sha256": base_digest,
            "spans": format_spans(spans + cards),
        }

    expected = [
        build_expected_row(row["doc_id"], row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert any(row["spans"] for row in expected)
    assert_rows(queries.secret_spans(spark, sample_dir), expected, ["doc_id"])


def test_secret_spans_query_starts_assignment_span_at_keyword(spark, tmp_path):
    texts = {
        1: f"\U0001f600 Token = '{'ab' * 12}'",
        2: "password: short",
        3: f"{'0' * 23}api_key=AKIA{'Z' * 16}",
    }
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {
        1: "assign:2:35,hex:11:35",
        2: "",
        3: "hex:0:24,assign:23:51,access:31:51",
    }
    spans_df = queries.secret_spans(spark, str(tmp_path))
    assert collect_by_key(spans_df, "doc_id", "spans") == expected
    digests = {
        doc_id: hashlib.sha256(spans.encode()).hexdigest()
        for doc_id, spans in expected.items()
    }
    assert collect_by_key(spans_df, "doc_id", "base_sha256") == digests
