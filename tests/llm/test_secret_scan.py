"""Tests for secret scanning. All keys, tokens and passwords are fake, built from random bytes."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, table
from vecferry.llm import queries
from vecferry.llm.key_formats import detect_private_key
from vecferry.llm.secret_scan import PATTERNS, scan_secrets
from vecferry.llm.spans import summarize_spans

random_bytes = random.Random(0).randbytes

BASELINE_PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}


def encode_der(tag, *parts):
    body = b"".join(parts)
    length_bytes = len(body).to_bytes(1 + (len(body) > 255), "big")
    return (
        bytes([tag])
        + (bytes([0x80 + len(length_bytes)]) if len(body) > 127 else b"")
        + length_bytes
        + body
    )


def integers(*sizes):
    return [encode_der(0x02, random_bytes(size)) for size in sizes]


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def encode_base64(data):
    return base64.b64encode(data).decode()


def token(algorithm, signature_bytes):
    parts = (
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"x"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


DER_OID = encode_der(0x06, random_bytes(9))
RSA_KEY = encode_der(0x30, *integers(1, 257, 3, 256, 129, 129, 128, 128, 128))
PRIVATE_KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(0x30, *integers(1, 129, 21, 128, 128, 20)),
    "ec_key": encode_der(
        0x30,
        *integers(1),
        encode_der(0x04, random_bytes(32)),
        encode_der(0xA0, DER_OID),
    ),
    "pkcs8_key": encode_der(
        0x30,
        *integers(1),
        encode_der(0x30, DER_OID, encode_der(0x05)),
        encode_der(0x04, RSA_KEY),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, DER_OID, encode_der(0x30, DER_OID)),
        encode_der(0x04, random_bytes(200)),
    ),
    "openssh_key": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_ssh_strings(b"none", b"none", b""),
        encode_ssh_strings(random_bytes(51), random_bytes(144)),
    ),
}


def find_baseline_spans(text):
    matches = (
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(BASELINE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= (8, 16, 32)[rank]
    )
    return [span for *_, span in sorted(matches)]


def assert_reports_baseline_spans(row, text):
    spans = find_baseline_spans(text)
    assert list(row[1:4]) == [
        sum(span.startswith(kind) for span in spans) for kind in BASELINE_PATTERNS
    ]
    assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert [
        span for span in row.spans.split(",") if span.split(":")[0] in BASELINE_PATTERNS
    ] == spans


def collect_validated_secrets(spark, texts):
    rows = collect_by_id(scan_secrets(make_documents_df(spark, texts)))
    return [
        [(s.kind, text[s.start : s.end]) for s in rows[i].spans if not s.by_pattern]
        for i, text in enumerate(texts)
    ]


def test_detects_keys_in_every_encoding(spark):
    def wrap_base64(key, line_break):
        return line_break.join(textwrap.wrap(encode_base64(key), 64))

    cases = [
        ("signed_token", token(*jwt_args))
        for jwt_args in (("HS256", 32), ("RS256", 256))
    ]
    for kind, key in PRIVATE_KEYS.items():
        pem = f"-----BEGIN KEY-----\n{wrap_base64(key, chr(10))}\n-----END KEY-----"
        encodings = [
            encode_base64(key),
            key.hex(),
            key.hex(":").upper(),
            encode_base64(pem.encode()),
        ]
        encodings += [
            wrap_base64(key, line_break) for line_break in ("\n", "\r\n  ", "\\n")
        ]
        cases += [(kind, encoded) for encoded in encodings]
    for prefix, suffix in (
        ("é🧭 -----\n", "\nand so\non"),
        ('{"key": "-----\\n', '\\n-----END"}'),
    ):
        texts = [prefix + encoded + suffix for _, encoded in cases]
        assert collect_validated_secrets(spark, texts) == [[case] for case in cases]


def test_validation_rejects_false_positives(spark):
    public_key = encode_der(
        0x30,
        encode_der(0x30, DER_OID, encode_der(0x05)),
        encode_der(0x03, random_bytes(270)),
    )
    signature = encode_der(0x30, *integers(32, 32))
    wrong_inner_length = RSA_KEY[:5] + b"\2" + RSA_KEY[6:]
    non_secrets = [
        public_key,
        signature,
        RSA_KEY[:-1],
        wrong_inner_length,
        PRIVATE_KEYS["openssh_key"][:-1],
    ]
    texts = [
        encode_base64(data)
        for data in (*non_secrets, *(b"\x30" + random_bytes(90) for _ in range(200)))
    ]
    texts += [token("HS256", 48), token("none", 32), token(["HS256"], 32)]
    texts.append("ey" + token("HS256", 32))
    assert not any(collect_validated_secrets(spark, texts))


@given(st.binary(max_size=60))
def test_key_parsers_handle_arbitrary_bytes(data):
    for prefix in (b"", b"\x30", b"\x30\x02" * 3, b"openssh-key-v1\0"):
        key = detect_private_key(prefix + data)
        assert key is None or key[1] <= len(prefix + data)


def test_pattern_matches_are_reported_and_redacted(spark):
    hex_token = random_bytes(20).hex()
    texts = [
        f'🧭 TOKEN" = \'{hex_token}\' AKIA{"Q" * 12}',
        "password=short secret:token=123 paſſword=12345678 AKIA12345678901 " + "a" * 31,
        f"api_key: {token('HS256', 32)}",
        *EDGE_CASE_TEXTS,
        "ey" * 50_000,
    ]
    scanned_df = scan_secrets(make_documents_df(spark, texts))
    reports = collect_by_id(
        summarize_spans(scanned_df, list(PATTERNS), ["start", "rank"])
    )
    rows = collect_by_id(scanned_df)
    for i, text in enumerate(texts):
        assert_reports_baseline_spans(reports[i], text)
    assert (
        rows[0].redacted == "🧭 [ASSIGN]' [ACCESS]"
        and "signed_token:9:" in reports[2].spans
    )
    assert [rows[i].redacted for i in range(3, len(texts))] == texts[3:]


@pytest.mark.parametrize("rows", [[], [(None, "token=12345678"), (1, "a"), (1, "a")]])
def test_scan_preserves_row_count(spark, rows):
    assert scan_secrets(table(spark, rows)).where(
        "redacted IS NOT NULL"
    ).count() == len(rows)


def test_secret_spans_query_end_to_end(spark, data_dir):
    reports = collect_by_id(queries.secret_spans(spark, data_dir))
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        assert_reports_baseline_spans(reports[doc.doc_id], doc.text)
