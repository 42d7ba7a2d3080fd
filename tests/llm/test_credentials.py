"""Tests for secret scanning. All passwords, keys and tokens here are fake."""

import base64
import bz2
import gzip
import lzma
import random
import zlib
from urllib.parse import quote

import pytest
import zstandard

from quarterhouse.llm import decoding
from quarterhouse.llm.credentials import OPAQUE, mask_secrets, scan
from quarterhouse.sources.local import create_local_df
from tests.llm import plain
from tests.llm.made_up import prose

SECRET = "password=made-up-42"
BUDGET = 1 << 20


def b64(content: str | bytes) -> str:
    return base64.b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()


def percent_encode(text: str) -> str:
    return "".join(f"%{byte:02x}" for byte in text.encode())


def test_plaintext_secrets_match_regex_reference():
    rng = random.Random(0)
    parts = [
        *" :=\"'x😀\n",
        "Token",
        "API_KEY",
        "apiKey",
        "paſſwd",
        "AKIA",
        "Z9" * 8,
        "0f" * 6,
    ]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        findings = [secret[:3] for secret in scan(text, BUDGET) if not secret.encodings]
        assert findings == plain.secrets(text)


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (quote(SECRET), ["url"]),
        (quote(quote(quote(SECRET))), ["url"] * 3),
        ("".join(f"\\u{ord(char):04x}" for char in SECRET), ["unicode"]),
        ("pass\u200bword&#61;ｍade-up-42", ["unicode"]),
        (b64(SECRET), ["base64"]),
        (b64(b64(b64(SECRET))), ["base64"] * 3),
        (
            percent_encode(b64(gzip.compress(quote(SECRET).encode(), mtime=0))),
            ["url", "base64", "compressed", "url"],
        ),
        *(
            (b64(codec.compress(SECRET.encode())), ["base64", "compressed"])
            for codec in (zlib, bz2)
        ),
    ],
)
def test_maps_encoded_secret_to_source_offsets(hidden, encodings):
    text = f"😀 é before {hidden} after"
    [secret] = scan(text, BUDGET)
    assert (secret.kind, secret.encodings) == ("assign", encodings)
    assert text[secret.start : secret.end] == hidden


@pytest.mark.parametrize("codec", [gzip, lzma, zstandard])
def test_finds_secret_in_line_wrapped_base64_archive(codec):
    archive = codec.compress(f"{prose(1, 300)} {SECRET} {prose(2, 300)}".encode())
    [secret] = scan(base64.encodebytes(archive).decode(), BUDGET)
    assert secret.encodings == ["folded", "base64", "compressed"]


@pytest.mark.parametrize("codec", [gzip, zlib, bz2, lzma, zstandard])
@pytest.mark.parametrize(
    "before", ["https://example.com/d/", "backup_", "w6nDqcOp-", "old-copy"]
)
def test_finds_archive_after_path_or_name_prefix(codec, before):
    encoded = b64(codec.compress(f"{'password ' * 20}{SECRET}{' y' * 50}".encode()))
    text = f"é {before}{encoded} after"
    [secret] = [
        finding for finding in scan(text, BUDGET) if "compressed" in finding.encodings
    ]
    assert (secret.kind, text[secret.start : secret.end]) == ("assign", encoded)


def test_decompresses_every_archive_in_layer():
    multi_member_gzip = gzip.compress(SECRET[:6].encode()) + gzip.compress(
        SECRET[6:].encode()
    )
    parts = [
        "é".encode() * 9,
        b"\x1f\x8b",
        multi_member_gzip,
        b"between",
        zlib.compress(SECRET.encode()),
    ]
    escaped = ["".join(f"\\x{byte:02x}" for byte in part) for part in parts]
    text = "".join(escaped)
    assert [
        text[finding.start : finding.end] for finding in scan(text, BUDGET)
    ] == escaped[2::2]


def test_ignores_archive_magic_bytes_in_plain_text():
    formulas = (f"x^{word} + BZh" for word in prose(1, 2_000).split())
    assert all(
        len(list(decoding.decode_layers(text, BUDGET))) == 1 for text in formulas
    )


def test_reports_many_unterminated_archives_as_opaque():
    assert OPAQUE in {
        finding.kind for finding in scan(b64(b"\x1f\x8b\x08\x08" * 20_000), BUDGET)
    }


def test_reports_only_encoded_span_containing_secret():
    text = b64(f"{'x ' * 150}{SECRET}{' y' * 150}")
    [secret] = scan(text, BUDGET)
    assert base64.b64decode(text[secret.start : secret.end]) == f"{SECRET} y".encode()


def test_benign_and_malformed_encodings_have_no_findings():
    malformed = [
        "%zz %e2%28 \\u12 \\ud800 &#9999999; &nope;",
        b64(b"\x1f\x8b" + bytes(range(60))),
    ]
    assert (
        scan(" ".join([prose(1), b64(prose(2)), quote(prose(3)), *malformed]), BUDGET)
        == []
    )


def test_reports_decompression_bomb_as_opaque():
    text = f"{b64(gzip.compress(b'-' * 50 * BUDGET))} {b64(b64(b64(SECRET)))}"
    assert [secret.kind for secret in scan(text, BUDGET)] == [OPAQUE, "assign"]


def test_scans_partial_output_of_decompression_bomb():
    text = b64(gzip.compress(f"{SECRET}{' log' * BUDGET}".encode()))
    assert [secret.kind for secret in scan(text, BUDGET)] == ["assign", OPAQUE]


def test_computes_offsets_once_per_layer(monkeypatch):
    input_lengths, encode = [], decoding._bytes
    monkeypatch.setattr(
        decoding, "_bytes", lambda text: input_lengths.append(len(text)) or encode(text)
    )
    text = b64(f"é {SECRET} " * 1_000)
    assert len(scan(text, BUDGET)) == 1_000
    assert sum(input_lengths) < 20 * len(text)


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse(text: str, _budget: int) -> list[decoding.DecodedLayer]:
        return [
            decoding.DecodedLayer(
                text[::-1], "mirror", (0, len(text)), lambda *_: (0, len(text))
            )
        ]

    monkeypatch.setattr(decoding, "_decodings", reverse)
    assert {layer.text for layer, _ in decoding.decode_layers("abc", 10**18)} == {
        "abc",
        "cba",
    }


def test_masking_changes_only_texts_with_secrets(spark):
    texts = [f"é {SECRET} and {b64(SECRET)} end", "clean", None]
    docs_df = create_local_df(
        spark, [(text, -1) for text in texts], "text string, n_chars long"
    )
    masked_rows = mask_secrets(docs_df, "#", length_column="n_chars").collect()
    assert list(map(tuple, masked_rows)) == [
        ("é # and # end", 13),
        ("clean", -1),
        (None, -1),
    ]
