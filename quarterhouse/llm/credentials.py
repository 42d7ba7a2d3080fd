"""Detect passwords, keys and tokens, including those inside nested encodings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from quarterhouse.llm.decoding import decode_layers
from quarterhouse.llm.frames import map_texts, text, with_fields
from quarterhouse.llm.redaction import MASK, redact

# A value assigned to a credential-like name, a cloud access key, and a long hexadecimal token.
_RULES = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f][0-9a-f]{23,}"),
}
_MIN_ASSIGNED_LENGTH = 6

# Content that exceeds the decoding budget is reported, so a secret inside it cannot evade the scan.
OPAQUE = "opaque"
KINDS = (*_RULES, OPAQUE)

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, encodings: array<string>>>"


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secrets(
    docs: DataFrame, max_expansion: int = 64, spare: int = 1 << 22
) -> DataFrame:
    """Add a `secrets` array column, sorted by start offset and then by kind in `KINDS` order.

    Each secret has a `kind`, `start` and exclusive `end` offsets in code points, and its
    `encodings`, outermost first (empty for plaintext). Null or empty text has no secrets.

    The decoding budget per text is `max_expansion` times its length plus `spare` characters. An
    encoded span that exceeds it is scanned as far as it was decoded, and the whole span is also
    reported as `opaque`. Runs in a single letter case are treated as words or identifiers and are
    not decoded as base64.

    Rows are scanned in full and independently, with no shuffle, so duplicate rows get the same
    result and empty input gives empty output. Other columns pass through, but an existing
    `secrets` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> tuple[list]:
        return (
            [
                scan(source, max_expansion * len(source) + spare)
                for source in texts.to_pylist()
            ],
        )

    return with_fields(docs, map_texts(scan_batch, _SECRETS_SCHEMA, text()))


def mask_secrets(
    docs: DataFrame, mask: str = MASK, length_column: str | None = None
) -> DataFrame:
    """Replace each secret in `text` with `mask`. Rows without secrets pass through unchanged.

    If `length_column` exists in `docs`, it is updated to the new length of each masked text.
    """
    scanned_df = find_secrets(docs.select(struct("*").alias("row"), "text"))
    masked_text = when(size("secrets") > 0, redact(text(), col("secrets"), mask))
    updates = {"text": col("masked"), length_column: length("masked")}
    row = col("row")
    return scanned_df.withColumn("masked", masked_text).select(
        *(
            (
                coalesce(updates[name], row[name]) if name in updates else row[name]
            ).alias(name)
            for name in docs.columns
        )
    )


def scan(source: str, budget: int) -> list[Secret]:
    """Return the secrets in one text, deduplicated across layers by keeping the outermost match."""
    secrets: dict[tuple[int, int, int], Secret] = {}
    for layer, within_budget in decode_layers(source, budget):
        opaque_matches = [] if within_budget else [(OPAQUE, (0, len(layer.text)))]
        for kind, span in chain(_find_rule_matches(layer.text), opaque_matches):
            start, end = layer.in_source(*span)
            secret = Secret(kind, start, end, layer.encodings)
            secrets.setdefault((start, KINDS.index(kind), end), secret)
    return [secrets[key] for key in sorted(secrets)]


def _find_rule_matches(content: str) -> Iterator[tuple[str, tuple[int, int]]]:
    for kind, pattern in _RULES.items():
        if kind != "assign":
            yield from ((kind, match.span()) for match in pattern.finditer(content))
        elif "=" in content or ":" in content:
            assignments = (
                match
                for match in pattern.finditer(content)
                if len(match[1]) >= _MIN_ASSIGNED_LENGTH
            )
            yield from ((kind, match.span()) for match in assignments)
