"""Naive reference implementations used to verify the operators' results."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations, pairwise

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_ASCII_LOWER = {code: code + 32 for code in range(65, 91)}


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def measures(text: str | None) -> tuple:
    """Return the quality metrics for `text` and whether it fails the base quality filter.

    The metrics are counts of words, word characters, symbols, duplicate lines and repeated words.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 8))
    starts = [
        i
        for i, ngram in enumerate(sliding_windows(tokens, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def without_repeats(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Deduplicate substrings in input order; return removed spans and remaining bytes per text."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if content[i : i + length] in seen:
                mask[i : i + length] = b"\1" * length
            seen.add(content[i : i + length])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(content, mask) if not removed))
        )
    return results


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = words(text, lower=True)
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def connected_components(
    texts: dict[int, str | None], width: int, threshold: float
) -> dict[int, int]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    labels, min_jaccard = {doc_id: doc_id for doc_id in texts}, Fraction(str(threshold))
    for id_a, id_b in combinations(texts, 2):
        if labels[id_a] != labels[id_b] and (
            overlap := len(shingles[id_a] & shingles[id_b])
        ):
            if overlap >= min_jaccard * len(shingles[id_a] | shingles[id_b]):
                low, high = sorted((labels[id_a], labels[id_b]))
                labels = {
                    key: low if label == high else label
                    for key, label in labels.items()
                }
    return labels


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_card(value: str) -> bool:
        digits = extract_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    def is_ip(value: str) -> bool:
        return all(int(octet) <= 255 for octet in value.split("."))

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    name_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary token count and log10 probability."""
    counts = Counter(
        token for text in train_texts for token in [*words(text, lower=True), None]
    )
    denominator = counts.total() + len(counts) + 1
    freqs_by_text = [
        [counts[token] for token in [*words(text, lower=True), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / denominator) for count in freqs),
        )
        for freqs in freqs_by_text
    ]


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def normalized_shingles(text: str | None, width: int) -> set[tuple]:
    return set(sliding_windows(normalized_words(text), width))


def containment_scores(
    text: str | None, items: dict[int, str | None], width: int
) -> dict[int, float]:
    widths = {
        item_id: min(width, len(normalized_words(item)))
        for item_id, item in items.items()
    }
    doc_shingles = {
        size: normalized_shingles(text, size) for size in set(widths.values())
    }
    item_shingles = {
        key: normalized_shingles(items[key], size)
        for key, size in widths.items()
        if size
    }
    return {
        item_id: len(shingles & doc_shingles[widths[item_id]]) / len(shingles)
        for item_id, shingles in item_shingles.items()
    }


@cache
def _load_tokenizers(
    byte_level_path: str, piece_model_path: str
) -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(byte_level_path)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=piece_model_path)


def token_spans(
    text: str | None, byte_level_path: str, piece_model_path: str
) -> list[list[tuple]]:
    """Return each tokenizer's (id, start, end) byte spans, using cumulative token lengths."""
    byte_tokenizer, piece_tokenizer = _load_tokenizers(
        byte_level_path, piece_model_path
    )
    nonprintable = [
        byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
    ]

    def decode_byte_level(token_id: int) -> bytes:
        return bytes(
            c if c < 256 else nonprintable[c - 256]
            for c in map(ord, byte_tokenizer.id_to_token(token_id))
        )

    def decode_piece(token_id: int) -> bytes:
        if byte_match := re.fullmatch(
            "<0x(..)>", piece_tokenizer.id_to_piece(token_id)
        ):
            return bytes.fromhex(byte_match[1])
        return piece_tokenizer.id_to_piece(token_id).replace("\u2581", " ").encode()

    prefixed_text, spans = f" {text or ''}", []
    encodings = byte_tokenizer.encode(
        prefixed_text, add_special_tokens=False
    ).ids, piece_tokenizer.encode(text or "")
    for token_ids, decode in zip(encodings, (decode_byte_level, decode_piece)):
        token_bytes = list(map(decode, token_ids))
        if not text or b"".join(token_bytes) != prefixed_text.encode():
            return [[], []]
        offsets = pairwise(accumulate(map(len, token_bytes), initial=0))
        spans.append([(token_id, *span) for token_id, span in zip(token_ids, offsets)])
    return spans


def token_groups(spans_a: list[tuple], spans_b: list[tuple]) -> list[str]:
    shared_ends = {end for _, _, end in spans_a} & {end for _, _, end in spans_b}
    groups_by_tokenizer = [
        "".join(
            f"{token_id}{';' if end in shared_ends else ','}"
            for token_id, _, end in spans
        ).split(";")[:-1]
        for spans in (spans_a, spans_b)
    ]
    return list(map("|".join, zip(*groups_by_tokenizer, strict=True)))


def token_links(spans_a: list[tuple], spans_b: list[tuple]) -> Counter:
    """Count how often each pair of token IDs has overlapping byte spans."""
    tokens_by_byte = [
        [token for token in spans for _ in range(*token[1:])]
        for spans in (spans_a, spans_b)
    ]
    return Counter(
        (token_a[0], token_b[0]) for token_a, token_b in set(zip(*tokens_by_byte))
    )


def link_weights(links: list[Counter]) -> list[tuple[int, int, int]]:
    """Return each text's link count, best-link count and sum of link document frequencies.

    A best link has the highest document frequency among the links with the same first token ID.
    """
    doc_freqs = Counter(pair for doc_links in links for pair in doc_links)
    max_freqs = Counter()
    for (id_a, _), freq in doc_freqs.items():
        max_freqs[id_a] = max(max_freqs[id_a], freq)
    return [
        (
            doc_links.total(),
            sum(doc_freqs[pair] == max_freqs[pair[0]] for pair in doc_links.elements()),
            sum(doc_freqs[pair] for pair in doc_links.elements()),
        )
        for doc_links in links
    ]
