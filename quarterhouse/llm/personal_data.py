"""PII detection using rules and context patterns bootstrapped from the rule matches.

Rules match well-formed email addresses, IP addresses, card numbers and phone numbers, which serve
as seeds. Every identifier-like string in the corpus is linked to its context patterns, forming a
bipartite graph of patterns and instances. A pattern is trusted for a PII kind if most of its
instances are of that kind. Trusted patterns propagate the kind to their other instances, which in
turn support more patterns. For example, "call 555 0142 7788" is detected once enough valid numbers
have followed "call". The module uses only built-in Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from quarterhouse.functions.flags import holds
from quarterhouse.llm.expressions import let, regexp_matches, total
from quarterhouse.llm.frames import (
    DOCUMENT_KEY,
    attach,
    document_key,
    checkpoint_to_scratch,
    text,
    with_fields,
)
from quarterhouse.operators.joins import join_totals

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, confidence: double>>"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: holds(octet.try_cast("int") < 256))


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        term = digit.cast("int") * (1 + index_from_right % 2)
        return when(term > 9, term - 9).otherwise(term)

    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    passes_luhn = total(transform(digits, luhn_term)) % 10 == 0
    return length(_extract_digits(value)).between(16, 19) & passes_luhn


# Regex and validator for each PII kind. The lookbehinds and possessive quantifiers do not change
# what matches; they prevent quadratic backtracking and stack overflows on very long words or
# numbers.
_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}

# Every rule match and candidate contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"
# Candidates are delimited groups of digits, and words that contain a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\w.%+@-])(?:[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![\w@])"
    r"|(?=[A-Za-z_.%+-]*+[0-9@])\+?\w[\w.%+@-]*\w)"
)
_CONTEXT_WORDS_PATTERN = r"\p{L}++(?:\P{L}++\p{L}++)?"


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.6,
    min_support: float = 3.0,
    min_length: int = 7,
) -> DataFrame:
    """Detect PII, adding `rule_spans` (rule matches) and `spans` (rule and bootstrapped matches).

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `confidence`, which
    is 1 for rule matches. Both arrays are sorted by kind in `PII_KINDS` order, then by start, and
    are empty for null or empty text. A pattern's support for a kind is the summed confidence of its
    instances of that kind. The pattern is trusted if its support is at least `min_support` and
    support / (total instances + 1) is at least `min_confidence`. Instances are distinct strings, so
    duplicate documents add no support.

    Instances must have at least `min_length` characters. The default is the length of a local phone
    number, which excludes years and prices. There is no maximum. Context patterns use the nearest
    whole words between an instance and the neighbouring numbers or identifiers, regardless of word
    length or distance.

    Long texts are not truncated. Every row is returned, even with a null or duplicate id, and empty
    input gives empty output. Other columns pass through unless an output column replaces them.
    """
    texts = docs.select(*document_key(), text().alias("text")).where(
        col("text").rlike(_PREFILTER_PATTERN)
    )
    scan_result = struct(
        _find_rule_spans(col("text")).alias("rule_spans"),
        _extract_mentions(col("text"), min_length).alias("mentions"),
    )
    scanned = checkpoint_to_scratch(
        with_fields(texts, scan_result).drop("text").dropDuplicates(list(DOCUMENT_KEY))
    )

    mentions = scanned.select(*DOCUMENT_KEY, inline("mentions"))
    discovered = discover_instances(mentions, iterations, min_confidence, min_support)
    span = struct("kind", "start", "end", "confidence")
    discovered_spans = mentions.join(discovered, "instance").groupBy(*DOCUMENT_KEY)
    discovered_spans = discovered_spans.agg(collect_list(span).alias("added"))

    def has_no_rule_overlap(candidate: Column) -> Column:
        return ~exists(
            "rule_spans",
            lambda rule: (rule.start < candidate.end) & (candidate.start < rule.end),
        )

    new_spans = F.filter(
        coalesce("added", array().cast(_SPANS_SCHEMA)), has_no_rule_overlap
    )
    combined = scanned.join(discovered_spans, list(DOCUMENT_KEY), "left").select(
        *DOCUMENT_KEY,
        "rule_spans",
        _sort_spans(concat("rule_spans", new_spans)).alias("spans"),
    )
    filled_spans = {
        name: coalesce(name, array().cast(_SPANS_SCHEMA))
        for name in ("rule_spans", "spans")
    }
    return attach(docs, combined).withColumns(filled_spans)


def discover_instances(
    mentions: DataFrame, iterations: int, min_confidence: float, min_support: float
) -> DataFrame:
    """Infer the `kind` and `confidence` of each non-seed `instance` that has a trusted pattern.

    `mentions` must have `instance`, `patterns` and `seed` (a PII kind or null) columns. An instance
    gets the kind of its highest-confidence pattern; ties go to the kind that sorts last.
    """
    edges = mentions.select("instance", "seed", explode("patterns").alias("pattern"))
    edges = checkpoint_to_scratch(edges.distinct())
    unlabelled_edges = edges.where(col("seed").isNull())
    kind = coalesce("seed", "kind")
    confidence = coalesce("confidence", lit(1.0))
    support_by_kind = {
        pii_kind: F.sum(when(kind == pii_kind, confidence)).alias("support")
        for pii_kind in PII_KINDS
    }
    votes = [
        struct(support, lit(pii_kind).alias("kind"))
        for pii_kind, support in support_by_kind.items()
    ]

    discovered = edges.selectExpr("instance", "seed AS kind", "0D AS confidence").limit(
        0
    )
    for _ in range(iterations):
        patterns = edges.join(discovered, "instance", "left").groupBy("pattern")
        patterns = patterns.agg(
            greatest(*votes).alias("best"), count("*").alias("instances")
        )
        pattern_confidence = F.round(col("best.support") / (col("instances") + 1), 6)
        trusted = patterns.where(
            (col("best.support") >= min_support)
            & (pattern_confidence >= min_confidence)
        )
        vote = struct(pattern_confidence.alias("confidence"), "best.kind").alias("vote")
        trusted = trusted.select("pattern", vote)
        instance_votes = join_totals(unlabelled_edges, trusted, ["pattern"]).groupBy(
            "instance"
        )
        discovered = checkpoint_to_scratch(
            instance_votes.agg(F.max("vote").alias("vote")).select("instance", "vote.*")
        )
        if discovered.isEmpty():
            break
    return discovered


def _find_rule_spans(text_col: Column) -> Column:
    def find_spans(kind: str) -> Column:
        pattern, is_valid = _RULES[kind]
        valid_matches = F.filter(
            regexp_matches(text_col, pattern), lambda match: is_valid(match.value)
        )
        return transform(
            valid_matches,
            lambda match: struct(lit(kind), match.start, match.end, lit(1.0)),
        )

    return concat(*(find_spans(kind).cast(_SPANS_SCHEMA) for kind in PII_KINDS))


def _extract_mentions(text_col: Column, min_length: int) -> Column:
    """Extract candidate mentions with their offsets, rule-based `seed` kind and context patterns."""

    def build_mention(match: Column) -> Column:
        return struct(
            lower(match.value).alias("instance"),
            get(_find_rule_spans(match.value), 0)["kind"].alias("seed"),
            match.start.alias("start"),
            match.end.alias("end"),
            _context_patterns(match).alias("patterns"),
        )

    def meets_min_length(match: Column) -> Column:
        return length(match.value) >= min_length

    return transform(
        F.filter(regexp_matches(text_col, _CANDIDATE_PATTERN), meets_min_length),
        build_mention,
    )


def _context_patterns(match: Column) -> Column:
    """Build patterns of context words around a wildcard ("_") or a token shape such as "<9-9>"."""

    def build_patterns(left_words: Column, right_word: Column) -> Column:
        second_last, last = (
            try_element_at(left_words, lit(index)) for index in (-2, -1)
        )
        shape = regexp_replace(
            regexp_replace(match.value, "[A-Za-z]+", "a"), "[0-9]+", "9"
        )
        wildcard = lit(" _ ")
        shape_token = format_string(" <%s> ", shape)
        space = lit(" ")
        templates = [
            (last, wildcard),
            (second_last, space, last, wildcard),
            (last, wildcard, right_word),
            (last, shape_token),
            (shape_token, right_word),
        ]
        return array_compact(array(*(concat(*template) for template in templates)))

    # Reverse the preceding text so the regex matches the last two words first and stops early.
    last_two = reverse(
        regexp_substr(reverse(match.before), lit(_CONTEXT_WORDS_PATTERN))
    )
    prev_words = split(lower(last_two), r"\P{L}+")
    next_word = lower(regexp_substr(match.after, lit(r"\p{L}+")))
    return let(
        prev_words,
        lambda left: let(next_word, lambda right: build_patterns(left, right)),
    )


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            array_position(lit(list(PII_KINDS)), span.kind), span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key))["span"]
