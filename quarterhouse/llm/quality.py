"""Quality filters based on length, repetition and divergence from a language profile.

A profile is two histograms computed over a language's whole corpus: the median character class
distribution, and the mean frequency of its most common words versus all others. Each document is
compared to the nearest profile by Jensen-Shannon distance, so a missing or wrong language label
is not penalized. The character histogram detects all-caps text, menus and runs of symbols, and the
word histogram detects lists without function words. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import json
import warnings
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    from_json,
    greatest,
    length,
    lit,
    percentile,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    rint,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from quarterhouse.llm.expressions import let, pieces, words
from quarterhouse.llm.frames import (
    ignoring_extras,
    checkpoint_to_scratch,
    text,
    with_steps,
)
from quarterhouse.operators.joins import join_totals

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_PUNCTUATION = r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。"""
# Marked classes: uppercase letters, digits, prose punctuation and symbols. The remaining characters,
# which make up most of a text, fall into two more classes: ASCII whitespace and everything else.
_SYMBOLS = r"^\s\p{L}\p{M}\p{N}\p{Z}" + _PUNCTUATION
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", _PUNCTUATION, _SYMBOLS)
_CLASSES = len(_MARKED_CLASSES) + 2
# Listing the most common Latin-1 characters explicitly lets the regex match them by table lookup.
_UNMARKED_CHARS = " " + "".join(filter(str.islower, map(chr, range(256))))
# Counts ASCII whitespace without the cost of splitting the text.
_WHITESPACE_COUNT_SQL = r"""
    octet_length(_text) - octet_length(replace(_text, ' ', '')) + regexp_count(_marked, r'\s')"""

# Texts are near duplicates if they have the same passage at any of these relative positions. The
# start and end are excluded, since unrelated texts share headers and footers.
_PASSAGE_POSITIONS = (0.2, 0.4, 0.6, 0.8)
_PASSAGE_CHARS = 48
_MAX_WORD_LENGTH = 24

# Maximum number of 64-bit cells in the broadcast bitmap of texts with exact or near duplicates.
BITMAP_CELLS = 1 << 19

_PROFILES_SCHEMA = (
    "array<struct<lang: string, character_shares: array<double>, "
    "common_words: array<string>, word_shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of character classes, and of `common_words` followed by all others."""

    lang: str | None
    character_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class DistanceThreshold:
    """The maximum distance allowed for a histogram of n observations.

    No threshold applies below `least` observations. Otherwise, the squared distance may exceed
    `distance` squared by `slack` / n, to allow for sampling noise in short texts.
    """

    distance: float
    slack: float
    least: int

    def holds(self, distance: Column, observations: Column) -> Column:
        max_distance = sqrt(
            self.distance**2 + try_divide(lit(self.slack), observations)
        )
        return (observations < self.least) | coalesce(
            distance <= max_distance, lit(True)
        )


CHARACTER_THRESHOLD = DistanceThreshold(distance=0.13, slack=25, least=100)
WORD_THRESHOLD = DistanceThreshold(distance=0.28, slack=5, least=50)


def fit_profiles(
    docs: DataFrame,
    n_common_words: int = 20,
    min_words: int = 500,
    max_languages: int = 500,
) -> list[LanguageProfile]:
    """Fit a profile for each `lang` with at least `min_words` words, using all its documents.

    Rows with a null `lang`, or all rows if the column is missing, count as one more language. If
    there are more than `max_languages`, only the largest are profiled and a warning is issued. Only
    alphabetic words qualify as common words. Each text has equal weight regardless of length, split
    among its exact and near duplicates so that they cannot skew the profile. Texts too short to
    pass the length filter are ignored.
    """
    corpus = docs.where("text != ''").select(
        _language(docs).alias("lang"), text().alias("_text")
    )
    corpus = corpus.withColumn("text_hash", xxhash64("lang", "_text"))
    text_stats = _estimate_near_duplicates(_summarize_distinct_texts(corpus))
    # Use a weighted median, since low-quality documents would inflate the mean symbol frequency.
    frequency = ceil(1e6 / col("relatives"))
    medians = array(
        *(percentile(f"per_mille_{i}", 0.5, frequency) for i in range(_CLASSES))
    )
    char_medians = text_stats.groupBy("lang").agg(medians)

    # Two sentinel tokens accumulate the total word and text counts in the same aggregation.
    weighted = _with_weights(corpus, text_stats)
    tokenized = with_steps(
        weighted, {"words": words(col("_text"))}, {"size": "size(words)"}
    )
    exploded_words = posexplode(concat(lit(["", " "]), "words")).alias("at", "word")
    occurrences = tokenized.where(col("size") >= MIN_WORDS).select("*", exploded_words)
    weight = expr(
        "weight * CASE WHEN at > 1 THEN 1 / size WHEN at = 0 THEN size ELSE 1 END"
    )
    counts = occurrences.groupBy("lang", "word").agg(
        (rint(F.sum(weight) * 1e6) / 1e6).alias("count")
    )
    # As a filter, the alphabetic check would be pushed down and run on every word occurrence.
    alpha_count = when(col("word").rlike(r"^[\p{L}\p{M} ]*\z"), col("count"))
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(alpha_count.desc(), "word")
    )
    word_ranks = counts.select(
        "lang", rank.alias("rank"), "word", alpha_count.alias("count")
    )
    ranked = sort_array(collect_list(struct("rank", "word", "count"))).alias("ranked")
    vocabulary = word_ranks.where(col("rank") <= n_common_words + 2)
    vocabulary = vocabulary.groupBy(col("lang").alias("its_lang")).agg(ranked)

    total_words = col("ranked")[0]["count"]
    lang_stats = char_medians.join(vocabulary, col("lang").eqNullSafe(col("its_lang")))
    top_langs = (
        lang_stats.where(total_words >= min_words)
        .orderBy(total_words.desc(), "lang")
        .take(max_languages + 1)
    )
    if len(top_langs) > max_languages:
        message = f"The words of all but the {max_languages} largest languages will not be judged"
        warnings.warn(message, stacklevel=2)
    profiles = []
    for lang, class_medians, _, (_, (_, _, n_texts), *top_words) in top_langs[
        :max_languages
    ]:
        word_shares = {word: count / n_texts for _, word, count in top_words if count}
        class_shares = [share / (sum(class_medians) or 1) for share in class_medians]
        other_share = max(1.0 - sum(word_shares.values()), 0.0)
        profiles.append(
            LanguageProfile(
                lang,
                class_shares,
                list(word_shares),
                [*word_shares.values(), other_share],
            )
        )
    return profiles


@ignoring_extras
def assess(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    character_threshold: DistanceThreshold = CHARACTER_THRESHOLD,
    word_threshold: DistanceThreshold = WORD_THRESHOLD,
) -> DataFrame:
    """Add quality metrics and the `kept` flag to each row, without a shuffle.

    - `n_words` and `word_chars`: the count and total length of words, split on ASCII whitespace.
    - `n_symbols`: the number of characters among `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words inside 8-word windows that occur more than once.
    - `base_failed`: fewer than 20 words (including null or empty text), or over 30% repeated.
    - `profile_lang`, `character_distance` and `word_distance`: the nearest profile (the first on
      ties) and the distances to it, from 0 to 1. Null if there are no words or no profiles.
    - `kept`: not `base_failed`, and within both thresholds. The word threshold is skipped if the
      document is labelled with a language that has no profile.

    Texts are never truncated. Duplicate rows get the same result, and empty input gives empty
    output. Other columns pass through, unless an output column has the same name.
    """
    metrics = {
        "n_words": "bigint(size(_words))",
        "word_chars": "bigint(_length - _spaces)",
        "n_symbols": "bigint(regexp_count(_marked, '[#*$%&|<>]'))",
        "n_dup_lines": "bigint(_lines)",
        "n_repeat_words": "_repeated",
        "base_failed": (
            f"size(_words) < {MIN_WORDS} OR 100 * _repeated > {MAX_REPEAT_PERCENT}L * size(_words)"
        ),
        "profile_lang": "_nearest.lang",
        "character_distance": "_nearest.by_characters",
        "word_distance": "_nearest.by_words",
    }
    profiled_langs = [profile.lang for profile in profiles if profile.lang is not None]
    is_unprofiled = _language(docs).isNotNull() & ~_language(docs).isin(profiled_langs)
    passes_filters = (
        ~col("base_failed")
        & character_threshold.holds(col("character_distance"), col("_length"))
        & (is_unprofiled | word_threshold.holds(col("word_distance"), col("n_words")))
    )
    rows = _count_characters(
        _split_words(with_steps(docs, {"_text": text()})), "_spaces"
    )
    # Every step copies the row, so count duplicate lines in one step instead of carrying the array.
    lines = F.filter(split("_text", "\n"), lambda line: line.rlike(r"\S"))
    n_dup_lines = let(lines, lambda arr: size(arr) - size(array_distinct(arr)))
    word_hashes = "transform(_words, word -> xxhash64(word))"
    rows = with_steps(rows, {"_lines": n_dup_lines, "_words": word_hashes})
    rows = _find_nearest_profile(_count_repeats(rows), profiles)
    rows = with_steps(rows, metrics).withColumn("kept", passes_filters)
    return rows.drop(*set(rows.columns) - {*docs.columns, *metrics, "kept"})


def drop_rejected(docs: DataFrame) -> DataFrame:
    """Fit profiles on `docs` and return the rows that pass `assess`, unchanged."""
    wrapped = docs.select(
        struct("*").alias("row"), "text", _language(docs).alias("lang")
    )
    return assess(wrapped, fit_profiles(docs)).where("kept").select("row.*")


def _language(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None)).cast("string")


def _summarize_distinct_texts(corpus: DataFrame) -> DataFrame:
    """Return `lang`, `copies`, `passages` and the character class shares for each `text_hash`.

    Shares are rounded to thousandths to bound the aggregation state of their medians. Texts with
    too little whitespace to contain `MIN_WORDS` words are dropped.
    """
    shares = [
        expr(f"min(int(rint(1000D * _characters[{i}] / _length))) AS per_mille_{i}")
        for i in range(_CLASSES)
    ]
    passages = array(
        *(F.min(_passage_hash(position)) for position in _PASSAGE_POSITIONS)
    )
    char_counts = _count_characters(corpus, _WHITESPACE_COUNT_SQL).where(
        col("_spaces") >= MIN_WORDS - 1
    )
    aggregates = [F.count("*").alias("copies"), passages.alias("passages"), *shares]
    return checkpoint_to_scratch(
        char_counts.groupBy("text_hash", "lang").agg(*aggregates)
    )


def _passage_hash(position: float) -> Column:
    """Hash the passage at a relative position, word-aligned so earlier edits rarely shift it."""
    start = (greatest(col("_length") - _PASSAGE_CHARS, lit(0)) * position).cast(
        "int"
    ) + 1
    snippet = substr("_text", start, lit(_MAX_WORD_LENGTH + 1 + _PASSAGE_CHARS))
    passage_pattern = (
        rf"(?s)^(?:\S{{0,{_MAX_WORD_LENGTH}}}\s)?(.{{0,{_PASSAGE_CHARS}}})"
    )
    return xxhash64("lang", lit(position), regexp_extract(snippet, passage_pattern, 1))


def _estimate_near_duplicates(text_stats: DataFrame) -> DataFrame:
    """Add `relatives`, the number of distinct texts that share a text's most common passage.

    The count includes the text itself. It estimates the size of a near-duplicate group without
    pairwise comparisons.
    """
    passages = text_stats.select("text_hash", explode("passages").alias("passage"))
    shared_passages = passages.groupBy("passage").count().where("count > 1")
    group_sizes = join_totals(passages, shared_passages, ["passage"]).groupBy(
        "text_hash"
    )
    group_sizes = group_sizes.agg(F.max("count").alias("relatives"))
    joined = text_stats.drop("passages").join(group_sizes, "text_hash", "left")
    return checkpoint_to_scratch(joined.fillna({"relatives": 1}))


def _with_weights(corpus: DataFrame, text_stats: DataFrame) -> DataFrame:
    """Return each row's `lang`, `_text` and `weight`, which is 1 / (`copies` * `relatives`).

    Most texts have no exact or near duplicates, and a bounded broadcast bitmap lets them skip the
    shuffle. The rest are joined, so false positives cost time but do not affect the weights.
    """
    group_sizes = text_stats.selectExpr(
        "text_hash", "double(copies) * relatives AS family"
    )
    group_sizes = group_sizes.where("family > 1")
    cell = pmod(shiftright("text_hash", 6), lit(BITMAP_CELLS)).alias("cell")
    bit = expr("shiftleft(1L, int(text_hash & 63))")
    bitmap = checkpoint_to_scratch(
        group_sizes.groupBy(cell).agg(bit_or(bit).alias("bits"))
    )
    probed = corpus.select("*", cell).join(broadcast(bitmap), "cell", "left")
    is_unique = coalesce("bits", lit(0)).bitwiseAND(bit) == 0
    unique = probed.where(is_unique).selectExpr("lang", "_text", "1D AS weight")
    candidates = probed.where(~is_unique).join(
        group_sizes.hint("merge"), "text_hash", "left"
    )
    return unique.unionByName(
        candidates.selectExpr("lang", "_text", "1 / nvl(family, 1) AS weight")
    )


def _split_words(rows: DataFrame) -> DataFrame:
    """Split `_text` into `_words`, and add its ASCII whitespace count as `_spaces`."""
    columns = {"_words": "array_remove(_words, '')", "_spaces": "size(_words) - 1"}
    return with_steps(rows, {"_words": pieces(col("_text"))}, columns)


def _count_characters(rows: DataFrame, whitespace_count_sql: str) -> DataFrame:
    """Add `_length` and the character class histogram `_characters`.

    Only the few characters outside `_UNMARKED_CHARS` are classified, by stripping one class at a
    time. Symbols are stripped last, so they remain in `_marked`.
    """
    names = [f"_left{i}" for i in range(len(_MARKED_CLASSES) + 1)]
    source_col = "_text"
    for name, char_class in zip(names, (_UNMARKED_CHARS, *_MARKED_CLASSES)):
        rows = rows.withColumn(name, regexp_replace(source_col, f"[{char_class}]+", ""))
        source_col = name
    class_counts = array(
        *(length(before) - length(after) for before, after in pairwise(names))
    )
    histogram = f"_characters || array(_spaces, _length - _spaces - {_array_sum_sql('_characters', '0')})"
    counts = {
        "_characters": class_counts,
        "_spaces": whitespace_count_sql,
        "_length": "length(_text)",
    }
    return with_steps(
        rows.withColumn("_marked", col(names[-2])), counts, {"_characters": histogram}
    )


def _count_repeats(rows: DataFrame) -> DataFrame:
    """Add `_repeated`, the number of words in repeated windows, from the hashes in `_words`.

    A window's hash is the XOR of its word hashes, each shifted by its position. It is computed by
    repeatedly doubling the window width.
    """
    steps, source_col = [], "_words"
    for half in (1 << level for level in range(REPEAT_WINDOW.bit_length() - 1)):
        count = f"greatest(size({source_col}) - {half}, 0)"
        heads, tails = (
            f"slice({source_col}, {start}, {count})" for start in (1, half + 1)
        )
        window_hashes = f"zip_with({heads}, {tails}, (head, tail) -> shiftleft(tail, {half}) ^ head)"
        steps, source_col = [*steps, {"_windows": window_hashes}], "_windows"
    sorted_windows = """
        CASE WHEN size(array_distinct(_windows)) < size(_windows)
        THEN sort_array(transform(_windows, (hash, i) -> named_struct('hash', hash, 'start', i)))
        END"""
    duplicate_starts = """
        sort_array(filter(_ordered, (own, i) ->
            own.hash = get(_ordered, i - 1).hash OR own.hash = get(_ordered, i + 1).hash).start)"""
    covered_counts = (
        f"transform(_twins, (at, i) -> least(get(_twins, i + 1) - at, {REPEAT_WINDOW}))"
    )
    n_repeated = f"nvl({_array_sum_sql(covered_counts, '0L')}, 0)"
    steps += [
        {"_ordered": sorted_windows},
        {"_twins": duplicate_starts},
        {"_repeated": n_repeated},
    ]
    return with_steps(rows, *steps)


def _find_nearest_profile(
    rows: DataFrame, profiles: list[LanguageProfile]
) -> DataFrame:
    """Add `_nearest`: the nearest profile's `lang` and distances `by_words` and `by_characters`."""
    common_hashes = [
        xxhash64(lit(word)) for profile in profiles for word in profile.common_words
    ]
    sorted_hashes = sort_array(
        F.filter("_words", lambda word: word.isin(common_hashes))
    )
    run_ends = "array_compact(transform(_common, (w, i) -> if(w <=> get(_common, i + 1), NULL, i)))"
    word_counts = """
        map_from_arrays(
            transform(_ends, last -> _common[last]),
            transform(_ends, (last, i) -> last - nvl(get(_ends, i - 1), -1)))"""
    profile_counts = (
        "transform(its.common_words, word -> nvl(_tally[xxhash64(word)], 0))"
    )
    counts_by_profile = f"transform(_profiles, its -> {profile_counts})"
    histogram = (
        f"array_append(_counts[i], size(_words) - {_array_sum_sql('_counts[i]', '0')})"
    )
    nearest = f"""
        CASE WHEN size(_words) > 0 THEN array_min(transform(_profiles, (its, i) -> named_struct(
            'by_words', {_jensen_shannon_sql(histogram, "size(_words)", "its.word_shares")},
            'rank', i,
            'lang', its.lang,
            'by_characters', {_jensen_shannon_sql("_characters", "_length", "its.character_shares")})))
        END"""
    profiles_col = from_json(
        lit(json.dumps([asdict(profile) for profile in profiles])), _PROFILES_SCHEMA
    )
    return with_steps(
        rows,
        {"_common": sorted_hashes},
        {"_ends": run_ends},
        {"_tally": word_counts, "_profiles": profiles_col},
        {"_counts": counts_by_profile},
        {"_nearest": nearest},
    )


def _jensen_shannon_sql(counts: str, total: str, distribution: str) -> str:
    """Build SQL for the Jensen-Shannon distance (0 to 1) between a histogram and a distribution."""
    terms = f"""
        zip_with(transform({counts}, n -> n / {total}), {distribution}, (p, q) ->
            if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0))"""
    return f"sqrt(abs({_array_sum_sql(terms, '0D')}) / 2)"


def _array_sum_sql(values: str, zero: str) -> str:
    return f"aggregate({values}, {zero}, (so_far, term) -> so_far + term)"
