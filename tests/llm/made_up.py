"""Generators for synthetic test text in two invented languages."""

from __future__ import annotations

import random

# Each language's function words and syllables.
LANGUAGES = {
    "north": (
        "the of and to in is that it".split(),
        "th an er on st ing ble sh wh or".split(),
    ),
    "south": (
        "de la que el en los por su".split(),
        "ra ñó co ción lla mi go ué ja bo".split(),
    ),
}

# Tokenizer edge cases: null or empty text, whitespace, special tokens, rare characters, long runs.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "\n",
        "a ",
        " a",
        "a  b   c\n\n d\t \te \u00a0 f\u3000 g \u2028",
    ),
    *("<|endoftext|> <s> </s><unk> <0x41>", "it's they'll 'S don''t"),
    *(
        "😀👩‍👩‍👧 𠜎𠜱 ꙮ",
        "日本語の文章、そして한국어",
        "Привет, мир!  Ёж",
        "a \u2581 b",
        "\ufffd \ufffd",
    ),
    *(
        "x" * 20_000,
        " " * 5_000 + "x",
        "1234567890" * 300,
        "\x00\x1c \x85 \ufeff\uffff",
    ),
]


def random_unicode_text(seed: object, count: int = 60) -> str:
    """Generate random text that mixes Unicode scripts and whitespace characters."""
    fragments = [
        *"   \n\t\r\u00a0\u2003'.,!-09aAéñсあ語😀𠜎\u0301",
        "the",
        "ing",
        " de",
        "  ",
    ]
    fragments += ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "'l", "'r", "e", "l"]
    return "".join(random.Random(str(seed)).choices(fragments, k=count))


def words(seed: object, count: int, language: str = "north") -> list[str]:
    rng, (function_words, syllables) = random.Random(str(seed)), LANGUAGES[language]
    return [
        (
            rng.choice(function_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(seed: object, count: int = 80, language: str = "north") -> str:
    """Generate `count` words of text, with ten words per sentence and four sentences per line."""
    tokens = words(seed, count, language)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"edit{rng.getrandbits(24):o}"
    return " ".join(tokens)
