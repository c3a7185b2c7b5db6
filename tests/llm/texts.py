"""Synthetic texts for testing the corpus operators."""

import random

# Synthetic languages: language code -> (syllables, function words).
LANGUAGES = {
    "aa": ("ka ti mo ru sen lap vor", "ta ko sen mi"),
    "bb": ("zü ßch öf quä xy bö gg", "zu öb qu xä"),
    "cc": ("да ро ми ст ве лю жи", "да по ве ми"),
}


def generate_prose(seed, words=120, language="aa"):
    """Generate sentences and paragraphs in a synthetic language."""
    rng = random.Random(f"{language}{seed}")
    syllables, function_words = map(str.split, LANGUAGES[language])
    parts, starts_sentence = [], True
    for _ in range(words):
        content_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(function_words) if rng.random() < 0.35 else content_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def generate_junk_text(seed):
    """Generate one of four kinds of low-quality, non-prose text, selected by the seed."""
    words = generate_prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join([words[0]] * len(words)),
    ][seed % 4]


def edited(text, seed, edits):
    """Return the text with `edits` randomly chosen words replaced by unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


# Synthetic texts that each cover one kind of edge case.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "one two three four",
    "ONE  two\tThree\nfour",
    "12345 ... !!! 3.14",
    "a\x00b \x00 \x1c\x1f \x7f",
    "no\u00a0break\u2003wide\u0085next\u2028line \u3000 end ",
    "İstanbul ΟΔΟΣ Straße \u212a ǅ e\u0301 \u0301 J\u030c 한국어 日本語のテキスト ²½٣ 🙂👍🏽",
    "it's we'll they're 'r 'l 'll' ''s !'s I'VE 'v' don't '",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w> <|endoftext|",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "la " * 300,
    "a" * 1001 + " " + "ab" * 700 + "=" * 333 + " " * 70 + "\n" * 9,
    generate_prose("long", words=110_000),
]
