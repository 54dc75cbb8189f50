"""Synthetic text data for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFLICTING_COLUMNS = (
    "row version place group bucket carried size slice node tile block component hash range label score kept "
    "start length ids rank count matches shard_id n_words n_removed rejected item_id"
).split() + ["odd.name"]


def generate_text(
    seed: int, num_words: int, letters: str = "bcdfgklmnprst", vowels: str = "aeiou"
) -> str:
    """Generate words of two to four random syllables, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [letter + vowel for letter in letters for vowel in vowels]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


LONG_TEXT = generate_text(7777, 120_000)

# Covers nulls, empty and whitespace-only text, a multi-chunk text, a very long word, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (-5, None),
    (1, ""),
    (2, " \t\r\n"),
    (3, "one"),
    (4, "Ünï cödé 東京 🙂 \x00 <|endoftext|>"),
    (5, LONG_TEXT),
    (6, "x" * 5000),
    (7, "said twice over"),
    (7, "said twice over"),
    (8, "one id"),
    (8, "two texts"),
    (2**63 - 1, "said twice over"),
    (None, "no id at all"),
]
ROWS_WITH_ID = [row for row in EDGE_CASE_ROWS if row[0] is not None]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )
