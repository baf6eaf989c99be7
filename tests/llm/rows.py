"""Small made-up tables for the corpus tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, component string"
SYLLABLES = ["ka", "lo", "mi", "ter", "run", "sol", "eb", "vi", "ös", "ta", "gen", "pu"]


def sentence(seed: int, words: int = 12) -> str:
    """Invented words; equal seeds give equal sentences."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)) + "."


def text(seed: int, lines: int = 5) -> str:
    return "\n".join(sentence(1000 * seed + line) for line in range(lines))


def documents(spark, texts):
    """Documents with columns whose names clash with those that operators use inside."""
    rows = [(k, body, "en" if k % 3 else None, f"s{k % 2}", len(body or ""), "x", "y") for k, body in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "A " * 3000, "é日本🙂 \x00", "x" * 20000]
