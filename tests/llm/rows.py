"""Small invented tables for the tests of this folder."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, start long, key string"


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with columns that operators might clash with."""
    rows = [
        (i, t, langs[i] if langs else "en", None, None if t is None else len(t), "w", 7, None) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, letters="abcdefghij"):
    """Invented sentences of made-up words."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return ". ".join(" ".join(made[i : i + 9]).capitalize() for i in range(0, words, 9)) + "."


ODD = [None, "", " ", "\n\n", "a", "É", "word " * 3000, "same text here.", "same text here.", "Zeile\x1c eins\u00a0zwei — 中文"]
