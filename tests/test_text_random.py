"""Text expressions against character scanners on random markup-like strings (generated here)."""

import random

from pyspark.sql import functions as F

from tessera.functions import text as T

PIECES = ["<code>", "</code>", "<CODE>", "</CODE>", "<pre>", "</pre>", "<br>", "<a href='x'>", "</a>", "<", ">",
          " ", "\n", "x", "Y", "it's", "c++", "C#", "python", "Java", "scala+", "42", "_", "&lt;", "é", "-", "'"]


def _random_texts(n: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def _tokens(s: str, extra: str) -> list[str]:
    """Runs of ASCII letters, digits and the extra characters."""
    return "".join(c if c.isascii() and c.isalnum() or c in extra else " " for c in s).split()


def _spans(s: str, start: str, end: str):
    """Where each stretch from a start to the next end begins and stops, ends included."""
    stop = 0
    while (begin := s.find(start, stop)) >= 0 and (close := s.find(end, begin + len(start))) >= 0:
        stop = close + len(end)
        yield begin, stop


def _tags(s: str):
    """Where each tag without an angle bracket inside begins and stops."""
    begin = None
    for i, c in enumerate(s):
        if c == "<":
            begin = i
        elif c == ">" and begin is not None:
            yield begin, i + 1
            begin = None


def _cut(s: str, spans, filler: str) -> str:
    kept, at = [], 0
    for begin, stop in spans:
        kept.append(s[at:begin])
        at = stop
    return filler.join([*kept, s[at:]])


def _compat(s: str) -> str:
    """Drops code spans that follow a blank and, elsewhere, all from an opening bracket to the next closing one."""
    kept, i = "", 0
    while i < len(s):
        start, end = (" <code>", "</code>") if s.startswith(" <code>", i) else (s[i], ">")
        close = s.find(end, i + len(start)) if start in (" <code>", "<") else -1
        if close < 0:
            kept += s[i]
            i += 1
        else:
            i = close + len(end)
    return kept


def test_code_prose_and_words_match_scanners(spark):
    texts = _random_texts(400)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", F.lower("t").alias("t")
    )
    got = df.select(
        "i",
        T.words(T.code_text(F.col("t"))).alias("code"),
        T.words(T.prose_text(F.col("t"), "clean")).alias("clean"),
        T.words(T.prose_text(F.col("t"), "compat")).alias("compat"),
        T.words(T.prose_text(F.col("t"), "draft")).alias("draft"),
        T.mentioned_languages(F.col("t"), ["python", "java", "scala", "c", "c++"]).alias("langs"),
    ).collect()
    for r in got:
        s = texts[r.i].lower()
        code = " ".join(s[b + len("<code>") : e - len("</code>")] for b, e in _spans(s, "<code>", "</code>"))
        prose = _cut(s, _spans(s, "<code>", "</code>"), " ")
        tokens = set(_tokens(s, "_+"))
        assert r.code == _tokens(code, "_'")
        assert r.clean == _tokens(_cut(prose, _tags(prose), " "), "_'")
        assert r.compat == _tokens(_compat(s), "_'")
        assert r.draft == _tokens(_cut(s, _spans(s, " <code>", "</code>"), ""), "_'")
        assert set(r.langs) == tokens & {"python", "java", "scala", "c", "c++"}
