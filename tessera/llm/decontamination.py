"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document can hold a window only if it has
all the window's words, so it is enough to look for one of them, and the rarest word of the corpus gives the fewest
candidates. Each occurrence of that word fixes where the window would start; windows that would run over an
end of the document are dropped, and the rest are compared word by word.

The benchmark's windows and their rarest words are stored as small tables, so Spark knows their size and
broadcasts them only while they are small. Document words travel as narrow rows; whole texts are
shuffled once at most, to compare them with their candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import count_words, pieces_of
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows of ``length`` words with their items; a shorter item is one window of all its words."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.array_remove(pieces_of("text"), "").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    windows = items.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
    return windows.groupBy(F.slice("words", F.col("at"), F.lit(length)).alias("words")).agg(F.collect_set("item").alias("items"))


def _document_words(docs: DataFrame) -> DataFrame:
    """One narrow row per word with its place."""
    return docs.select("doc_id", F.posexplode(pieces_of("text")).alias("at", "word"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word over all documents and that word's place in the window.

    A window with a word that no document has cannot occur and is left out.
    """
    places = windows.select("words", "items", F.posexplode("words").alias("offset", "word"))
    # Counted before the join, so that a very common word is one row for each task.
    counts = _document_words(docs).groupBy("word").agg(F.count("*").alias("n"))
    rarest = places.join(counts, "word", "left").groupBy("words", "items").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"))
    return rarest.where("rarest.n > 0").select(
        "rarest.word", "rarest.offset", F.size("words").alias("length"), F.array_join("words", " ").alias("window"), "items"
    )


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, name: str, length: int = 10) -> DataFrame:
    """The documents with a struct column ``name``: n_words, n_hit and the ids of the items found.

    ``n_hit`` counts the words inside any occurrence of a window. A null text has no words. Items with a null id are
    looked for but not listed. All rows and columns of ``docs`` stay; each row is judged by its own text, also where a doc_id
    repeats or is null. An empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    windows = _stored(item_windows(benchmark, length), fresh_dir(spark, "benchmark-windows"))
    rarest = _stored(rarest_words(docs, windows), fresh_dir(spark, "benchmark-rarest-words"))
    start = F.col("at") - F.col("offset")
    candidates = (
        _document_words(docs).join(rarest, "word")
        .where(start >= 0)
        .groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "length", "window", "items")).alias("found"))
    )
    d, c = docs.alias("d"), candidates.alias("c")
    joined = d.join(c, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")), "left")
    return joined.select("d.*", _hits(pieces_of(F.col("d.text")), F.col("c.found")).alias(name))


def _hits(pieces: Column, found: Column) -> Column:
    def compared(p: Column) -> Column:
        fits = F.filter(found, lambda c: c["start"] + c["length"] <= F.size(p))
        return F.filter(fits, lambda c: F.array_join(F.slice(p, c["start"] + 1, c["length"]), " ") == c["window"])

    def summed(p: Column, hits: Column) -> Column:
        places = F.flatten(F.transform(hits, lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1)))
        items = F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda c: c["items"]))))
        return F.struct(count_words(p).alias("n_words"), F.size(F.array_distinct(places)).alias("n_hit"), items.alias("items"))

    def once(value: Column, use) -> Column:
        # A lambda's variable is computed once per row, however often it is used.
        return F.transform(F.array(value), use)[0]

    nothing = F.when(found.isNull(), F.array().cast("array<struct<start:int,length:int,items:array<string>>>"))
    return once(pieces, lambda p: F.when(found.isNull(), summed(p, nothing)).otherwise(once(compared(p), lambda hits: summed(p, hits))))


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it lies in benchmark passages, and of which items."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    hits = with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"), "hits")
    return hits.select(
        "doc_id", F.col("hits.n_words").cast("long").alias("n_words"), F.col("hits.n_hit").cast("long").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"), F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"), F.col("hits.items").alias("items"),
    )
