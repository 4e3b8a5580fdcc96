"""Ingestion of delivered exports into typed tables, with bad lines kept aside.

Every reader uses a fixed schema (never inference, which would need an extra
pass and could type quoted numbers differently from file to file) and keeps
the raw text of each line that fails, so that nothing is silently dropped:
every data line ends up either in the typed table or in quarantine.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import normalized_word

CORRUPT = "_corrupt_record"

# The 24 columns of the hourly PM10 export, in file order, with their types.
PM10_SCHEMA = T.StructType([
    T.StructField("state_code", T.StringType()),
    T.StructField("county_code", T.StringType()),
    T.StructField("site_num", T.StringType()),
    T.StructField("parameter_code", T.StringType()),
    T.StructField("poc", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("datum", T.StringType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("date_local", T.DateType()),
    T.StructField("time_local", T.StringType()),
    T.StructField("date_gmt", T.DateType()),
    T.StructField("time_gmt", T.StringType()),
    T.StructField("sample_measurement", T.DoubleType()),
    T.StructField("units_of_measure", T.StringType()),
    T.StructField("mdl", T.DoubleType()),
    T.StructField("uncertainty", T.DoubleType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("method_type", T.StringType()),
    T.StructField("method_code", T.StringType()),
    T.StructField("method_name", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("date_of_last_change", T.DateType()),
])


@dataclass
class Ingested:
    """All data lines of the input, parsed; which of them could not be typed; and what is kept of typed and of other lines."""

    lines: DataFrame
    failed: Column
    typed: list[Column]
    untyped: list[Column]

    @property
    def table(self) -> DataFrame:
        return self.lines.where(~self.failed).select(*self.typed)

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.where(self.failed).select(*self.untyped)

    @property
    def readings(self) -> DataFrame:
        return self.table


@dataclass
class IngestReport:
    read: int
    written: int
    quarantined: int

    def line(self, name: str) -> str:
        return f"{name}: read {self.read}, written {self.written}, quarantined {self.quarantined}"


def _trimmed_or_null(c: Column) -> Column:
    return F.nullif(F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit(""))


def _filled_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).where(F.col("value").rlike(r"\S"))


# ---------------------------------------------------------------- PM10 CSV


def read_pm10_csv(spark: SparkSession, path: str) -> Ingested:
    """Hourly PM10 CSV files with header lines, read with the fixed 24-column schema.

    Every line is parsed whole with ``from_csv``, so a wrong field count is
    caught however few columns a later step uses (the file reader skips that
    check when it prunes columns). Quoting is honoured and fields are
    trimmed. A line equal to the header is dropped wherever it occurs; lines
    with a wrong field count or an unparsable number or date go to quarantine
    with their raw text. Records are single lines.
    """
    schema = T.StructType([*PM10_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
        "dateFormat": "yyyy-MM-dd",
    }
    # A header may have blanks and quotes anywhere. The pattern gives up at the first other character of a data line.
    gap = r'[\s"]*'
    header = f"^{gap}{gap.join(','.join(PM10_SCHEMA.names))}{gap}\\z"
    lines = _filled_lines(spark, path).where(~F.col("value").rlike(header))
    data = lines.select(F.col("value").alias("raw_line"), F.from_csv("value", schema.simpleString(), options).alias("r"))
    typed = [_trimmed_or_null(F.col(f"r.{f.name}")).alias(f.name) if isinstance(f.dataType, T.StringType)
             else F.col(f"r.{f.name}").alias(f.name) for f in PM10_SCHEMA.fields]
    # Quarantined lines keep whatever fields did parse next to the raw text, for diagnosis.
    untyped = [F.col("raw_line"), *[F.col(f"r.{f.name}").alias(f.name) for f in PM10_SCHEMA.fields]]
    return Ingested(data, F.col(f"r.{CORRUPT}").isNotNull(), typed, untyped)


# ---------------------------------------------------------------- JSON Lines


def _json_lines(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return _filled_lines(spark, path).select(F.col("value").alias("raw_line"), F.from_json("value", schema).alias("r"))


def _typed(field: str, kind: str) -> Column:
    v = F.col(f"r.{field}")
    if kind == "long":
        return F.expr(f"try_cast(r.`{field}` AS BIGINT)")
    if kind == "int_via_double":
        return F.expr(f"try_cast(try_cast(r.`{field}` AS DOUBLE) AS INT)")
    if kind == "epoch_via_double":
        return F.expr(f"try_cast(try_cast(r.`{field}` AS DOUBLE) AS BIGINT)")
    if kind == "money":
        return F.expr(f"try_cast(r.`{field}` AS DECIMAL(12,2))")
    if kind == "timestamp":
        return F.expr(f"try_cast(r.`{field}` AS TIMESTAMP_NTZ)")
    return v


def _conform(lines: DataFrame, spec: dict[str, str], required: tuple[str, ...]) -> Ingested:
    """Cast each field by ``spec``; a line fails when it is not JSON, lacks a required field, or
    carries a value that does not cast."""
    typed = lines.select("raw_line", "r", *[_typed(f, k).alias(f) for f, k in spec.items()])
    failed = F.col("r").isNull()
    for f, kind in spec.items():
        present = F.col(f"r.{f}").isNotNull()
        if f in required:
            failed = failed | ~present
        if kind != "text":
            failed = failed | (present & F.col(f).isNull())
    flagged = typed.select("raw_line", *spec, failed.alias("_failed"))
    return Ingested(flagged, F.col("_failed"), [F.col(f) for f in spec], [F.col("raw_line")])


ANSWER_SPEC = {"id": "long", "parent_id": "long", "owner_user_id": "long", "score": "long", "creation_date": "timestamp"}
QUESTION_SPEC = {
    "id": "long", "title": "text", "body": "text", "tags": "text", "owner_user_id": "long",
    "creation_date": "timestamp", "score": "long", "view_count": "long",
}
TRIP_SPEC = {
    "unique_key": "text", "taxi_id": "text", "trip_start_timestamp": "epoch_via_double",
    "trip_end_timestamp": "epoch_via_double", "pickup_community_area": "int_via_double",
    "dropoff_community_area": "int_via_double", "trip_seconds": "long", "trip_total": "money",
}


def read_answers_jsonl(spark: SparkSession, path: str) -> Ingested:
    """Answer exports with every value quoted; id, parent_id and score are required integers."""
    return _conform(_json_lines(spark, path, list(ANSWER_SPEC)), ANSWER_SPEC, ("id", "parent_id", "score"))


def read_questions_jsonl(spark: SparkSession, path: str) -> Ingested:
    """Question exports with every value quoted; rows lacking title, body or tags are kept and flagged."""
    got = _conform(_json_lines(spark, path, list(QUESTION_SPEC)), QUESTION_SPEC, ("id",))
    incomplete = F.col("title").isNull() | F.col("body").isNull() | F.col("tags").isNull()
    return replace(got, typed=[*got.typed, incomplete.alias("incomplete")])


def read_trips_jsonl(spark: SparkSession, path: str) -> Ingested:
    """Trip exports with every value quoted and times as epoch seconds in floating notation.

    Times are parsed through a double and truncated to whole seconds; key,
    taxi and both times are required.
    """
    required = ("unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp")
    got = _conform(_json_lines(spark, path, list(TRIP_SPEC)), TRIP_SPEC, required)
    names = {
        "trip_start_timestamp": "pickup_ts", "trip_end_timestamp": "dropoff_ts",
        "pickup_community_area": "pickup_area", "dropoff_community_area": "dropoff_area",
    }
    return replace(got, typed=[F.col(f).alias(names.get(f, f)) for f in TRIP_SPEC])


# ---------------------------------------------------------------- word lists and text sinks


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word list, one word per line (LF or CRLF): normalized words with the lines that give each."""
    lines = spark.read.text(path)
    return (
        lines.select(normalized_word(F.col("value")).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def write_lines(df: DataFrame, column: str, folder: str) -> None:
    """Write one text line per row into ``folder``, which must be absent or empty."""
    spark = df.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and len(fs.listStatus(jvm_path)) > 0:
        raise FileExistsError(f"target folder is not empty: {folder}")
    df.select(column).write.mode("append").text(folder)


# ---------------------------------------------------------------- write and report


def _write_counted(df: DataFrame, folder: str) -> int:
    rows = Observation()
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(folder)
    return rows.get["n"]


def write_ingested(got: Ingested, out_dir: str, name: str) -> IngestReport:
    """Write the typed table and the quarantine under ``out_dir``; the input's lines and the rows of both are counted on the way.

    Lines are counted between parsing and the split into good and bad ones. This also keeps Spark from
    moving the split's condition, and with it another parse for every field it tests, below that point.
    The input is read again for the quarantine only if some line is missing from the table.
    """
    read = Observation()
    counted = replace(got, lines=got.lines.observe(read, F.count(F.lit(1)).alias("n")))
    written = _write_counted(counted.table, os.path.join(out_dir, name))
    bad = counted.quarantine if written < read.get["n"] else counted.quarantine.limit(0)
    return IngestReport(read.get["n"], written, _write_counted(bad, os.path.join(out_dir, f"{name}_quarantine")))
