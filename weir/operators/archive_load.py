"""Loading the monitoring archive into a typed time-series table, one folder a day.

A record may be archived several times, in one file or in many, and a load may be run again.
Every stored row carries a digest of its line, and a load adds only records whose digest the
table does not have yet.  Lines that cannot be used are kept with the file they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.session import exists, scratch_dir, setting
from weir.tables import load_table

ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"
SERIES = ("time_ms", "day", "hostname", "toplevel_hostgroup", "metric_name", "metric_key", "value")
_NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _time_ms(value: Column) -> Column:
    """Epoch milliseconds of a JSON integer or of an ISO 8601 text with an offset, else null."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    spelled = F.regexp_replace(F.regexp_replace(text, ",", "."), r"([+-]\d\d):?(\d\d)?$", "$1:$2")
    spelled = F.regexp_replace(spelled, ":$", ":00")
    moment = F.when((kind == "STRING") & text.rlike(ISO_TIME), F.when(text.endswith("Z"), text).otherwise(spelled)).try_cast("timestamp")
    return F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint")).otherwise(F.unix_millis(moment))


def _text(doc: Column, name: str) -> Column:
    """A text as it is, a number as its JSON text, null for anything else."""
    value = F.try_variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value).rlike(f"^STRING$|{_NUMBER}"), F.try_variant_get(value, "$", "string")).alias(name)


def parse_archive(lines: DataFrame) -> DataFrame:
    """``source_file`` and ``line`` with the record's fields; ``time_ms`` is null if the line cannot be used.

    A usable line is one complete JSON object with a time between the years 1 and 9999.
    """
    with setting(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):  # the last value counts
        docs = lines.select("source_file", "line", F.try_parse_json("line").alias("doc"))
    whole = F.schema_of_variant("doc").startswith("OBJECT") & F.rtrim("line").endswith("}")
    doc = F.when(whole, F.col("doc"))
    time = _time_ms(F.try_variant_get(doc, "$.timestamp", "variant"))
    metrics = F.map_entries(F.try_variant_get(doc, "$.body.metrics", "map<string,variant>"))
    fields = docs.select("source_file", "line", time.alias("time_ms"), *(_text(doc, c) for c in SERIES[2:5]), metrics.alias("metrics"))
    return fields.withColumn("time_ms", F.when(F.col("time_ms").between(-62_135_596_800_000, 253_402_300_799_999), F.col("time_ms")))


def series_of(parsed: DataFrame) -> DataFrame:
    """One row per usable record and number in its metrics, with the record's digest; equal lines are one record."""
    usable = parsed.where("time_ms is not null").withColumn("record", F.unhex(F.md5("line"))).drop("line", "source_file")
    numbers = F.filter("metrics", lambda m: F.schema_of_variant(m["value"]).rlike(_NUMBER))
    metrics = F.transform(numbers, lambda m: F.struct(m["key"].alias("metric_key"), F.variant_get(m["value"], "$", "double").alias("value")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time_ms") / 86_400_000).cast("int"))
    once = usable.withColumn("metrics", metrics).dropDuplicates(["record"])
    return once.select("record", "time_ms", day.alias("day"), *SERIES[2:5], F.inline("metrics"))


def load_archive(lines: DataFrame, table: str, quarantine: str) -> None:
    """Add the records of ``lines`` to the Parquet table at ``table``, and unusable lines to ``quarantine``.

    Loading lines again changes nothing: known records are passed over, and a file's unusable
    lines replace those that an earlier load of it put aside.
    """
    spark = lines.sparkSession
    parsed = parse_archive(lines)
    series = series_of(parsed)
    if exists(spark, table):
        known = spark.read.parquet(table).select("day", "record").distinct()
        series = series.join(known, ["day", "record"], "left_anti")
    series.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)
    unusable = parsed.where("time_ms is null").select("source_file", "line")
    writer = unusable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("source_file").parquet(quarantine)


def archive_timeseries_load(spark: SparkSession, root: str) -> DataFrame:
    """The archive loaded into a new table; its rows."""
    folder = scratch_dir(spark, "archive-series")
    load_archive(load_table(spark, root, "metric_archive"), f"{folder}/series", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/series").select(*SERIES)


ARCHIVE_SERIES_SQL = """
WITH l AS (SELECT DISTINCT line FROM metric_archive),
d AS (SELECT CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j FROM l),
t AS (SELECT j, CASE WHEN json_type(j->'timestamp') IN ('BIGINT', 'UBIGINT') THEN (j->>'timestamp')::BIGINT
                     WHEN json_type(j->'timestamp') = 'VARCHAR' THEN epoch_ms(TRY_CAST(j->>'timestamp' AS TIMESTAMPTZ)) END AS time_ms FROM d),
m AS (SELECT time_ms, j, unnest(json_keys(j->'body'->'metrics')) AS metric_key FROM t
      WHERE time_ms IS NOT NULL AND json_type(j->'body'->'metrics') = 'OBJECT'),
v AS (SELECT *, json_extract(j->'body'->'metrics', '$."' || metric_key || '"') AS v FROM m)
SELECT time_ms, (epoch_ms(time_ms))::DATE AS day, j->>'hostname' AS hostname, j->>'toplevel_hostgroup' AS toplevel_hostgroup,
       j->>'metric_name' AS metric_name, metric_key, v::DOUBLE AS value
FROM v WHERE json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
"""
