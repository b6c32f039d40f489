"""Topic records: decoding, checking and reading.

A topic record carries one packet as a UTF-8 JSON object in ``value``.  The
JSON is parsed once per record into a VARIANT; each of the 14 wire fields is
then taken only when its JSON type is right (a JSON string for text fields, a
32-bit JSON integer for the four integer fields).  A missing key, JSON null or
a value of another type gives NULL for that field alone, and anything that is
not a JSON object gives NULL for all of them.  Everything stays in JVM-side
expressions.

Readers: the Kafka source when its connector is installed, and an offline
stand-in that reads Parquet folders of the same envelope
(``key, value, topic, partition, offset, timestamp, timestampType``).
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.timeutil import parse_wire_time
from netpulse.schemas import TOPIC_SCHEMA, WIRE_FIELDS, WIRE_NAMES
from netpulse.session import use_utc

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_JSON_SPACE = " \t\r\n"
_FIELD_VARIANTS = f"struct<{', '.join(f'{name}: variant' for name in WIRE_NAMES)}>"

#: Lets an object with a repeated key keep its other fields.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Quarantine status values, in the order they are tested.
STATUS_NOT_JSON = "not_json"
STATUS_BAD_FIELD = "bad_field"
STATUS_BAD_TIME = "bad_time"
STATUS_OK = "ok"


def _value_text(value: Column) -> Column:
    return value.cast("string")


def with_parsed_value(messages: DataFrame, *kept: str | Column) -> DataFrame:
    """The ``kept`` columns and ``_v``: the wire fields of the record value, each a VARIANT.

    ``_v`` is NULL unless the value is a valid UTF-8 JSON object.
    """
    text = _value_text(F.col("value"))
    # The parser stops after the first value.  In a list with a token that no
    # value can know, anything after the object is an error or moves the token.
    token = uuid.uuid4().hex
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{token}"]')))
    is_object = F.is_valid_utf8(text) & F.ltrim(text, F.lit(_JSON_SPACE)).startswith("{")
    parsed = messages.select(*kept, F.when(is_object, whole).alias("_whole"))
    # One walk over the object finds all fields; a path for each would walk it again.
    fields = F.when(F.try_variant_get("_whole", "$[1]", "string") == token, F.try_variant_get("_whole", "$[0]", _FIELD_VARIANTS))
    return parsed.withColumn("_v", fields).drop("_whole")


def field_type(v: Column, name: str) -> Column:
    """Type name of one wire field (NULL when absent)."""
    return F.schema_of_variant(v[name])


def typed_field(v: Column, name: str, is_int: bool) -> Column:
    """One wire field with strict JSON typing (see module docstring)."""
    t = field_type(v, name)
    if is_int:
        return F.when(t.isin(*_INT_TYPES), F.try_variant_get(v[name], "$", "int"))
    return F.when(t == "STRING", F.try_variant_get(v[name], "$", "string"))


def field_is_bad(v: Column, name: str, is_int: bool) -> Column:
    """True when the key is present with a non-null value of the wrong JSON type."""
    t = field_type(v, name)
    present = t.isNotNull() & (t != "VOID")
    if is_int:
        ok = t.isin(*_INT_TYPES) & F.try_variant_get(v[name], "$", "int").isNotNull()
    else:
        ok = t == "STRING"
    return present & ~ok


_OBSERVED = itertools.count()


def decode_wire_messages(messages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Decode every topic record into the 14 wire fields plus the broker time.

    One row per record (resent copies and bad values included), keyed by
    ``partition`` and ``offset``; ``kafka_timestamp`` is the record time.

    The decode reports ``records`` and ``undecodable`` (values that are not a
    JSON object) as observed metrics, to ``observation`` when given.  The
    observation point also keeps later filters on decoded fields from being
    pushed below the parse, so each value is parsed once however often the
    fields are used downstream.
    """
    messages.sparkSession.conf.set(REPEATED_KEYS, "true")
    v = F.col("_v")
    fields = [typed_field(v, name, is_int).alias(name) for name, is_int in WIRE_FIELDS]
    decoded = (
        with_parsed_value(messages, "partition", "offset", F.col("timestamp").alias("kafka_timestamp"))
        .select("partition", "offset", "kafka_timestamp", *fields, v.isNull().alias("_undecodable"))
    )
    metrics = [F.count(F.lit(1)).alias("records"),
               F.sum(F.col("_undecodable").cast("long")).alias("undecodable")]
    target = observation if observation is not None else f"wire_decode_{next(_OBSERVED)}"
    return decoded.observe(target, *metrics).drop("_undecodable")


def validate_wire_messages(messages: DataFrame) -> DataFrame:
    """Tag each record ``ok`` or with its first fault; keep the raw text.

    Faults, first match wins: ``not_json`` (not a UTF-8 JSON object),
    ``bad_field`` (a known key with a wrong JSON type; JSON null counts as
    absent), ``bad_time`` (no timestamp, or text off the wire time pattern).
    """
    messages.sparkSession.conf.set(REPEATED_KEYS, "true")
    v = F.col("_v")
    any_bad = None
    for name, is_int in WIRE_FIELDS:
        b = field_is_bad(v, name, is_int)
        any_bad = b if any_bad is None else (any_bad | b)
    ts_text = typed_field(v, "timestamp", False)
    status = (
        F.when(v.isNull(), F.lit(STATUS_NOT_JSON))
        .when(any_bad, F.lit(STATUS_BAD_FIELD))
        .when(parse_wire_time(ts_text).isNull(), F.lit(STATUS_BAD_TIME))
        .otherwise(F.lit(STATUS_OK))
    )
    return (
        with_parsed_value(messages, "partition", "offset", "value")
        .select("partition", "offset", status.alias("status"),
                F.make_valid_utf8(_value_text(F.col("value"))).alias("raw_value"))
    )


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok records, quarantined records) of :func:`validate_wire_messages`."""
    return validated.filter(F.col("status") == STATUS_OK), validated.filter(F.col("status") != STATUS_OK)


def status_counts(validated: DataFrame) -> DataFrame:
    """Records per status, for the run report."""
    return validated.groupBy("status").agg(F.count(F.lit(1)).alias("records"))


def quarantine(validated: DataFrame, path: str, mode: str = "append") -> None:
    """Write the records that are not ok, with their raw text, to a side table."""
    validated.filter(F.col("status") != STATUS_OK).write.mode(mode).parquet(path)


def encode_wire_json(decoded: DataFrame) -> DataFrame:
    """Serialise decoded records back to wire JSON, leaving out NULL fields.

    Integer fields become JSON numbers, the rest JSON strings; an undecodable
    record gives ``{}``.  Decoding the result again gives the same fields.
    """
    return decoded.select(
        "partition", "offset",
        F.to_json(F.struct(*[F.col(n) for n in WIRE_NAMES])).alias("value"),
    )


# ---------------------------------------------------------------------------
# Readers


def kafka_available(spark: SparkSession) -> bool:
    """Whether the Kafka connector is on the classpath."""
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def read_topic_batch(spark: SparkSession, *, bootstrap_servers: str | None = None, topic: str | None = None,
                     path: str | None = None, glob: str | None = None) -> DataFrame:
    """All retained records, earliest to latest offset of every partition.

    With ``bootstrap_servers`` and ``topic`` this is a Kafka batch read;
    otherwise ``path`` names a Parquet folder (or file) of topic records.
    """
    use_utc(spark)
    if bootstrap_servers:
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load())
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_topic_stream(spark: SparkSession, *, bootstrap_servers: str | None = None, topic: str | None = None,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int = 10_000,
                      path: str | None = None, glob: str | None = None,
                      max_files_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Topic records as a stream.

    Kafka when ``bootstrap_servers`` is given: ``startingOffsets`` is an
    argument (the job default is the earliest offset) and at most
    ``max_offsets_per_trigger`` records enter each micro-batch.  Offline, a
    Parquet folder of topic records stands in; admission control is then by
    files (``max_files_per_trigger``).  ``min_partitions`` splits busy topic
    partitions over more tasks (keyed producers skew partitions).
    """
    use_utc(spark)
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("maxOffsetsPerTrigger", max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
