"""The schemas that producers really send: which fields a payload has, and of which JSON types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsieve.operators.duplicates import LOG_ORDER
from txsieve.operators.running import running_sums

# JSON types by the name that Spark gives to a value of each.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
COMPLETE_FIELDS = ("user_id:string", "timestamp:string", "source:string", "amount:number")


def field_types(raw: str) -> Column:
    """The top-level fields of a JSON object as structs of ``name`` and ``type``, by name; NULL for other texts.

    Of a repeated name the last counts. Names repeated within a nested object need the session setting
    ``spark.sql.variant.allowDuplicateKeys``; without it such a text is taken for unreadable.
    """
    # The second element is only read if the text before it is one whole value.
    marked = F.concat(F.lit("["), F.col(raw), F.lit(',{"":1}]'))
    parsed = F.from_json(marked, "array<map<string, variant>>", {"allowSingleQuotes": "false"})

    def fields(values: Column) -> Column:
        first = F.get(values, F.lit(0))
        backwards = F.reverse(F.map_keys(first))
        last = F.filter(F.map_entries(first), lambda e, i: i + F.array_position(backwards, e["key"]) == F.size(first))
        return F.when(F.size(values) == 2, F.array_sort(F.transform(last, lambda e: F.struct(e["key"].alias("name"), json_type(e["value"]).alias("type")))))

    return F.get(F.transform(F.array(parsed), fields), F.lit(0))


def json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = F.create_map(*[F.lit(text) for pair in JSON_TYPES.items() for text in pair])
    return F.coalesce(F.get(F.array(named), F.lit(0))[kind], F.lit("number"))


def payload_schemas(decoded: DataFrame) -> DataFrame:
    """Per schema of the payloads that are JSON objects: how many have it, the ``first`` of them, and when it was seen."""
    fields = decoded.select(F.explode(F.array(field_types("raw_json"))).alias("fields"), *LOG_ORDER).where("fields is not null")
    texts = F.transform("fields", lambda f: F.concat(f["name"], F.lit(":"), f["type"]))
    complete = F.size(F.array_intersect(texts, F.array(*map(F.lit, COMPLETE_FIELDS)))) == len(COMPLETE_FIELDS)
    return (
        fields.select(F.array_join(texts, ",").alias("schema"), complete.alias("complete"), *LOG_ORDER)
        .groupBy("schema")
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct(*LOG_ORDER)).alias("first"),
            F.max("kafka_timestamp").alias("last_seen"),
            F.bool_or("complete").alias("complete"),
        )
    )


def schema_versions(schemas: DataFrame) -> DataFrame:
    """Number the :func:`payload_schemas` by first appearance. They are read twice, so store them first."""
    hour = F.floor(F.unix_seconds("first.kafka_timestamp") / 3600)
    numbered = running_sums(schemas, [], hour, ["first"], {}, count_as="version")
    return numbered.select("schema", "version", "records", F.col("first.kafka_timestamp").alias("first_seen"), "last_seen", "complete")
