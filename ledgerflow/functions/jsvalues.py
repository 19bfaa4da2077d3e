"""Reading loosely typed JSON the way the switch's message handlers read it.

Messages are parsed into Spark variants.  A field is *present* when it is
not null, not the empty string, not the number 0 and not ``false``; a chain
of fields takes the first present one.  The string ``"0"`` is present.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
ZERO_LIKE = r"^-?0*(\.0*)?([eE].*)?$"
_END = "end of the text"


def opaque(c: Column) -> Column:
    """``c`` unchanged, but computed once where it is defined.

    Parsing JSON is the expensive step of decoding.  Catalyst substitutes a
    projected expression into every filter and projection that uses it; for
    a parsed message that would parse it again for each field a filter
    tests.  Guarding the value with the task id (always >= 0) makes the
    expression non-deterministic, so it is evaluated once per row and
    filters stop above it.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    Inside a condition Spark computes an expression again at each place that names it.
    """
    return F.transform(F.array(value), use)[0]


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that repeat a key; the last value counts, as in the switch."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_whole(text: Column) -> Column:
    """The variant of a text that is one JSON value and nothing else; null for any other text.

    The parser stops after the first value and ignores what follows.  The
    text is therefore parsed as the first item of a list, whose second item
    is only reached if nothing else comes between.
    """
    return once(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))),
                lambda both: F.when(F.try_variant_get(both, "$[1]", "string") == _END, node(both, "$[0]")))


def parse_object(text: Column) -> Column:
    """The variant of a JSON text that is an object; null for anything else."""
    return F.when(text.rlike(r"^\s*\{"), parse_whole(text))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def node(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def present_text(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as text when it is present, else null."""
    text = F.try_variant_get(v, path, "string")
    kind = F.schema_of_variant(node(v, path))
    suspicious = text.rlike(ZERO_LIKE) | (text == "false")
    falsy = text.isNull() | (text == "") | F.when(suspicious, kind != "STRING").otherwise(F.lit(False))
    return F.when(~falsy, text)


def first_present(*values: Column) -> Column:
    return F.coalesce(*values)


def plain_money(v: Column, path: str) -> Column:
    """A present amount that reads as a plain decimal, as decimal(18,4)."""
    text = present_text(v, path)
    kind = F.schema_of_variant(node(v, path))
    readable = F.when(kind == "STRING", text.rlike(MONEY_PATTERN)).otherwise(F.lit(True))
    return F.when(readable, text.try_cast("decimal(18,4)"))


def loose_money(v: Column, path: str) -> Column:
    """A number or numeric string as decimal(18,4); missing or unreadable gives null."""
    return F.try_variant_get(v, path, "string").try_cast("decimal(18,4)")


def decode_payload(payload: Column) -> Column:
    """Decode a message payload into a variant object, or null.

    The payload may be an object, a JSON text, or a text ending in
    ``base64,<data>`` whose data is JSON.  Anything else, and any decoding
    failure, gives null, which reads as an empty payload.
    """
    def json_text(text: Column) -> Column:
        b64 = F.regexp_extract(text, r"base64,(.+)\z", 1)
        decoded = F.try_to_binary(F.translate(b64, "-_", "+/"), F.lit("base64")).cast("string")
        return F.when(text.rlike(r"base64,.+\z"), decoded).otherwise(text)

    def candidate(v: Column) -> Column:
        text = once(F.try_variant_get(v, "$", "string"), json_text)
        return once(F.schema_of_variant(v), lambda kind: F.when(kind.startswith("OBJECT"), v).when(
            kind == "STRING", parse_whole(text)))

    return once(once(payload, candidate), lambda v: F.when(is_object(v), v))
