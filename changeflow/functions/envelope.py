"""Change-message decoding: bytes -> JSON envelope -> typed row images.

A message value is UTF-8 JSON ``{"schema": ..., "payload": {"before", "after",
"source", "op", "ts_ms", "transaction"}}``. The schema header is never read.
Each row image is parsed as a struct holding one variant per known field, so
every field can be typed by its JSON type: an integer field takes only a JSON
integer within the type's range, a string field takes a string, number or
boolean, and anything else is null in that row only while the other fields
survive. Unknown fields are skipped by the parser. Only the payload parts a
job reads are parsed.

All functions here build Column expressions, so decoding stays inside the JVM
and works the same on batch and stream DataFrames. The JSON text is parsed
once per record (see :func:`with_envelope`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.schemas import CHANGE_OPS, KEY_DDL, SOURCE_DDL

# Strict JSON: no single-quoted strings, no NaN or Infinity.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Epoch milliseconds that a timestamp can hold (years 0001 to 9999).
_MIN_EPOCH_MS = -62135596800000
_MAX_EPOCH_MS = 253402300799999

# JSON types a string field accepts besides strings.
_SCALAR_TYPES = ["STRING", "BIGINT", "BOOLEAN", "DOUBLE", "FLOAT"]

ENVELOPE_COLUMN = "_env"

# Field of the element that ends a parsed array, see with_envelope.
_END = "_end"

# White space JSON allows around values: space, tab, line feed, carriage return.
_JSON_SPACE = " \t\n\r"


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; null for null bytes."""
    return value.cast("string")


def readable(value: Column) -> Column:
    """True when the bytes are non-empty valid UTF-8 that could be one JSON object."""
    text = message_text(value)
    return (
        value.isNotNull()
        & F.is_valid_utf8(text)
        & _ends_with_brace(text)
        & _starts_with_brace(text)
    )


ALL_PARTS = ("before", "after", "source", "op", "ts_ms")


def envelope_ddl(fields: list[tuple[str, str]] | None, parts: tuple[str, ...] = ALL_PARTS) -> str:
    """Envelope schema holding only the payload ``parts`` a job needs.

    With ``fields``, each image is a struct of one variant per known field
    (unknown fields are skipped while parsing); without, each image is one
    variant holding the whole object. Parsing fewer parts builds fewer values:
    the after-image alone parses about a quarter faster than the full envelope.
    """
    image = "variant" if fields is None else "struct<" + ", ".join(f"`{n}`: variant" for n, _ in fields) + ">"
    types = {"before": image, "after": image, "source": SOURCE_DDL, "op": "string", "ts_ms": "bigint"}
    payload_ddl = ", ".join(f"{p}: {types[p]}" for p in parts)
    return f"struct<payload: struct<{payload_ddl}>, {_END}: string>"


def _ends_with_brace(text: Column) -> Column:
    # Trimming spaces only is the fast path; tabs and line breaks are rare.
    return F.when(F.rtrim(text).endswith("}"), F.lit(True)).otherwise(
        F.rtrim(text, F.lit(_JSON_SPACE)).endswith("}"))


def _starts_with_brace(text: Column) -> Column:
    return F.when(F.ltrim(text).startswith("{"), F.lit(True)).otherwise(
        F.ltrim(text, F.lit(_JSON_SPACE)).startswith("{"))


def with_envelope(messages: DataFrame, fields: list[tuple[str, str]] | None,
                  parts: tuple[str, ...] = ALL_PARTS, value_col: str = "value") -> DataFrame:
    """Add the parsed envelope as one column, parsed exactly once per record; null when unreadable.

    The parser stops at the end of the first value, whatever follows. So the
    text is parsed as an array of itself and an element that holds its hash.
    Only if nothing but one value stands in the text does the array end with
    that element: no text can write its own hash into itself.

    Later filters on the envelope must not be pushed below this projection,
    because Catalyst would then copy the JSON parse into the filter. Callers
    therefore select rows with :func:`keep_rows` rather than ``where``.
    """
    value = F.col(value_col)
    mark = F.xxhash64(value).cast("string")
    listed = F.concat(F.lit("["), message_text(value), F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    parsed = F.when(readable(value), F.from_json(listed, f"array<{envelope_ddl(fields, parts)}>", _JSON_OPTIONS))
    ended = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1)).getField(_END) == mark)
    whole = F.when(ended, F.get("_parsed", F.lit(0)))
    return messages.withColumn("_parsed", parsed).withColumn(ENVELOPE_COLUMN, whole).drop("_parsed")


def keep_rows(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``df.where(condition).select(columns)`` that evaluates shared inputs once.

    The rows come out of a generator that yields the projected row once when
    the condition holds (``explode`` of a null array yields nothing), so the
    parsed envelope below is computed once per record and never copied into a
    pushed-down filter.
    """
    row = F.struct(*columns)
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_r")).select("_r.*")


def payload(env: Column) -> Column:
    """The envelope's payload struct."""
    return env.getField("payload")


def is_object(v: Column) -> Column:
    """True when a whole-image variant holds a JSON object (false for SQL and JSON null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def image_present(img: Column) -> Column:
    """True when a parsed image (struct of field variants) was a JSON object."""
    return img.isNotNull()


# A member of an object that is a number: its name, and the number.
_NUMBER_MEMBER = r'("(?:[^"\\]|\\.)*+"\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)'


def sent_number(value: Column, image: str, field: str) -> Column:
    """The text of a number in an image field as it was sent, such as 12.50 or 1e3.

    Parsers keep a number's value only, so the numbers of the message are put in
    quotes and it is parsed again. Few records have such a number in a text field.
    """
    quoted = F.regexp_replace(message_text(value), _NUMBER_MEMBER, '$1"$2"')
    parsed = F.from_json(quoted, f"struct<payload: struct<{image}: struct<`{field}`: string>>>", _JSON_OPTIONS)
    return parsed.getField("payload").getField(image).getField(field)


def typed_value(v: Column, kind: str, sent: Column | None = None) -> Column:
    """A field's variant typed by its JSON type; null when it does not fit.

    ``sent`` is the text that a string field takes from a number with a fraction
    or an exponent, where it has the same value (see :func:`sent_number`).

    kind is ``bigint``, ``int``, ``string`` or ``epoch_ms_ntz`` (a JSON integer of
    epoch milliseconds read as zone-less wall-clock time).
    """
    t = F.schema_of_variant(v)
    if kind == "bigint":
        return F.when(t == "BIGINT", F.variant_get(v, "$", "bigint"))
    if kind == "int":
        return F.when(t == "BIGINT", F.try_variant_get(v, "$", "int"))
    if kind == "string":
        plain = F.variant_get(v, "$", "string")
        text = F.when(t.isin(*_SCALAR_TYPES) | t.startswith("DECIMAL"), plain)
        if sent is None:
            return text
        same = F.coalesce(sent.try_cast("double") == plain.try_cast("double"), F.lit(False))
        return F.when(t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.when(same, sent).otherwise(plain)).otherwise(text)
    if kind == "epoch_ms_ntz":
        return epoch_ms_to_ntz(F.when(t == "BIGINT", F.variant_get(v, "$", "bigint")))
    raise ValueError(f"unknown field kind {kind!r}")


def value_fits(v: Column, kind: str) -> Column:
    """True when a field is absent, JSON null, or of its type."""
    t = F.schema_of_variant(v)
    if kind in ("bigint", "epoch_ms_ntz"):
        ok = t == "BIGINT"
    elif kind == "int":
        ok = (t == "BIGINT") & F.try_variant_get(v, "$", "int").isNotNull()
    elif kind == "string":
        ok = t.isin(*_SCALAR_TYPES) | t.startswith("DECIMAL")
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return v.isNull() | (t == "VOID") | F.coalesce(ok, F.lit(False))


def spark_type(kind: str) -> str:
    """Spark SQL type of a decoder field kind."""
    return {"bigint": "bigint", "int": "int", "string": "string", "epoch_ms_ntz": "timestamp_ntz"}[kind]


def image_struct(image: str, fields: list[tuple[str, str]], prefix: str = "") -> list[Column]:
    """Typed columns of the parsed image ``before`` or ``after``; all null when it is not an object."""
    img = payload(F.col(ENVELOPE_COLUMN)).getField(image)
    return [
        typed_value(img.getField(name), kind, sent_number(F.col("value"), image, name) if kind == "string" else None).cast(spark_type(kind)).alias(prefix + name)
        for name, kind in fields
    ]


def epoch_ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to timestamp_ntz, independent of the session time zone."""
    ntz_epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.when(ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_add("MILLISECOND", ms, ntz_epoch))


def epoch_ms_to_instant(ms: Column) -> Column:
    """Epoch milliseconds to a UTC instant (timestamp)."""
    return F.when(ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(ms))


def has_payload(env: Column) -> Column:
    """True when the record parsed as a JSON object with a payload object."""
    return env.isNotNull() & payload(env).isNotNull()


def decoded_after(env: Column) -> Column:
    """True when the record carries a decoded after-image (an object)."""
    return has_payload(env) & image_present(payload(env).getField("after"))


def key_id(key: Column) -> Column:
    """Integer ``payload.id`` of a record key in UTF-8 JSON, else null."""
    text = key.cast("string")
    parsed = F.when(
        key.isNotNull() & F.is_valid_utf8(text) & _ends_with_brace(text),
        F.from_json(text, KEY_DDL, _JSON_OPTIONS),
    )
    v = parsed.getField("payload").getField("id")
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def reject_reason(value: Column, env: Column, fields: list[tuple[str, str]]) -> Column:
    """Why a record carries no usable change, or null when it does.

    Order of checks: 'unparsable' (empty, invalid UTF-8, not a JSON object),
    'no_payload', 'bad_envelope' (unknown op, or the image the op needs is not
    an object), 'bad_field' (a known image field of the wrong JSON type).
    Tombstones (null value) are not rejects.
    """
    p = payload(env)
    unparsable = env.isNull()
    op = p.getField("op")
    before, after = p.getField("before"), p.getField("after")
    needed_ok = F.when(op == "d", image_present(before)).otherwise(image_present(after))
    bad_envelope = ~F.coalesce(op.isin(*CHANGE_OPS), F.lit(False)) | ~needed_ok
    fits = [
        F.when(image_present(img), value_fits(img.getField(name), kind)).otherwise(F.lit(True))
        for img in (before, after)
        for name, kind in fields
    ]
    bad_field = ~_all(fits)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(unparsable, F.lit("unparsable"))
        .when(p.isNull(), F.lit("no_payload"))
        .when(bad_envelope, F.lit("bad_envelope"))
        .when(bad_field, F.lit("bad_field"))
    )


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
