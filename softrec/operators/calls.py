"""Parse raw endpoint call bodies into typed requests, entirely within the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.functions.columns import alias_columns
from softrec.functions.text import media_type, strip

JSON = "application/json"
CSV = "text/csv"

# Error codes that apply to a whole call rather than to a single request in it.
CALL_ERRORS = ("media_type", "bad_body")

_JSON_NUMBER = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
# Integers wider than 64 bits are parsed as decimals with scale 0.
_INTEGER_TYPE_PATTERN = r"\A(BIGINT|DECIMAL\((19|[23]\d),0\))\z"


def parse_calls(
    calls: DataFrame, keep_empty: bool = False, is_rejected: Column | None = None
) -> DataFrame:
    """Explode calls into one row per request, with a 1-based ``item_no``, the seven request fields and ``error``.

    A JSON body is one request, an array of requests, or an object with a ``requests`` array. A CSV body is one
    user ID per line. An unparseable call yields one row with ``item_no`` 0 and the error ``media_type`` or
    ``bad_body``; a malformed request gets ``bad_item``. All columns except ``content_type`` and ``body`` pass through.
    A call with no requests yields no rows, or one row with ``item_no`` 0 and no error if ``keep_empty`` is set.
    Supports streaming DataFrames.

    ``is_rejected`` flags calls that fail regardless of their body. If provided, the first row of each unparseable or
    rejected call retains the original content type and body in ``sent``, for ``get_failed_calls``.

    Bodies with duplicate keys parse only while ``runtime.ALLOW_DUPLICATE_JSON_KEYS`` is enabled. ``build_session``
    enables it; in other sessions, jobs enable it for the duration of the run.
    """
    passthrough_cols = calls.drop("content_type", "body").columns
    media = F.col("media")
    body = F.col("body")
    items = F.col("items")
    call_error = F.when(~media.isin(JSON, CSV), "media_type").when(
        items.isNull(), "bad_body"
    )
    payload_cols = (
        []
        if is_rejected is None
        else [
            F.when(
                call_error.isNotNull() | is_rejected, F.struct("content_type", "body")
            )
        ]
    )
    exploded = (
        calls.withColumn(
            "media", F.coalesce(media_type(F.col("content_type")), F.lit(JSON))
        )
        .withColumn("wrapped", F.when(media == JSON, _parse_with_sentinel(body)))
        .withColumn("document", _unwrap_document(F.col("wrapped"), body))
        .withColumn(
            "items",
            F.when(media == CSV, _parse_line_items(body)).otherwise(
                _extract_json_items(F.col("document"))
            ),
        )
        .select(
            *passthrough_cols,
            *(column.alias("sent") for column in payload_cols),
            call_error.alias("error"),
            items,
        )
        .select("*", F.posexplode_outer(items).alias("place", "item"))
        .filter(F.col("error").isNotNull() | F.col("place").isNotNull() | keep_empty)
    )
    if payload_cols:
        exploded = exploded.withColumn("sent", F.expr("if(place > 0, NULL, sent)"))
        passthrough_cols = [*passthrough_cols, "sent"]

    members = F.col("members")
    item_no = F.coalesce(F.col("place") + 1, F.lit(0)).alias("item_no")
    typed = exploded.withColumn(
        "members", F.col("item").try_cast("map<string, variant>")
    ).select(
        *passthrough_cols,
        item_no,
        "error",
        members,
        *alias_columns(
            {name: parse(members[name]) for name, parse in _FIELD_PARSERS.items()}
        ),
    )
    parse_failures = [
        _is_present(members[name]) & F.col(name).isNull() for name in _FIELD_PARSERS
    ]
    is_malformed = (F.col("item_no") > 0) & F.greatest(
        members.isNull(), *parse_failures
    )
    validated = typed.withColumn(
        "error", F.when(is_malformed, "bad_item").otherwise(F.col("error"))
    )
    fields = [
        F.when(F.col("error").isNull(), F.col(name)).alias(name)
        for name in _FIELD_PARSERS
    ]
    return validated.select(*passthrough_cols, "item_no", *fields, "error")


def get_failed_calls(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the failed calls in ``parse_calls`` output, with their original ``columns`` and their ``error``."""
    return (
        items.filter(F.col("sent").isNotNull())
        .select("*", "sent.*")
        .select(*columns, "error")
    )


def _parse_with_sentinel(body: Column) -> Column:
    """Parse the body as the first element of a two-element array, followed by a sentinel.

    Spark's parser ignores trailing content after a complete value. The sentinel (the body's own MD5, which the
    body cannot contain) is parsed as the second element only if there is no trailing content.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]'))
    ).cast("array<variant>")


def _unwrap_document(wrapped: Column, body: Column) -> Column:
    return F.when(
        (F.size(wrapped) == 2) & (F.get(wrapped, 1).cast("string") == F.md5(body)),
        F.get(wrapped, 0),
    )


def _extract_json_items(document: Column) -> Column:
    members = document.try_cast("map<string, variant>")
    return (
        F.when(members.isNull(), document.try_cast("array<variant>"))
        .when(
            members["requests"].isNotNull(),
            members["requests"].try_cast("array<variant>"),
        )
        .otherwise(F.array(document))
    )


def _parse_line_items(body: Column) -> Column:
    user_ids = F.array_remove(F.transform(F.split(body, r"\R"), strip), "")
    return F.transform(
        user_ids,
        lambda user_id: F.to_variant_object(F.struct(user_id.alias("user_id"))),
    )


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value)


def _parse_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_identifier(value: Column) -> Column:
    return F.coalesce(
        _parse_string(value),
        F.when(
            F.schema_of_variant(value).rlike(_INTEGER_TYPE_PATTERN),
            value.cast("string"),
        ),
    )


def _parse_number(value: Column) -> Column:
    """Parse a finite double from a JSON number or a numeric string."""
    text = value.cast("string")
    number = text.try_cast("double")
    return F.when(text.rlike(_JSON_NUMBER) & (F.abs(number) < float("inf")), number)


def _parse_integer(value: Column) -> Column:
    return _parse_number(value).try_cast("int")


# Parser for each request field. Parsers return null for invalid values.
_FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "user_id": _parse_identifier,
    "top_n": _parse_integer,
    "strategy": _parse_string,
    "diversity_weight": _parse_number,
    "category_filter": _parse_string,
    "price_min": _parse_number,
    "price_max": _parse_number,
}
