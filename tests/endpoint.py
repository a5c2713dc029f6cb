"""Synthetic endpoint calls for tests, and a reference parser built on Python's ``json`` module."""

import json
import math
import re

import pyarrow as pa

from softrec.sources.schemas import REQUEST_FIELDS
from tests import shop

JSON_BODIES = [
    None,
    "",
    "null",
    "7",
    '"[1]"',
    "{}",
    "[]",
    '{"requests": []}',
    '{"requests": null}',
    '{"requests": {"user_id": "once"}}',
    '{"requests": "[]", "user_id": "once"}',
    '{"user_id": "once"} trailing',
    '{"user_id": "once"}, {"user_id": "once"}',
    '{"user_id": "once"}]',
    "{'user_id': 'once'}",
    '{"user_id": "once", "top_n": NaN}',
    '\n {"user_id": "first", "user_id": "once", "Top_N": 1, "context": {"user_id": 3}} \n',
    '[{"user_id": 42}, {"user_id": 123456789012345678901234}, {"user_id": 4.0}, {"user_id": true}, {"user_id": ["a"]}]',
    '[null, 1, "once", "{}", [], {"requests": [{"user_id": "once"}]}, {"user_id": null}, {"user_id": ""}]',
    json.dumps(
        [
            {"user_id": "once", "top_n": n}
            for n in (2.9, -0.9, "3", "2e0", "+3", " 3", "03", 2**31, True)
        ]
    ),
    json.dumps(
        [
            {"user_id": "0042", name: value}
            for name in REQUEST_FIELDS
            for value in (None, "", 1, "1.5", {}, -2)
        ]
    ),
    '{"requests": [{"user_id": "once", "price_max": 1e999}, {"user_id": "once", "price_min": "1e999"}]}',
    json.dumps(
        {
            "user_id": 'a,"b" ',
            "category_filter": "FASTENERS\t",
            "strategy": "contrary",
            "price_max": 1e7,
        }
    ),
    json.dumps(
        [
            {"user_id": "owns-all"},
            {"user_id": "line\nbreak", "price_min": 50, "price_max": "50"},
        ]
    ),
]
USER_LIST_BODIES = [None, "", " \r\n", "once", "\tonce \r\n\r\n0042\nuser_id\n"]


def with_edge_case_calls(sample: pa.Table) -> pa.Table:
    calls = [
        *(
            (None, accept, body)
            for body in JSON_BODIES
            for accept in ("*/*", " Text/CSV ; q=1")
        ),
        *(("TEXT/csv; charset=utf-8", None, body) for body in USER_LIST_BODIES),
        ("", "", "{}"),
        ("text/plain", "text/html", None),
        ("application/json", "text/html", "{"),
        ("application/json", "text/html", '{"user_id": "once"}'),
    ]
    rows = [
        {
            "call_id": 900_000 + i,
            "called_at": shop.MARCH,
            "content_type": content_type,
            "accept": accept,
            "body": body,
        }
        for i, (content_type, accept, body) in enumerate(calls)
    ]
    return pa.concat_tables(
        [
            shop.create_table_like(sample, rows[30:]),
            sample,
            shop.create_table_like(sample, rows),
        ]
    )


def deduplicate_calls(calls: pa.Table) -> list[dict]:
    return list({call["call_id"]: call for call in calls.to_pylist()}.values())


def parse_call_items(call: dict) -> list[dict]:
    def make_row(item_no: int, error: str | None, **fields) -> dict:
        fields = dict.fromkeys(REQUEST_FIELDS) | fields
        return {
            "call_id": call["call_id"],
            "item_no": item_no,
            **fields,
            "error": error,
        }

    content_type = (
        "application/json"
        if call["content_type"] is None
        else media_type(call["content_type"])
    )
    if content_type not in ("application/json", "text/csv"):
        return [make_row(0, "media_type")]
    items = _parse_body(content_type, call["body"])
    if not isinstance(items, list):
        return [make_row(0, "bad_body")]
    rows = []
    for item_no, item in enumerate(items, 1):
        try:
            rows.append(
                make_row(
                    item_no,
                    None,
                    **{
                        name: _parse_field(name, item.get(name))
                        for name in REQUEST_FIELDS
                    },
                )
            )
        except (AttributeError, ValueError):
            rows.append(make_row(item_no, "bad_item"))
    return rows


def media_type(header: str) -> str:
    return header.partition(";")[0].strip().lower()


def _parse_body(content_type: str, body: str | None):
    if body is None:
        return None
    if content_type == "text/csv":
        return [
            {"user_id": user_id}
            for user_id in map(str.strip, body.split("\n"))
            if user_id
        ]
    try:
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    if isinstance(payload, dict):
        return payload["requests"] if "requests" in payload else [payload]
    return payload


def _parse_field(name: str, value):
    data_type = REQUEST_FIELDS[name]
    if value is None or (data_type == "string" and type(value) is str):
        return value
    if name == "user_id" and type(value) is int:
        return str(value)
    if data_type != "string" and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", str(value)
    ):
        number = float(value)
        if data_type == "double" and math.isfinite(number):
            return number
        if data_type == "int" and -(2**31) - 1 < number < 2**31:
            return int(number)
    raise ValueError(name)
