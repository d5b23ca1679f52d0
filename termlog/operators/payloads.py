"""What JSON payloads of unknown shape contain."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.functions.keys import decode_row_key, decode_utf8

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def _not_json(constant: str) -> None:
    raise ValueError(constant)


# Numbers are only recognised, never converted, so they may have any length.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_not_json)


def members(payload: str) -> Iterator[tuple[str, str]]:
    """(JSON Pointer, kind) of every member of the JSON object that a text starts with.

    Nested objects are followed, arrays are not. Text after the object is ignored and
    a repeated member keeps its last value. Nothing comes from a text that starts with
    no complete object, or with one nested too deep to read (about a thousand levels).
    """
    text = payload.lstrip(" \t\n\r")
    if not text.startswith("{"):
        return
    try:
        open_objects = [("", _DECODER.raw_decode(text)[0])]
    except (ValueError, RecursionError):
        return
    while open_objects:
        above, parent = open_objects.pop()
        for name, value in parent.items():
            # half a surrogate pair is no character
            name = name.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
            path = f"{above}/{name.replace('~', '~0').replace('/', '~1')}"
            yield path, KINDS.get(type(value), "number")
            if isinstance(value, dict):
                open_objects.append((path, value))


def field_inventory(newest: DataFrame, held: int = 100_000) -> DataFrame:
    """(qualifier, path, kind, events, first_ms, last_ms) over cells (rowkey, qualifier, value).

    Tasks count members as they read and send on one row per member; at most `held`
    of them are kept at a time, as names of members may be data too. The times are
    those of valid row keys.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str, str], list] = {}

        def counted() -> pa.RecordBatch:
            columns = [*zip(*found)] + [*zip(*found.values())]
            kinds = [pa.string()] * 3 + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["qualifier", "path", "kind", "events", "first_ms", "last_ms"]
            )

        for batch in batches:
            for qualifier, key_ms, payload in zip(*(column.to_pylist() for column in batch.columns)):
                for path, kind in set(members(payload)):
                    seen = found.setdefault((qualifier, path, kind), [0, None, None])
                    seen[0] += 1
                    if key_ms is not None:
                        seen[1] = key_ms if seen[1] is None else min(seen[1], key_ms)
                        seen[2] = key_ms if seen[2] is None else max(seen[2], key_ms)
                if len(found) >= held:
                    yield counted()
                    found.clear()
        if found:
            yield counted()

    payloads = newest.where(F.length("value") > 0).select(
        "qualifier", decode_row_key("rowkey")["key_ms"].alias("key_ms"), decode_utf8("value").alias("payload")
    )
    shape = "qualifier string, path string, kind string, events long, first_ms long, last_ms long"
    return payloads.mapInArrow(count, shape).groupBy("qualifier", "path", "kind").agg(
        F.sum("events").alias("events"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
