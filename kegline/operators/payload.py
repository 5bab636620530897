"""API payloads record by record, with every field as it was sent.

A page is cut into the texts of its fields without building them anew: no
number is rounded, no escape rewritten and no field dropped, whether a schema
knows it or not.  Each text becomes one JSON line with a note of the request
it answers, so it can be read with any schema later on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# White space outside of strings; a string is matched first and kept.
_SPACE = re.compile(r'("(?:[^"\\]|\\.)*+")|[\x20\t\r\n]+')
# Numbers stay text, as only the place where a value ends matters.
_VALUE = json.JSONDecoder(parse_int=str, parse_float=str, strict=False).raw_decode
_KINDS = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
# The field of a landed line that tells where its record comes from.
SOURCE_FIELD = "_fetch"
_SOURCE_NAME = f'"{SOURCE_FIELD}"'
SOURCE_TYPE = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("page", T.IntegerType()),
                            T.StructField("position", T.IntegerType()), T.StructField("bare", T.BooleanType())])

_FIELDS_SCHEMA = "run_stamp string, request_id long, position int, field string, kind string, value string"


def record_texts(body: str) -> Iterator[str]:
    """The elements of a valid JSON array as sent, but without white space between tokens."""
    text, at = _SPACE.sub(r"\1", body), 1
    while text[at] != "]":
        _, end = _VALUE(text, at)
        yield text[at:end]
        at = end + (text[end] == ",")


def texts_of(record: str) -> dict[str, str]:
    """The text of each field of an object's compact text by its name as sent; of a repeated field the last counts."""
    found, at = {}, 1
    while record[at] != "}":
        _, end = _VALUE(record, at)
        _, stop = _VALUE(record, end + 1)
        found[record[at:end]] = record[end + 1:stop]
        at = stop + (record[stop] == ",")
    return found


def fields_of(record: str) -> dict[str, tuple[str, str | None]]:
    """(kind, value) of every field of an object's compact text."""
    found = {}
    for name, text in texts_of(record).items():
        kind = _KINDS.get(text[0], "number")
        found[_VALUE(name, 0)[0]] = kind, _VALUE(text, 0)[0] if kind == "string" else None if kind == "null" else text
    return found


def to_lines(pages: DataFrame) -> DataFrame:
    """(snapshot, value) with one JSON line per record of ``pages`` (run_stamp, request_id, page, body).

    The line has the record's fields as sent and one more at its end, which
    takes the place of one of that name.  A record that is no object becomes
    the field ``_value`` of one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stamp, request, page, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = []
                for i, record in enumerate(record_texts(body)):
                    bare = not record.startswith("{")
                    fields = {'"_value"': record} if bare else texts_of(record)
                    fields.pop(_SOURCE_NAME, None)
                    fields[_SOURCE_NAME] = json.dumps({"request_id": request, "page": page, "position": i, "bare": bare})
                    lines.append("{" + ",".join(f"{name}:{text}" for name, text in fields.items()) + "}")
                yield pa.RecordBatch.from_arrays([pa.array([stamp] * len(lines), pa.string()), pa.array(lines, pa.string())], ["snapshot", "value"])

    return pages.select("run_stamp", "request_id", "page", "body").mapInArrow(cut, "snapshot string, value string")


def sent_fields(lines: DataFrame) -> DataFrame:
    """(run_stamp, request_id, position, field, kind, value) of every field of landed lines (snapshot, value).

    ``value`` is the exact text of a string, null for null, and else the JSON
    text.  A record that is no object gives one row without a field name.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for stamp, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fields = fields_of(_SPACE.sub(r"\1", line))
                source = json.loads(fields.pop(SOURCE_FIELD)[1])
                if source["bare"]:
                    fields = {None: fields["_value"]}
                out += ((stamp, source["request_id"], source["position"], name, kind, value) for name, (kind, value) in fields.items())
            columns = list(zip(*out, strict=True)) or [()] * 6
            # Half of a surrogate pair is valid in JSON but in no text.
            columns[3:] = [[None if v is None else v.encode("utf-8", "replace").decode() for v in c] for c in columns[3:]]
            kinds = [pa.string(), pa.int64(), pa.int32(), *[pa.string()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["run_stamp", "request_id", "position", "field", "kind", "value"])

    return lines.mapInArrow(read, _FIELDS_SCHEMA)
