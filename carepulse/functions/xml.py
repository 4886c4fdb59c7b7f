"""Parsing of archived feed responses.

Each archived response body is one XML document.  ``parse_body`` reads it
once and returns what every feed job needs: whether it is well formed, the
root element name, whether the root has a ``body`` child, the result code,
the declared total count, and every ``item`` element (at any depth, in
document order) as a map from child name to text.

Text is the element's full string value with entities decoded and white
space kept; an empty element gives ''.  When a child name repeats inside an
item, the first child wins.  A body that is not well-formed XML reports
``well_formed = false`` and no items.

Spark's XML functions either need a fixed envelope (``from_xml``) or fail the
whole task on a malformed document (``xpath``); archived responses include
truncated bodies and HTML error pages, so this one step is a vectorised
Python function over Arrow batches.  It parses a batch in small parts, as
parsed items take many times the memory of their text.  Everything downstream (choosing pages,
exploding items, decoding, joins) is Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Characters of response bodies that are held parsed at once.
PART_CHARS = 1 << 20

PARSED_BODY = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("root", T.StringType()),
        T.StructField("has_body", T.BooleanType()),
        T.StructField("result_code", T.StringType()),
        T.StructField("total_count", T.StringType()),
        T.StructField("items", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)


def _text(elem) -> str:
    return "".join(elem.itertext())


def _fields(item) -> dict:
    out = {}
    for child in item:
        if isinstance(child.tag, str) and child.tag not in out:
            out[child.tag] = _text(child)
    return out


def parse_document(body: str | None) -> dict:
    """Parse one response body (see module doc); ``None`` body gives NULLs."""
    if body is None:
        return {"well_formed": None, "root": None, "has_body": None,
                "result_code": None, "total_count": None, "items": None}
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return {"well_formed": False, "root": None, "has_body": None,
                "result_code": None, "total_count": None, "items": []}
    code = root.find("header/resultCode")
    total = root.find("body/totalCount")
    return {
        "well_formed": True,
        "root": root.tag,
        "has_body": root.find("body") is not None,
        "result_code": None if code is None else _text(code),
        "total_count": None if total is None else _text(total),
        "items": [_fields(item) for item in root.iter("item")],
    }


def parse_in_parts(batches: Iterator[pa.Array], part_chars: int = PART_CHARS) -> Iterator[pa.Array]:
    """The parsed bodies in order; a part ends once its bodies reach ``part_chars``."""
    parsed_type = to_arrow_type(PARSED_BODY)
    for bodies in batches:
        part, chars = [], 0
        for value in bodies:
            body = value.as_py()
            part.append(parse_document(body))
            chars += len(body or "")
            if chars >= part_chars:
                yield pa.array(part, parsed_type)
                part, chars = [], 0
        if part:
            yield pa.array(part, parsed_type)


@F.arrow_udf(PARSED_BODY)
def _parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return parse_in_parts(batches)


# Column function: parse each body of an Arrow batch.  Declared
# non-deterministic only so that the optimizer never copies the call into
# two operators (a pushed-down filter and a later projection would each
# parse every body); the result is a pure function of the body.
parse_body = _parse.asNondeterministic()
