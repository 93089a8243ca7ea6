"""Decode stored API responses into records.

A layout specifies where a feed's records are in the body and which fields to read. Every field
is decoded as a string and cast later, so an unexpected value never changes a column's type.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    isnull,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gaugeworks.functions.numbers import parse_double
from gaugeworks.schemas import RESPONSE_COLUMNS

# Result of parsing a response: either a failure reason, or its records and pagination metadata.
DECODED_FIELDS = ("fault", "records", "total_count", "page_size")

_PAGINATION_PATHS = ("response.body.totalCount", "response.body.numOfRows")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Randomized so that a response body cannot spoof the sentinel.
_SENTINEL_KEY = f"seal_{uuid4().hex}"
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_STRING_MARKER = "~"


@dataclass(frozen=True)
class JsonLayout:
    """JSON records at a dotted ``path``, as either an array of objects or a single object."""

    path: str
    fields: tuple[str, ...]

    def decoded(self) -> Column:
        """Parse the body into a ``DECODED_FIELDS`` struct. ``records`` may contain nulls."""
        return _decode_json(col("body"), self.path, _string_schema(self.fields))


@dataclass(frozen=True)
class XmlLayout:
    """XML records in elements named ``tag``, at any depth, with one child element per field."""

    tag: str
    fields: tuple[str, ...]
    content_type: str = "application/xml"

    def decoded(self) -> Column:
        """Parse the body into a ``DECODED_FIELDS`` struct.

        This needs a Python UDF: ``from_xml`` only reads fixed paths and ignores text after the
        root element, while ``xpath`` fails the whole task on one malformed body.
        """
        tag, fields = self.tag, self.fields
        arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

        def parse(body: str) -> list[tuple] | None:
            try:
                elements = ElementTree.fromstring(body).iter(tag)
            except ElementTree.ParseError:
                return None
            return [tuple(map(element.findtext, fields)) for element in elements]

        def parse_xml_batch(bodies: pa.Array) -> pa.Array:
            return pa.array(
                [parse(b) if b else None for b in bodies.to_pylist()], arrow_type
            )

        fault = _http_fault().when(
            ~col("content_type").eqNullSafe(self.content_type), "not_xml"
        )
        parse_udf = arrow_udf(parse_xml_batch, ArrayType(_string_schema(fields)))
        return _evaluate_once(
            parse_udf(when(fault.isNull(), col("body"))),
            lambda records: _decode_result(
                fault.when(records.isNull(), "malformed"), records
            ),
        )


Layout = JsonLayout | XmlLayout


def decode(responses: DataFrame, layout: Layout) -> DataFrame:
    """Add the ``DECODED_FIELDS`` columns, parsing each body once however many are used."""
    return responses.select("*", inline(array(layout.decoded())))


def read_records(responses: DataFrame, layout: Layout) -> DataFrame:
    """Explode valid responses into one row per record: request columns, then layout fields.

    Missing, null and empty fields become null. Failed and empty responses produce no rows.
    Responses already processed by :func:`decode` are not parsed again.
    """
    request_cols = [
        name
        for name in responses.columns
        if name not in RESPONSE_COLUMNS + DECODED_FIELDS
    ]
    if "records" not in responses.columns:
        responses = responses.filter("http_status = 200")
        records = layout.decoded()["records"]
    else:
        records = col("records")
    return (
        responses.withColumn("record", explode(records))
        .filter("record IS NOT NULL")
        .selectExpr(
            *request_cols,
            *(f"nullif(record.`{f}`, '') AS `{f}`" for f in layout.fields),
        )
    )


def explode_record_fields(responses: DataFrame, layout: JsonLayout) -> DataFrame:
    """Return one row per field of each record, including fields the layout does not list.

    The columns are ``run_utc``, ``field``, ``position`` and the value's ``kind`` (text, null or
    other). Duplicate keys keep their last value. An empty record produces one row of nulls.
    """
    record_type = MapType(StringType(), StringType())
    records = _decode_json(
        _add_string_markers("body"), _add_path_markers(layout.path), record_type
    )["records"]
    deduped_entries_sql = """
        if(size(array_distinct(map_keys(r))) = size(r), map_entries(r), filter(map_entries(r),
            (entry, i) -> NOT array_contains(slice(map_keys(r), i + 2, size(r)), entry.key)))"""
    return (
        responses.select("run_utc", explode(records).alias("r"))
        .filter("r IS NOT NULL")
        .selectExpr(
            "run_utc", f"posexplode_outer({deduped_entries_sql}) AS (position, entry)"
        )
        .selectExpr(
            "run_utc",
            "substr(entry.key, 2) AS field",
            "position",
            f"CASE WHEN startswith(entry.value, '{_STRING_MARKER}') THEN 'text'"
            " WHEN entry.value IS NULL THEN 'null' ELSE 'other' END AS kind",
        )
    )


def narrow_layout(layout: Layout, field: str | None = None) -> Layout:
    """Return the layout pruned to a single field, to avoid decoding unused ones."""
    return replace(layout, fields=(field or layout.fields[0],))


def is_valid_reply(layout: Layout) -> Column:
    """Check that a response has status 200 and a well-formed body, with or without records."""
    return narrow_layout(layout).decoded()["fault"].isNull()


def decoded_record_count(records: Column) -> Column:
    """Count the non-null decoded ``records``, returning 0 for a failed response."""
    non_null_records = F.filter(records, lambda record: record.isNotNull())
    return coalesce(array_size(non_null_records), lit(0)).cast("bigint")


def record_count(layout: Layout) -> Column:
    """Count the records in a response, returning 0 if it failed."""
    return decoded_record_count(narrow_layout(layout).decoded()["records"])


def rejection_reason(layout: Layout) -> Column:
    """Return the reason a response has no records, or null if it has any."""
    return _evaluate_once(
        narrow_layout(layout).decoded(),
        lambda decoded: coalesce(
            decoded["fault"],
            when(decoded_record_count(decoded["records"]) == 0, "empty"),
        ),
    )


def page_count(layout: Layout) -> Column:
    """Return the page count from a response's pagination metadata, or null if it failed.

    Defaults to 1 unless the total count and page size are both positive.
    """

    def count_pages(decoded: Column) -> Column:
        total = parse_double(decoded["total_count"])
        size = parse_double(decoded["page_size"])
        pages = when((total > 0) & (size > 0), ceil(total / size).try_cast("int"))
        return when(decoded["fault"].isNull(), coalesce(pages, lit(1)))

    return _evaluate_once(narrow_layout(layout).decoded(), count_pages)


def _decode_json(body: Column, path: str, record_type: DataType) -> Column:
    pagination_types = dict.fromkeys(_PAGINATION_PATHS, StringType())

    def build_result(records: Column, root: Column) -> Column:
        return _decode_result(
            None,
            records,
            *(_get_nested_field(root, field_path) for field_path in _PAGINATION_PATHS),
        )

    # Fast path: nearly every response holds an array of objects, validated and parsed in one pass.
    fast_path = _parse_strict_json(
        body,
        _nested_schema({path: ArrayType(record_type), **pagination_types}),
        lambda root: build_result(_get_nested_field(root, path), root),
    )
    objects = _extract_objects(body, path, record_type)
    pagination = from_json(body, _nested_schema(pagination_types))
    fallback = _parse_strict_json(
        body,
        StringType(),
        lambda _: _evaluate_once(pagination, partial(build_result, objects)),
    )
    parsed = when(col("http_status") == 200, coalesce(fast_path, fallback))
    return coalesce(parsed, _decode_result(_http_fault().otherwise("malformed")))


def _extract_objects(body: Column, path: str, record_type: DataType) -> Column:
    """Extract the single object or array of objects at ``path``, dropping non-object values."""
    marked_path = _add_path_markers(path)
    node = _get_nested_field(
        from_json(
            _add_string_markers(body), _nested_schema({marked_path: StringType()})
        ),
        marked_path,
    )
    entries = _evaluate_once(
        node,
        lambda text: when(
            text.startswith("["), from_json(text, "array<string>")
        ).otherwise(array(text)),
    )
    objects = F.filter(entries, lambda text: text.startswith("{"))
    return transform(
        objects, lambda text: from_json(_strip_string_markers(text), record_type)
    )


def _add_string_markers(body: Column | str) -> Column:
    """Prefix every JSON string, including keys, with a marker.

    Spark makes strings indistinguishable from other values when reading them as ``StringType``.
    The variant type preserves the difference, but rejects any body with a duplicate key.
    """
    return regexp_replace(body, f'"{_STRING_CONTENT_PATTERN}"', f'"{_STRING_MARKER}$1"')


def _strip_string_markers(text: Column) -> Column:
    return regexp_replace(text, f'"{_STRING_MARKER}{_STRING_CONTENT_PATTERN}"', '"$1"')


def _add_path_markers(path: str) -> str:
    return ".".join(_STRING_MARKER + segment for segment in path.split("."))


def _decode_result(
    fault: Column | None,
    records: Column | None = None,
    total_count: Column | None = None,
    page_size: Column | None = None,
) -> Column:
    fault, *pagination = (
        lit(text).cast("string") for text in (fault, total_count, page_size)
    )
    values = fault, lit(records), *pagination
    return struct(*(value.alias(name) for value, name in zip(values, DECODED_FIELDS)))


def _http_fault() -> Column:
    status = col("http_status")
    return when(status.isNull(), "no_answer").when(status != 200, "http_error")


def _string_schema(fields: tuple[str, ...]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields])


def _nested_schema(types_by_path: Mapping[str, DataType]) -> StructType:
    """Build a nested struct schema from a mapping of dotted paths to types."""
    children: dict[str, dict[str, DataType]] = defaultdict(dict)
    for path, data_type in types_by_path.items():
        name, _, rest = path.partition(".")
        children[name][rest] = data_type
    return StructType(
        [
            StructField(name, subtree[""] if "" in subtree else _nested_schema(subtree))
            for name, subtree in children.items()
        ]
    )


def _get_nested_field(value: Column, path: str) -> Column:
    for segment in path.split("."):
        value = value[segment]
    return value


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` through a single-element array so that ``value`` is evaluated only once."""
    return get(transform(array(value), func), 0)


def _parse_strict_json(
    text: Column,
    data_type: StructType | StringType,
    extract: Callable[[Column], Column],
) -> Column:
    """Strictly parse ``text`` as ``data_type`` and apply ``extract``; return null on any error.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array and followed by a sentinel, which is the second element only if
    the text is exactly one complete value.
    """
    sentinel = f'{{"{_SENTINEL_KEY}":true}}'
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type, StructField(_SENTINEL_KEY, BooleanType())])
        if is_struct
        else data_type
    )
    wrapper_schema = (
        StructType().add(_SENTINEL_KEY, ArrayType(element_type)).add("damage", "string")
    )
    wrapped = concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{sentinel}]}}"))

    def extract_if_valid(parsed: Column) -> Column:
        value = get(parsed[_SENTINEL_KEY], 0)
        second = get(parsed[_SENTINEL_KEY], 1)
        has_sentinel = second[_SENTINEL_KEY] if is_struct else second == sentinel
        return when(has_sentinel & isnull(parsed["damage"]), extract(value))

    return _evaluate_once(
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), extract_if_valid
    )
