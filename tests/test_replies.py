"""Tests for decoding response bodies. All bodies are synthetic and many are intentionally malformed."""

from gaugeworks.sources.replies import (
    JsonLayout,
    XmlLayout,
    read_records,
    record_count,
    rejection_reason,
)
from tests.building import make_df

JSON_LAYOUT = JsonLayout("a.b", ("x", "y"))
XML_LAYOUT = XmlLayout("item", ("x", "y"))
REPLY_SCHEMA = "id int, body string, http_status int, content_type string"


def assert_decode_results(spark, layout, cases):
    """Check each case: (body, [status, [content type,]] expected records or rejection reason)."""
    defaults = (200, "application/xml")
    rows = [
        (case_id, *case[:-1], *defaults[len(case) - 2 :])
        for case_id, case in enumerate(cases)
    ]
    responses_df = make_df(spark, REPLY_SCHEMA, rows)
    records = read_records(responses_df, layout).collect()
    results = responses_df.select(
        "id", rejection_reason(layout), record_count(layout)
    ).collect()
    for case_id, reason, count in results:
        parsed_records = [
            (record.x, record.y) for record in records if record.id == case_id
        ]
        assert (reason or parsed_records) == cases[case_id][-1], cases[case_id]
        assert count == len(parsed_records)
        assert bool(reason) != bool(parsed_records)


def test_json_records_are_parsed_from_array_or_single_object(spark):
    cases = [
        (
            '{"a":{"b":[{"x":"1","y":" s "},{"y":2,"z":3,"x":""}]}}',
            [("1", " s "), (None, "2")],
        ),
        ('{"a":{"b":{"x":"\\uc11c\\"","y":null}}}', [('서"', None)]),
        (
            '{"a":{"b":[{"x":"1"},3,null,"t",[{"x":"9"}],{}]}}',
            [("1", None), (None, None)],
        ),
        ('{"a":{"b":[null,{"X":"other case","x":"1"}]}}', [("1", None)]),
        (' \n{"a":{"b":[{"x":"1"}]}}\n', [("1", None)]),
        (
            '{"k":1,"k":2,"a":{"b":[3,"{}",{"x":"~1\\\\","y":1,"y":2}]}}',
            [("~1\\", "2")],
        ),
    ]
    assert_decode_results(spark, JSON_LAYOUT, cases)


def test_valid_json_without_records_is_rejected_as_empty(spark):
    bodies = [
        '{"a":""}',
        '{"a":{"b":""}}',
        '{"a":{"b":[]}}',
        '{"a":{"b":null}}',
        "{}",
        "null",
    ]
    bodies += [
        '{"a":{"b":[1]}}',
        '[{"a":{"b":[{"x":"1"}]}}]',
        '{"a":{"b":"{\\"x\\":1}"}}',
    ]
    assert_decode_results(spark, JSON_LAYOUT, [(body, "empty") for body in bodies])


def test_json_body_must_be_single_well_formed_value(spark):
    valid_body = '{"a":{"b":[{"x":"1"}]}}'
    bodies = [
        None,
        "",
        " ",
        "<html/>",
        valid_body + " x",
        valid_body * 2,
        valid_body + "}",
        valid_body + ',"c":1',
    ]
    bodies += [
        valid_body.replace('"', "'"),
        valid_body.replace('"1"', "NaN"),
        valid_body.replace('"1"', "01"),
    ]
    bodies += [
        f"{valid_body},{valid_body}",
        valid_body + ",",
        valid_body + '],"complete":true}',
        f'{valid_body}],"c":[1',
    ]
    bodies += [valid_body[:length] for length in range(1, len(valid_body))]
    assert_decode_results(spark, JSON_LAYOUT, [(body, "malformed") for body in bodies])


def test_http_status_takes_precedence_over_body(spark):
    body = '{"a":{"b":[{"x":"1"}]}}'
    assert_decode_results(
        spark, JSON_LAYOUT, [(body, 503, "http_error"), (body, None, "no_answer")]
    )


def test_xml_items_are_found_at_any_depth(spark):
    cases = [
        (
            "<r><item><x>1</x><y/></item><item><y> 2 </y></item></r>",
            [("1", None), (None, " 2 ")],
        ),
        (
            '<r><a><b><c><item k="v"><x><![CDATA[5]]></x></item></c></b></a></r>',
            [("5", None)],
        ),
        (
            "<r><item><x>1</x><item><x>2</x></item></item></r>",
            [("1", None), ("2", None)],
        ),
        (
            '<?xml version="1.0" encoding="EUC-KR"?><r><item><x>가</x></item></r>',
            [("가", None)],
        ),
        ("<r><item/></r>", [(None, None)]),
        ("<r><items/><!-- <item><x>1</x></item> --></r>", "empty"),
    ]
    assert_decode_results(spark, XML_LAYOUT, cases)


def test_xml_must_be_well_formed_and_have_expected_content_type(spark):
    valid_body = "<r><item><x>1</x></item></r>"
    malformed_bodies = [
        None,
        "",
        "text",
        valid_body[:-1],
        valid_body + "x",
        valid_body * 2,
        "<r>&unknown;</r>",
    ]
    cases = [(body, "malformed") for body in malformed_bodies]
    cases += [
        (valid_body, 200, content_type, "not_xml")
        for content_type in (None, "text/xml", "application/xml; a=b")
    ]
    assert_decode_results(
        spark, XML_LAYOUT, [*cases, (valid_body, 500, None, "http_error")]
    )
