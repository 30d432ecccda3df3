"""Tests for parsing sheets, responses and ID lists. All malformed inputs are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from canvass.operators.exclusions import parse_id_lists
from canvass.plans.candidates import response_validation
from canvass.plans.worklists import sheet_to_worklist, sheet_validation
from canvass.sources.store import StoredTable
from tests.compare import to_sorted_tuples
from tests.samples import HEADER, at, listing, sheet


def make_export_rows(*bodies):
    return [(i, "s", at("2024-01-01"), body) for i, body in enumerate(bodies)]


def test_sheet_validation_reports_first_error(spark, make_tables):
    def make_error_row(status):
        return status, (), None, None, None

    cases = {
        None: make_error_row("bad_json"),
        "[]": make_error_row("bad_json"),
        sheet() + " trailing": make_error_row("bad_json"),
        sheet() + ",1]": make_error_row("bad_json"),
        "{'values': []}": make_error_row("bad_json"),
        '{"values": "[[]]"}': make_error_row("bad_json"),
        '{"values": [["global_id"], null]}': make_error_row("bad_json"),
        '{"Values": [["global_id"]]}': make_error_row("no_values"),
        '{"values": null}': make_error_row("no_values"),
        '{"values": [[]], "values": []}': make_error_row("no_values"),
        sheet([], header=["name", "Global_ID", "sent_by "]): (
            "missing_column",
            ("global_id", "sent_by", "additional_cc"),
            None,
            None,
            None,
        ),
        sheet(["J1"], [], []): ("short_row", (), 2, None, None),
        sheet(): ("ok", (), None, 0, 0),
        sheet(["J1"], [""], ["J1"], [" J1"]): ("ok", (), None, 4, 3),
    }
    result_df = sheet_validation(
        spark, make_tables(sheet_exports=make_export_rows(*cases))
    )
    assert [row[1:] for row in to_sorted_tuples(result_df)] == list(cases.values())


def test_worklist_keeps_last_duplicate_row_and_quarantines_invalid_exports(
    spark, make_tables, output
):
    rows = ["first", "J1", "a", "second", "c"], ["x", " J2"], ["", "J1", "b"]
    valid_sheet = sheet(*rows, header=["name", *HEADER])
    invalid_sheet = sheet(["J3"], [])
    result_df = sheet_to_worklist(
        spark,
        make_tables(sheet_exports=make_export_rows(valid_sheet, invalid_sheet)),
        output,
    )
    assert to_sorted_tuples(result_df) == [
        (0, " J2", 2, "", "x", ""),
        (0, "J1", 1, "b", "", ""),
    ]
    rejected_df = StoredTable(spark, f"{output}/rejected_exports").read()
    assert to_sorted_tuples(
        rejected_df.select("export_id", "fetched_at", "body", "reason")
    ) == [(1, at("2024-01-01"), invalid_sheet, "row 2 ends before global_id")]


def test_response_validation_returns_candidates_or_first_error(spark, make_tables):
    def make_body(*raw_ids):
        entries = ",".join(f'{{"global_id": {raw_id}}}' for raw_id in raw_ids)
        return f'{{"recommended_users": [{entries}]}}'

    cases = [
        (None, listing("a"), "no_reply", None),
        (400, listing("a"), "http_error", None),
        (200, "", "bad_json", None),
        (200, listing("a") + "<html>", "bad_json", None),
        (200, listing("a")[:-1], "bad_json", None),
        (200, '{"recommended_users": [],}', "bad_json", None),
        (200, "null", "not_object", None),
        (200, json.dumps(listing("a")), "not_object", None),
        (200, '{"recommended_users": null}', "bad_list", None),
        (200, '{"recommended_users": {}}', "bad_list", None),
        (200, '{"recommended_users": [{"global_id": "a"}, null]}', "bad_element", None),
        (399, '{"Recommended_Users": 1}', "ok", ()),
        (200, listing(None, "", 0, 0.0, -0.0, False, [], {}), "ok", ()),
        (
            200,
            listing("0", "false", " ", "null", "0"),
            "ok",
            ("0", "false", " ", "null", "0"),
        ),
        (
            200,
            listing("0", 0, 7, True, 'é"😀', "[]"),
            "ok",
            ("0", "7", "true", 'é"😀', "[]"),
        ),
        (200, make_body("1.0", "9" * 45, "0e3"), "ok", ("1.0", "9" * 45)),
        (200, make_body('{"b": [1, 2], "a": null}'), "ok", ('{"b":[1,2],"a":null}',)),
        (200, make_body('"first", "global_id": "last"'), "ok", ("last",)),
        (200, "\n " + make_body(r'"U\/1"') + "\r\n", "ok", ("U/1",)),
    ]
    responses = [(f"J{i:02d}", *case[:2], None) for i, case in enumerate(cases)]
    result_df = response_validation(spark, make_tables(responses=responses))
    assert [row[1:3] for row in to_sorted_tuples(result_df)] == [
        case[2:] for case in cases
    ]


def test_oversized_json_is_parsed_when_valid_and_rejected_when_malformed(
    spark, make_tables
):
    long_text = f'"{"x" * 21_000_000}"'
    deep_array = "[" * 30_000 + "]" * 30_000
    valid = [
        f'"a": {long_text}',
        f'"a": {"9" * 5_000}',
        f'"{"k" * 60_000}": 1',
        f'"a": {deep_array}',
    ]
    valid += ['"a": "]}\\"", "a": 2']
    malformed = [
        f'"a": {deep_array[:-1]}',
        f'"a": {deep_array.replace("[]", "[,]")}',
        f'{valid[1]}, "b": NaN',
    ]
    statuses = ["ok"] * len(valid) + ["bad_json"] * len(malformed)

    def with_extra_fields(body):
        return [f"{body[:-1]}, {extra}}}" for extra in valid + malformed]

    bodies = with_extra_fields(listing("a", 0.0, 1.5, {"b": [None, "é"]}))
    input_dir = make_tables(
        sheet_exports=make_export_rows(
            *with_extra_fields(sheet(["J1"])), sheet(["J1", "", "", "", long_text])
        ),
        responses=[(f"J{i}", 200, body, None) for i, body in enumerate(bodies)],
    )
    assert [
        (row[1], row[5]) for row in to_sorted_tuples(sheet_validation(spark, input_dir))
    ] == [(status, 1 if status == "ok" else None) for status in [*statuses, "ok"]]
    expected_ids = ("a", "1.5", '{"b":[null,"é"]}')
    assert [
        row[1:3] for row in to_sorted_tuples(response_validation(spark, input_dir))
    ] == [(status, expected_ids if status == "ok" else None) for status in statuses]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_id_serialization_is_independent_of_other_fields(spark, make_tables):
    nested_id = "[" * 450 + '{"a":1.50,"b":["x",[]]}' + "]" * 450
    ids = (
        "1e2",
        "1.10",
        "12345678901234567890.5",
        "1e-400",
        nested_id,
        f"[{nested_id},2,{nested_id[1:-1]}]",
    )
    bodies = [
        f'{{"recommended_users": [{{"global_id": {id_.replace(",", " , ")}}}]{extra}}}'
        for extra in ("", f', "unrelated": {"9" * 1_001}')
        for id_ in ids
    ]
    responses = [(f"J{i:02d}", 200, body, None) for i, body in enumerate(bodies)]
    result_df = response_validation(spark, make_tables(responses=responses))
    assert [row[2] for row in to_sorted_tuples(result_df)] == [
        (id_,) for id_ in ids * 2
    ]


def test_id_lists_round_trip(spark):
    ids = ["a b", "c,d", 'e"f', "[g]", "h\\", "'i'", "用", "", "a b"]
    payloads = [
        json.dumps(ids, indent=2),
        json.dumps(ids, ensure_ascii=False),
        "[]",
        "",
        None,
    ]
    parsed_df = parse_id_lists(
        spark.createDataFrame(enumerate(payloads), "n int, text string"), "text"
    )
    assert [row[1:] for row in to_sorted_tuples(parsed_df)] == [(tuple(ids), 9)] * 2 + [
        ((), 0)
    ] * 3


@pytest.mark.parametrize("text", ["a, b", '["a"] x', "null", "{}"])
def test_parse_id_lists_rejects_non_array_input(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    with pytest.raises(PySparkException, match="id list is not a JSON array"):
        parse_id_lists(df, "text").collect()
