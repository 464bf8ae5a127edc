import json
from datetime import date, datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.types import StructType

from tallyworks.sources import exports
from tallyworks.sources.documents import append_documents, read_documents
from tallyworks.sources.files import (
    read_csv,
    read_csv_text,
    read_json_records,
    read_numbers,
)
from tests.awkward_tables import TEXTS
from tests.support import LINE_BREAKS, assert_rows, make_df, write_csv, write_file


@pytest.mark.parametrize(
    "endings", [["\n"], ["\r\n"], ["\r\n", "\n", "\r\n"]], ids=["LF", "CRLF", "both"]
)
def test_csv_text_round_trips_exactly(spark, tmp_path, endings):
    rows = [
        (text, str(index), text)
        for index, text in enumerate([*TEXTS, *LINE_BREAKS])
        if text
    ]
    for index, ending in enumerate(endings):
        write_csv(
            tmp_path / f"part [{index}] 5%.csv",
            [("first", "n", "last"), *rows, ("", "", "")],
            ending,
        )
    assert_rows(
        read_csv_text(spark, str(tmp_path)), [*rows, (None, None, None)] * len(endings)
    )


def test_csv_columns_are_matched_by_name_or_inferred(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "﻿b,a,c\r\n1,NA,x\r\nnan,2.5, y\r\n")
    assert_rows(
        read_csv(spark, path, StructType.fromDDL("a DOUBLE, b INT")),
        [(None, 1), (2.5, None)],
    )
    assert_rows(read_csv(spark, path), [(1, None, "x"), (None, 2.5, " y")])


def test_file_date_is_parsed_from_partition_or_file_name(spark, tmp_path):
    write_file(tmp_path / "file_date=2024-01-02" / "2020-01-01.csv", "a\n1\n")
    write_file(tmp_path / "export-2024-03-04.csv", "a\n2\n")
    assert_rows(
        read_csv_text(spark, str(tmp_path), dated=True),
        [("1", date(2024, 1, 2)), ("2", date(2024, 3, 4))],
    )


def test_undated_file_requires_explicit_date(spark, tmp_path):
    path = write_file(tmp_path / "export.csv", "a\n1\n")
    assert_rows(
        read_csv_text(spark, path, dated=date(2024, 5, 6)), [("1", date(2024, 5, 6))]
    )
    with pytest.raises(Exception, match="export.csv has no date"):
        read_csv_text(spark, path, dated=True).collect()


def test_rejects_colliding_header_names(spark, tmp_path):
    with pytest.raises(ValueError, match="collide"):
        read_csv_text(
            spark,
            write_file(tmp_path / "a.csv", "title,Title\n1,2\n"),
            rename=str.upper,
        )


@pytest.mark.parametrize("second", ["b,a\n1,2\n", "a,b\n1,2,3\n"])
def test_rejects_csv_schema_mismatch(spark, tmp_path, second):
    write_file(tmp_path / "1.csv", "a,b\n1,2\n3,4\n")
    write_file(tmp_path / "2.csv", second)
    with pytest.raises(Exception, match="2.csv"):
        read_csv_text(spark, str(tmp_path)).collect()


def test_json_fields_are_matched_by_name(spark, tmp_path):
    records = [
        {"born": "2011-08-22T00:00:00.000001", "id": 1, "extra": [1]},
        {"id": 2},
        {},
    ]
    path = write_file(tmp_path / "a.json", json.dumps(records, indent=2))
    expected = [(1, datetime(2011, 8, 22, 0, 0, 0, 1)), (2, None), (None, None)]
    assert_rows(
        read_json_records(spark, path, "id BIGINT, born TIMESTAMP_NTZ"), expected
    )


def test_rejects_malformed_json(spark, tmp_path):
    # The file is intentionally truncated.
    with pytest.raises(Exception, match="a.json"):
        read_json_records(
            spark, write_file(tmp_path / "a.json", '[{"id": 1}, {"id"'), "id BIGINT"
        ).collect()


@pytest.mark.parametrize("long_lines", [False, True])
def test_read_numbers_handles_whitespace_and_multiple_lines(
    spark, tmp_path, long_lines
):
    path = write_file(tmp_path / "n.txt", "1, 2 ,-3.5\r\n\n4e1,\t.5\n6\n")
    assert_rows(
        read_numbers(spark, path, long_lines), zip([1.0, 2.0, -3.5, 40.0, 0.5, 6.0])
    )


@pytest.mark.parametrize("long_lines", [False, True])
@pytest.mark.parametrize("text", ["1,two", "1,,2", "1 2", "NaN"])
def test_read_numbers_rejects_non_numeric_field(spark, tmp_path, text, long_lines):
    with pytest.raises(Exception, match="is not a number"):
        read_numbers(spark, write_file(tmp_path / "n.txt", text), long_lines).collect()


def test_xml_export_is_well_formed_and_preserves_text(spark, tmp_path, as_if_large):
    df = make_df(spark, "id INT, name STRING", enumerate(TEXTS[1:]))
    expected = [(index, text.strip("\x01￿")) for index, text in enumerate(TEXTS[1:])]
    exports.export_xml(df, str(tmp_path / "out"), "things", "thing")
    roots = [
        ElementTree.parse(file).getroot() for file in (tmp_path / "out").glob("*.xml")
    ]
    assert {root.tag for root in roots} == {"things"}
    assert (
        sorted(
            (int(row.findtext("id")), row.findtext("name"))
            for root in roots
            for row in root
        )
        == expected
    )
    assert_rows(
        exports.read_xml(spark, str(tmp_path / "out"), df.schema, "thing"), expected
    )


@pytest.mark.parametrize("count", [0, 1])
def test_xml_export_writes_single_file_for_zero_or_one_row(
    spark, tmp_path, as_if_large, count
):
    exports.export_xml(
        spark.range(0, count, numPartitions=4), str(tmp_path / "out"), "things", "thing"
    )
    assert [
        len(ElementTree.parse(file).getroot())
        for file in (tmp_path / "out").glob("*.xml")
    ] == [count]


def read_json_lines(folder: Path):
    return [
        json.loads(line)
        for file in folder.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]


def test_keyed_json_export_quarantines_duplicate_and_null_keys(spark, tmp_path):
    unique_rows = [(text, index) for index, text in enumerate(TEXTS[1:])]
    df = make_df(
        spark,
        "name STRING, n BIGINT",
        [*unique_rows, ("twin", 1), ("twin", 2), (None, 3)],
    )
    exports.export_keyed_json(
        df, "name", "n", str(tmp_path / "out"), str(tmp_path / "rejected"), entries=10
    )
    objects = read_json_lines(tmp_path / "out")
    assert len(objects) > 1 and sorted(
        entry for obj in objects for entry in obj.items()
    ) == sorted(unique_rows)
    assert sorted(
        (row["n"], row["name"]) for row in read_json_lines(tmp_path / "rejected")
    ) == [(1, "twin"), (2, "twin"), (3, None)]
    assert_rows(
        exports.read_keyed_json(spark, str(tmp_path / "out"), df.schema), unique_rows
    )


def test_appended_documents_round_trip_exactly(spark, tmp_path):
    rows = [(text, datetime(2024, 3, 10, 2, 30, 0, 123456)) for text in TEXTS]
    documents = make_df(spark, "text STRING, at TIMESTAMP_NTZ", rows)
    for _ in range(2):
        append_documents(documents, str(tmp_path))
    assert_rows(read_documents(spark, str(tmp_path), documents.schema), rows * 2)
