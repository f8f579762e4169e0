import codecs
import csv
import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import odd_shop
from tests.builders import to_datetime, make_df
from tests.comparison import assert_same_rows
from tillhouse import schemas
from tillhouse.operators import records
from tillhouse.sources.exports import read_exports, unpack_exports
from tillhouse.sources.spreadsheets import read_spreadsheet, write_spreadsheet

ONE_LINE_TEXT = st.text(alphabet=' ,"\\\t;#aé0茶🎁', max_size=8)
NOTES_SCHEMA = {"number": "int", "note": "string"}


def make_export_df(spark, csv_lines):
    rows = [("a.csv", line_no, text) for line_no, text in enumerate(csv_lines, start=1)]
    return make_df(spark, rows, schemas.EXPORT_LINE)


@given(st.lists(st.tuples(*[ONE_LINE_TEXT] * 4), min_size=20, max_size=40))
def test_parse_records_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows((*row[:3], 1, "", 1, 1, row[3]) for row in rows)
    parsed_df = records.parse_records(
        make_export_df(spark, buffer.getvalue().splitlines())
    )
    assert_same_rows(
        parsed_df.select("invoice_no", "stock_code", "description", "country"),
        [[text or None for text in row] for row in rows],
    )


def test_unparseable_values_become_null_without_dropping_rows(spark):
    # Both records are synthetic; the second has a malformed value in every typed field.
    csv_lines = [
        "1,007,A,-2,12/1/2010 8:26,2.50,17850.0,UK",
        "2,007,A,12 pcs,2/30/2010 8:26,1d,x,UK",
    ]
    assert_same_rows(
        records.parse_records(make_export_df(spark, csv_lines)).select(*schemas.LINE),
        [
            ("1", "007", "A", -2, to_datetime("2010-12-01 08:26"), 2.5, 17850, "UK"),
            ("2", "007", "A", None, None, None, None, "UK"),
        ],
    )


def test_single_value_widens_inferred_type(spark):
    timestamp = "2020-01-01 00:00:00"
    csv_lines = [
        f"007,1,1,{timestamp},1,1,{'9' * 20},",
        f"-1,2147483648,1e3,{timestamp},{timestamp}, 1,1,",
    ]
    inferred = (
        records.infer_types(make_export_df(spark, csv_lines))
        .orderBy("field_no")
        .collect()
    )
    expected = ["int", "bigint", "double", "timestamp", "string", "string", "double"]
    assert [row.inferred_type for row in inferred] == expected


def test_malformed_records_are_quarantined_with_file_name(spark, tmp_path):
    unpack_exports(make_df(spark, odd_shop.EXPORTS, schemas.EXPORT_LINE), str(tmp_path))
    (tmp_path / "by hand+1.csv").write_bytes(b"InvoiceNo,StockCode\r\ntoo,short\r\n")
    quarantined = records.quarantined_records(
        read_exports(spark, str(tmp_path))
    ).collect()
    assert sorted(row.field_count for row in quarantined) == [1, 1, 1, 2, 3, 9]
    assert ("by hand+1.csv", "too,short", 2) in quarantined
    assert ("_odd 100% a+b=c.csv", "END OF EXPORT", 1) in quarantined


def test_empty_archive_reads_as_zero_rows(spark, tmp_path):
    unpack_exports(make_export_df(spark, []), str(tmp_path))
    assert read_exports(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["", "absent.csv", "*.csv"])
def test_missing_exports_raise_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_exports(spark, str(tmp_path / name))


def test_each_part_file_is_valid_csv_with_bom_and_header(spark, tmp_path):
    rows = list(enumerate((*odd_shop.EDGE_CASE_TEXTS, " spaced ", "007")))
    write_spreadsheet(
        make_df(spark, rows, NOTES_SCHEMA).repartition(2),
        str(tmp_path),
        rows_per_file=4,
    )

    def read_records(path: Path) -> list[list[str]]:
        assert path.read_bytes().startswith(codecs.BOM_UTF8 + b"number,note\n")
        with path.open(encoding="utf-8-sig", newline="") as file:
            return list(csv.reader(file, strict=True))[1:]

    parts = [read_records(path) for path in tmp_path.glob("*.csv")]
    assert max(map(len, parts)) == 4
    assert_same_rows(
        [(int(number), note) for part in parts for number, note in part], rows
    )
    assert_same_rows(read_spreadsheet(spark, str(tmp_path), NOTES_SCHEMA), rows)
