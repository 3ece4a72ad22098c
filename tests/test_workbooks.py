from datetime import date, datetime, timedelta
from random import Random

import pytest

from shelfcast.errors import IngestionError
from shelfcast.fields import LINE_FIELDS
from shelfcast.plans import ingestion
from shelfcast.sources import workbooks
from shelfcast.sources.datasets import HEADER
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.workbooks import load_workbooks, read_uploads
from tests.spreadsheets import SPREADSHEET_NS, RawXml, make_workbook
from tests.support import assert_rows, collect_column, write_tables

RAW_LINE = [1001, "A1", "mug", 2, 45000.5, 1.25, 12, "North"]
PARSED_LINE = ("1001", "A1", "mug", 2, datetime(2023, 3, 15, 12), 1.25, "12", "North")


@pytest.fixture(params=["usual pieces", "tiny pieces"])
def load(request, table, monkeypatch):
    if request.param == "tiny pieces":
        monkeypatch.setattr(workbooks, "PIECE_BYTES", 50)

    def load_contents(*contents):
        uploads = [
            (index, f"{index}.xlsx", content) for index, content in enumerate(contents)
        ]
        return load_workbooks(table(uploads, SCHEMAS["workbooks"]))

    return load_contents


def test_large_workbook_round_trip(load):
    rng = Random(1)
    excel_epoch = datetime(1899, 12, 30)
    lines = [
        (
            str(rng.randrange(10**17)),
            rng.choice(["007", "A1 ", None]),
            rng.choice([" <a> & 'b'\n", "茶", "NULL"]),
            rng.randrange(-5, 10**6),
            excel_epoch + timedelta(days=45000, seconds=rng.randrange(10**7)),
            rng.random(),
            rng.choice(["12", None]),
            "North",
        )
        for _ in range(12_000)
    ]
    rows = [
        [int(inv), sku, desc, qty, (ts - excel_epoch) / timedelta(1), *rest]
        for inv, sku, desc, qty, ts, *rest in lines
    ]
    assert_rows(
        load(make_workbook({"All": [HEADER, *rows]})).lines.select(*LINE_FIELDS), lines
    )


def test_sheet_columns_are_mapped_by_header(load):
    alt_header = [
        " Qty (pcs)",
        "Order Date",
        "CustomerID",
        *[None] * 24,
        "INVOICE NO",
        "Invoice copy",
    ]
    content = make_workbook(
        {
            "First": [HEADER, RAW_LINE, None, [], RAW_LINE],
            "Späte & more": [
                alt_header,
                [3, "1/2/2023 8:05", 12, *[None] * 24, "C7", "ignored"],
            ],
            "Empty": [],
            "Header only": [HEADER],
            "No header": [None, RAW_LINE],
        }
    )
    result = load(content)
    alt_parsed_line = (
        "C7",
        None,
        None,
        3,
        datetime(2023, 1, 2, 8, 5),
        None,
        None,
        None,
    )
    assert_rows(
        result.lines,
        [
            (0, "First", 2, *PARSED_LINE),
            (0, "First", 5, *PARSED_LINE),
            (0, "Späte & more", 2, *alt_parsed_line),
            (0, "No header", 2, *[None] * 8),
        ],
    )
    assert_rows(result.ledger, [(0, "0.xlsx", "loaded", 5, 4, None)])


def test_parses_cell_types(load):
    rich_text_runs = "<r><t>a </t></r><r><t>b_x000D_</t></r><rPh><t>hint</t></rPh>"
    row = [
        RawXml("><v>1.2345678E7</v>"),
        RawXml('t="str"><f>A2</f><v>from formula</v>'),
        RawXml(f't="inlineStr"><is>{rich_text_runs}</is>'),
        "12",
        1e12,
        RawXml('t="e"><v>#N/A</v>'),
        "",
        RawXml(">"),
    ]
    lines_df = load(make_workbook({"Odd": [HEADER, row]})).lines.select(*LINE_FIELDS)
    assert_rows(
        lines_df, [("12345678", "from formula", "a b\r", None, None, None, None, None)]
    )


def test_corrupt_uploads_are_reported_and_load_no_lines(load):
    # Synthetic corruption: null or empty content, plain text, truncation and a malformed last sheet.
    valid = make_workbook({"Sheet": [HEADER, RAW_LINE]})
    malformed = make_workbook(
        {"Fine": [HEADER, RAW_LINE], "Broken": [HEADER, [RawXml("><v>1")]]}
    )
    result = load(None, b"", b"plain text", valid[:-30], malformed, valid)
    assert collect_column(result.lines, "workbook_id") == [5]
    assert collect_column(result.damaged, "workbook_id") == [0, 1, 2, 3, 4]
    assert all(collect_column(result.damaged, "error"))


def test_parses_sheet_with_namespace_prefixes_and_no_cell_references(load):
    header = '<x:row><x:c/><x:c t="inlineStr"><x:is><x:t>Qty</x:t></x:is></x:c></x:row><x:row/>'
    body = "".join(
        f"<x:row><x:c/><x:c><x:v>{n}</x:v></x:c></x:row>" for n in range(3, 30)
    )
    xml = f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>{header}{body}</x:sheetData></x:worksheet>'
    lines_df = load(make_workbook({"Bare": RawXml(xml)})).lines
    assert_rows(lines_df.select("row_no", "quantity"), [(n, n) for n in range(3, 30)])


def test_boolean_cells_are_null_in_numeric_and_date_columns(load):
    true_cell = RawXml('t="b"><v>1</v>')
    fields = ["quantity", "price", "invoicedate", "description"]
    lines_df = load(make_workbook({"S": [fields, [true_cell] * 4]})).lines
    assert_rows(lines_df.select(*fields), [(None, None, None, "TRUE")])


def test_reads_uploads_from_directory_or_file(spark, tmp_path):
    (tmp_path / "branch").mkdir()
    for name in ("a.xlsx", "branch/b 100%.XLSX"):
        (tmp_path / name).write_bytes(make_workbook({"Sheet": [HEADER, RAW_LINE]}))
    (tmp_path / "empty.xlsx").touch()
    (tmp_path / "notes.txt").write_text("not a workbook")
    result = load_workbooks(read_uploads(spark, str(tmp_path)))
    assert_rows(result.lines.select(*LINE_FIELDS), [PARSED_LINE, PARSED_LINE])
    assert collect_column(result.damaged, "file_name") == [
        (tmp_path / "empty.xlsx").as_uri()
    ]
    assert read_uploads(spark, str(tmp_path / "a.xlsx")).count() == 1
    with pytest.raises(IngestionError, match="absent.xlsx"):
        read_uploads(spark, str(tmp_path / "absent.xlsx"))


def test_resolves_headers_to_schema_columns(spark, tmp_path):
    headers = [
        "Invoice Date",
        None,
        " Qty (pcs) ",
        "Invoice #",
        "CustomerID",
        "Quantity",
    ]
    content = make_workbook({"One": [headers], "Empty": []})
    data_dir = write_tables(tmp_path, workbooks=[(1, "a", content), (2, "b", None)])
    resolved_df = ingestion.resolve_columns(spark, data_dir)
    assert resolved_df.count() == 16
    assert_rows(
        resolved_df.dropna(),
        [
            (1, "One", "invoicedate", 1, "Invoice Date", "invoice_date"),
            (1, "One", "quantity", 3, " Qty (pcs) ", "qty_pcs_"),
            (1, "One", "invoice", 4, "Invoice #", "invoice_"),
        ],
    )


def test_demand_job_deduplicates_uploads_and_is_idempotent(spark, tmp_path, output):
    cancelled = ["C1", *RAW_LINE[1:]]
    other_line = [7, *RAW_LINE[1:]]
    content = make_workbook(
        {"A": [HEADER, RAW_LINE, cancelled], "B": [HEADER, RAW_LINE, other_line]}
    )
    uploads = [(1, "a", content), (2, "a", content), (3, "b", b"")]
    data_dir = write_tables(tmp_path, workbooks=uploads)
    for _ in range(2):
        demand_df = ingestion.workbooks_to_demand(spark, data_dir, output.path)
        assert_rows(demand_df, [(date(2023, 3, 15), "A1", 4, 5.0, 2, 1.25)])
        assert output.read("clean_lines").count() == 2
        assert collect_column(output.read("damaged_workbooks"), "workbook_id") == [3]
    assert ingestion.read_workbooks(spark, data_dir).count() == 8
