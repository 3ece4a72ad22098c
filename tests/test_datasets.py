from datetime import datetime
from itertools import product

import pytest

from shelfcast.errors import IngestionError
from shelfcast.sources.datasets import HEADER, DatasetCatalog
from shelfcast.sources.storage import make_unique_path
from shelfcast.sources.tables import SCHEMAS, literal_table
from tests.spreadsheets import make_workbook
from tests.support import NAN, assert_rows, collect_column

TEXTS = [
    None,
    "",
    "NULL",
    " 007 ",
    'a,"b"',
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "#茶",
    "x" * 30_000,
]


def round_trip_dataset(spark, rows, file_format="csv"):
    catalog = DatasetCatalog(
        spark, make_unique_path(spark, "test"), {"sales": file_format}
    )
    catalog.export("sales", literal_table(spark, rows, SCHEMAS["invoice_lines"]))
    return catalog.load("sales")


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_export_and_load_round_trip(spark, kind):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 123_456)
    rows = [
        (text, "007", text, -(2**62), timestamp, 0.1 + 0.2, None, text)
        for text in TEXTS
    ]
    nan_price_row = (None, None, None, None, None, NAN, None, None)
    assert_rows(
        round_trip_dataset(spark, [*rows, nan_price_row], kind), [*rows, (None,) * 8]
    )


def test_csv_round_trip_preserves_special_characters(spark):
    alphabet = ' ,"\\\r\n\t#a\0'
    texts = ["".join(chars) for n in range(6) for chars in product(alphabet, repeat=n)]
    rows = [
        (text, text, text, n, None, None, text, text) for n, text in enumerate(texts)
    ]
    assert_rows(round_trip_dataset(spark, rows), rows)


def test_loads_external_files_and_validates_csv_header(spark, tmp_path):
    for name in ("windows", "sheets", "reordered"):
        (tmp_path / name).mkdir()
    header = ",".join(HEADER)
    content = f"{header}\r\n1,A,,2,2023-01-02 08:00:00,1.5,,North\r\n"
    (tmp_path / "windows/a.csv").write_text(content)
    (tmp_path / "sheets/a.xlsx").write_bytes(
        make_workbook({"S": [["Country"], ["South"]]})
    )
    (tmp_path / "reordered/a.csv").write_text(
        ",".join(reversed(HEADER)) + "\r\n,,,,,,,\r\n"
    )
    formats = {"windows": "csv", "sheets": "xlsx", "reordered": "csv"}
    catalog = DatasetCatalog(spark, str(tmp_path), formats, line_ending="\r\n")
    expected_row = ("1", "A", None, 2, datetime(2023, 1, 2, 8), 1.5, None, "North")
    assert_rows(catalog.load("windows"), [expected_row])
    assert collect_column(catalog.load("sheets"), "country") == ["South"]
    with pytest.raises(Exception, match="header"):
        catalog.load("reordered").collect()


def test_parquet_load_normalizes_column_names(spark, table, tmp_path):
    row = ("1", "A", "mug", 2, datetime(2023, 1, 2, 8), 1.5, "13085", "North")
    df = table([row], SCHEMAS["invoice_lines"])
    df.write.parquet(f"{tmp_path}/mixed")
    exported_df = df.withColumn("customer_id", df["customer_id"].cast("double")).toDF(
        *HEADER
    )
    exported_df.write.mode("append").parquet(f"{tmp_path}/mixed")
    df.drop("country").write.parquet(f"{tmp_path}/partial")
    catalog = DatasetCatalog(
        spark, str(tmp_path), dict.fromkeys(["mixed", "partial"], "parquet")
    )
    assert_rows(catalog.load("mixed"), [row, row])
    with pytest.raises(IngestionError, match="country"):
        catalog.load("partial")


def test_invalid_dataset_or_format_raises(spark, tmp_path):
    catalog = DatasetCatalog(spark, str(tmp_path), {"sales": "csv"})
    with pytest.raises(IngestionError, match="Unknown dataset 'other'"):
        catalog.load("other")
    with pytest.raises(IngestionError, match=str(tmp_path / "sales")):
        catalog.load("sales")
    with pytest.raises(ValueError, match="json"):
        DatasetCatalog(spark, str(tmp_path), {"sales": "json"})
