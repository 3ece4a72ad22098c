"""Helpers for building small .xlsx files."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawXml(str):
    """The XML of a whole sheet, or of a cell after its address, such as `t="e"><v>#N/A</v>`."""


def make_workbook(sheets):
    """Return the bytes of an .xlsx workbook built from a mapping of sheet names to lists of rows.

    Rows and cells that are None are omitted. Worksheet parts are numbered in reverse tab order.
    """
    shared_strings = []
    sheet_elements = []
    relationships = []
    parts = {}
    for sheet_id, (name, rows) in zip(
        range(len(sheets), 0, -1), sheets.items(), strict=True
    ):
        part_name = f"worksheets/sheet{sheet_id}.xml"
        parts[f"xl/{part_name}"] = (
            rows if isinstance(rows, RawXml) else _render_sheet(rows, shared_strings)
        )
        sheet_elements.append(
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        relationships.append(
            f'<Relationship Id="r{sheet_id}" Type="{DOCUMENT_RELS_NS}/worksheet" Target="{part_name}"/>'
        )
    relationships.append(
        f'<Relationship Id="s" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
    )
    sheets_xml = f"<sheets>{''.join(sheet_elements)}</sheets>"
    parts |= {
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _render_sheet(rows, shared_strings):
    body = "".join(
        _render_row(n, row, shared_strings)
        for n, row in enumerate(rows, 1)
        if row is not None
    )
    return (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
    )


def _render_row(row_number, values, shared_strings):
    cells = []
    for column_index, value in enumerate(values):
        if value is None:
            continue
        if isinstance(value, RawXml):
            body = value
        elif isinstance(value, str):
            body = f't="s"><v>{len(shared_strings)}</v>'
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        else:
            body = f"><v>{value}</v>"
        column_letters = ("A" if column_index >= 26 else "") + chr(
            ord("A") + column_index % 26
        )
        cells.append(f'<c r="{column_letters}{row_number}" {body}</c>')
    return f'<row r="{row_number}">{"".join(cells)}</row>'
