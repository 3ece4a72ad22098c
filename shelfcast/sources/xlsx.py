"""Low-level .xlsx reader that splits sheets into chunks and parses the cells of each chunk."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, XMLPullParser, fromstring

# Exceptions that reading a truncated, corrupt or non-xlsx file can raise.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

ROW_START = re.compile(rb"<(?:\w+:)?row[\s/>]")

# Characters that are invalid in XML are escaped as _xHHHH_.
ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

PARSE_BUFFER_SIZE = 2048


class Row(NamedTuple):
    """A sheet row: its row number, and its text and numeric cells by zero-based column index."""

    number: int
    texts: dict[int, str]
    numbers: dict[int, str]


class SheetChunk(NamedTuple):
    """Consecutive rows of a sheet, with the shared strings needed to parse them."""

    xml: bytes
    strings: dict[int, str]
    rows_before: int
    is_last: bool

    def rows(self) -> Iterator[Row]:
        """Yield the rows that contain at least one cell."""
        row_number = self.rows_before
        for element in _iter_elements(self.xml, "row", self.is_last):
            row_number = int(element.get("r", row_number + 1))
            row, column_index = Row(row_number, {}, {}), -1
            for cell in element:
                column_index = (
                    _parse_column_index(cell.get("r"))
                    if cell.get("r")
                    else column_index + 1
                )
                cell_type = cell.get("t", "n")
                if value := self._value(cell, cell_type):
                    (row.numbers if cell_type == "n" else row.texts)[
                        column_index
                    ] = value
            if len(element):
                yield row

    def headers(self) -> list[str]:
        """Return the text values of row 1, or an empty list if it is not in this chunk."""
        first_row = next(self.rows(), None)
        texts = first_row.texts if first_row and first_row.number == 1 else {}
        return [texts.get(index, "") for index in range(max(texts, default=-1) + 1)]

    def _value(self, cell: Element, cell_type: str) -> str | None:
        for child in cell:
            if child.tag.endswith("}is"):
                return _extract_text(child)
            if child.tag.endswith("}v") and child.text and cell_type != "e":
                if cell_type == "b":
                    return "TRUE" if child.text.strip() in ("1", "true") else "FALSE"
                return self.strings[int(child.text)] if cell_type == "s" else child.text
        return None


class Workbook:
    """Reader for the sheets of a workbook, in tab order."""

    def __init__(self, content: bytes | None):
        self._archive = zipfile.ZipFile(io.BytesIO(content or b""))
        relationships = fromstring(self._archive.read("xl/_rels/workbook.xml.rels"))
        part_names = {
            rel.attrib["Id"]: _resolve_part_name(rel.attrib["Target"])
            for rel in relationships
        }
        self._sheets = {}
        for sheet in fromstring(self._archive.read("xl/workbook.xml")).iterfind(
            "{*}sheets/*"
        ):
            attributes = {
                _strip_namespace(name): value for name, value in sheet.items()
            }
            self._sheets[attributes["name"]] = part_names[attributes["id"]]
        self._strings = {
            index: _extract_text(item)
            for rel in relationships
            if rel.attrib["Type"].endswith("/sharedStrings")
            for index, item in enumerate(
                _iter_elements(self._archive.read(part_names[rel.get("Id")]), "si")
            )
        }

    @property
    def sheet_names(self) -> list[str]:
        return list(self._sheets)

    def pieces(self, sheet_name: str, size: int) -> Iterator[SheetChunk]:
        """Split a sheet at row boundaries into one or more unparsed chunks of about `size` bytes."""
        xml_prefix, buffer, rows_before = b"", b"", 0
        with self._archive.open(self._sheets[sheet_name]) as stream:
            while block := stream.read(size):
                row_offsets = [match.start() for match in ROW_START.finditer(buffer)]
                if len(row_offsets) > 1:
                    yield self._piece(
                        xml_prefix + buffer[: row_offsets[-1]],
                        rows_before,
                        is_last=False,
                    )
                    xml_prefix = xml_prefix or buffer[: row_offsets[0]]
                    buffer, rows_before = (
                        buffer[row_offsets[-1] :],
                        rows_before + len(row_offsets) - 1,
                    )
                buffer += block
        yield self._piece(xml_prefix + buffer, rows_before, is_last=True)

    def _piece(self, xml: bytes, rows_before: int, is_last: bool) -> SheetChunk:
        """Build a chunk, treating any integer between tags as a possible shared string index."""
        if is_last and not rows_before:
            return SheetChunk(xml, self._strings, rows_before, is_last)
        candidate_indices = map(int, set(re.findall(rb">\s*(\d{1,10})\s*<", xml)))
        strings = {
            index: self._strings[index]
            for index in candidate_indices
            if index in self._strings
        }
        return SheetChunk(xml, strings, rows_before, is_last)


def _iter_elements(xml: bytes, tag: str, is_complete: bool = True) -> Iterator[Element]:
    """Incrementally parse a complete or partial XML document, yielding its `tag` elements."""
    parser, suffix = XMLPullParser(), "}" + tag
    for offset in range(0, len(xml), PARSE_BUFFER_SIZE):
        parser.feed(xml[offset : offset + PARSE_BUFFER_SIZE])
        parser.flush()
        for _, element in parser.read_events():
            if element.tag.endswith(suffix):
                yield element
                element.clear()
    if is_complete:
        parser.close()


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _resolve_part_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _extract_text(element: Element) -> str:
    """Return a string element's text, joining rich text runs and skipping phonetic hints."""
    nodes = (
        node
        for child in element
        if _strip_namespace(child.tag) != "rPh"
        for node in child.iter()
    )
    text = "".join(
        node.text or "" for node in nodes if _strip_namespace(node.tag) == "t"
    )
    return ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference, e.g. 0 for A1 and 26 for AA1."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789")[:3]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
