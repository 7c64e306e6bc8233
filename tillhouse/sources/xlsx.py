"""Executor-side parser that extracts cell values from a single XLSX workbook.

Header handling, type casting and validation run in Spark; see ``tillhouse.sources.workbooks``.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import cache, reduce
from xml.etree import ElementTree
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

from tillhouse.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    expat.ExpatError,
    LookupError,
    ValueError,
    OverflowError,
)
"""Exceptions raised when a file is truncated, encrypted or not a workbook."""

Cell = tuple[str | None, float | None, int | None]
"""A tuple of (text, number, Unix epoch seconds) in which exactly one value is set."""

# From ECMA-376: the built-in date formats, the column limit, and the epoch offsets of both date systems.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_MAX_COLUMNS = 16_384
_DAYS_FROM_1900, _DAYS_FROM_1904 = 25_569, 24_107

_CHUNK_BYTES = 2**15
_YEAR_1 = -62_135_596_800
_YEAR_10000 = 253_402_300_800
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class Workbook:
    """XLSX reader that lists sheets in tab order and streams their non-empty rows."""

    def __init__(self, content: bytes):
        self._zip = ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        workbook_xml = self._tree(workbook_path)
        relationships = self._links(workbook_path)
        part_paths = dict(relationships.values())
        self.sheets = [
            (sheet.get("name"), relationships[_get_attribute(sheet, "id")][1])
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
        ]
        properties = workbook_xml.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._date_styles = (
            _date_styles(self._tree(part_paths["styles"]))
            if "styles" in part_paths
            else ()
        )
        shared_strings = (
            self._children(part_paths["sharedStrings"], "{*}sst")
            if "sharedStrings" in part_paths
            else ()
        )
        self._strings = [_extract_text(item) for item in shared_strings]

    def rows(self, part_path: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each non-empty row's number and its non-empty cells by column number, both 1-based."""
        row_no = 0
        parse_column_number = cache(_parse_column_number)
        for row in self._children(part_path, "*/{*}sheetData"):
            namespace = row.tag.removesuffix("row")
            row_no = int(row.get("r") or row_no + 1)
            col_no = 0
            cells = {}
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                col_no = (
                    parse_column_number(address.rstrip("0123456789"))
                    if address
                    else col_no + 1
                )
                if value := self._value(cell, namespace):
                    cells[col_no] = value
            if cells:
                yield row_no, cells

    def verify(self, part_path: str) -> None:
        """Raise if a package part is not well-formed XML. Use for parts that are not otherwise read."""
        with self._zip.open(part_path) as stream:
            expat.ParserCreate().ParseFile(stream)

    def _value(self, cell: ElementTree.Element, namespace: str) -> Cell | None:
        cell_type = cell.get("t")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(namespace + "is")))
        elif not raw_value or cell_type == "e":
            return None
        elif cell_type in ("s", "str"):
            text = self._strings[int(raw_value)] if cell_type == "s" else raw_value
        elif cell_type == "d":
            dt = datetime.fromisoformat(raw_value)
            return None, None, round(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())
        elif cell_type != "b" and cell.get("s", "0") in self._date_styles:
            return self._time(float(raw_value))
        else:
            return None, float(raw_value), None
        return (text, None, None) if text else None

    def _time(self, serial: float) -> Cell:
        # The 1900 date system includes the nonexistent 29 February 1900, so earlier dates are off by one.
        offset = (
            _DAYS_FROM_1904 if self._from_1904 else _DAYS_FROM_1900 - (0 < serial < 60)
        )
        seconds = (serial * 86_400 + 0.5) // 1 - offset * 86_400
        is_in_range = _YEAR_1 <= seconds < _YEAR_10000
        return (None, None, int(seconds)) if is_in_range else (None, serial, None)

    def _tree(self, part_path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(part_path))

    def _children(self, part_path: str, xpath: str) -> Iterator[ElementTree.Element]:
        """Stream the children of the element at ``xpath``, discarding them once read to limit memory use."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._zip.open(part_path) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                if (parent := document.find(xpath)) is not None:
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{xpath}/*")

    def _links(self, part_path: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping of ID to (type, target path)."""
        directory, filename = posixpath.split(part_path)
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._tree(
                posixpath.join(directory, "_rels", f"{filename}.rels")
            )
        }


def _get_attribute(element: ElementTree.Element, name: str) -> str:
    return {key.rpartition("}")[2]: value for key, value in element.items()}[name]


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    tag = item.tag[:-2] + "t"
    elements = [item, *item.findall(item.tag[:-2] + "r")]
    text = "".join(element.findtext(tag, "") for element in elements)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(letters: str) -> int:
    col_no = reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("@"), letters, 0)
    if not 0 < col_no <= _MAX_COLUMNS:
        raise ValueError(f"{letters} names no column")
    return col_no


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of cell styles with a date or time number format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).partition(";")[0]
        is_date_format[int(custom_format.attrib["numFmtId"])] = not set(
            "dmyhs"
        ).isdisjoint(symbols.lower())
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }
