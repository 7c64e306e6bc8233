"""Build XLSX workbooks from Python values."""

import io
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Styles 1 and 2 are date formats. Style 3 is numeric, although its format code contains date pattern letters.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="[$-409]d\\-mmm\\-yy;@"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """The XML of a cell after its address, such as ``t="e"><v>#N/A</v>``."""


def _column_letters(col_no: int) -> str:
    return (
        _column_letters((col_no - 1) // 26) + chr(65 + (col_no - 1) % 26)
        if col_no
        else ""
    )


def _links(targets: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{n}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'


def build_workbook(
    sheets: dict[str, list] | list, inline=False, from_1904=False, replaced=None
) -> bytes:
    """Build an XLSX file from sheets of rows; None skips a cell or row. Worksheet parts are numbered in reverse tab order."""
    sheets = sheets if isinstance(sheets, dict) else {"Sheet": sheets}
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings = []

    def serialize_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{value:d}</v>'
        if isinstance(value, datetime):
            return f's="1"><v>{(value.replace(tzinfo=None) - epoch).total_seconds() / 86400!r}</v>'
        if not isinstance(value, str):
            return f"><v>{value!r}</v>"
        if inline:
            return f't="inlineStr"><is><t>{escape(value)}</t></is>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></si>"
        )
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def serialize_row(row_no: int, row: list) -> str:
        cells = (
            f'<c r="{_column_letters(n)}{row_no}" {serialize_cell(v)}</c>'
            for n, v in enumerate(row, 1)
            if v is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    sheet_paths = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    parts = {}
    for path, rows in zip(sheet_paths, sheets.values()):
        rows_xml = "".join(
            serialize_row(n, row) for n, row in enumerate(rows, 1) if row is not None
        )
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="rId{n}"/>'
        for n, name in enumerate(sheets)
    )
    shared_targets = [
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    parts |= {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            [("worksheet", path) for path in sheet_paths] + shared_targets
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        for name, text in (parts | (replaced or {})).items():
            if text is not None:
                package.writestr(name, text)
    return buffer.getvalue()


def build_workbook_from_rows(rows: list[dict], **options) -> bytes:
    """Build a single-sheet workbook using the first row's keys as the header."""
    return build_workbook(
        [list(rows[0]), *([row[name] for name in rows[0]] for row in rows)], **options
    )
