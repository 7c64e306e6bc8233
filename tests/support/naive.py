"""A slow, row-by-row reference implementation of file ingestion, independent of Spark and the library."""

import csv
import io
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

from tests.support.datasets import SCHEMAS, read_rows

PRIMARY_KEYS = {"products": "product_id", "orders": "order_id", "order_items": "id"}
REQUIRED_COLUMNS = {
    "products": "product_id department_id department product_name".split(),
    "orders": "order_id user_id order_timestamp total_amount date".split(),
    "order_items": "id order_id user_id product_id order_timestamp date".split(),
}
DOUBLE_COLUMNS = ("total_amount", "days_since_prior_order")
TIME_COLUMNS = ("order_timestamp", "date")

_TIME_PATTERN = r"([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"


def parse_datetime(text, slashes=False):
    """Parse a date or timestamp string, preserving its offset (UTC by default). Return None if invalid."""
    text = (text or "").strip(" ")
    if slashes and re.match(r"\d\d/\d\d/\d{4}", text):
        text = f"{text[6:10]}-{text[:2]}-{text[3:5]}{text[10:]}"
    elif slashes and re.match(r"\d{4}/\d\d/\d\d", text):
        text = text.replace("/", "-", 2)
    if not re.fullmatch(r"\d{4}-\d\d-\d\d" + _TIME_PATTERN, text, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def time_text(column, cell):
    parsed = parse_datetime(cell, slashes=True) if isinstance(cell, str) else cell
    if not isinstance(parsed, datetime):
        return None
    return str(
        parsed.date()
        if column.lower() == "date"
        else parsed.astimezone(UTC).replace(tzinfo=None)
    )


def number(column, cell):
    if isinstance(cell, str):
        if not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII
        ):
            return None
    elif not isinstance(cell, float):
        return None
    if column in DOUBLE_COLUMNS:
        return float(cell) if math.isfinite(float(cell)) else None
    limit = 2**31 if column in ("add_to_cart_order", "reordered") else 2**63
    return int(Decimal(cell)) if -limit - 1 < Decimal(cell) < limit else None


def coerce_cell(column, cell):
    return time_text(column, cell) if column in TIME_COLUMNS else number(column, cell)


def map_cells_by_header(header, cells):
    """Map trimmed column names to cell values, using the first occurrence of a duplicate name."""
    cells_by_column = {}
    for position, name in enumerate(header):
        if isinstance(name, str):
            cells_by_column.setdefault(
                name.strip(), cells[position] if position < len(cells) else None
            )
    return cells_by_column


def csv_lines(content):
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    return [
        next(csv.reader([line]))
        for line in text.replace("\r\n", "\n").split("\n")
        if line
    ]


def parse_csv_id(text):
    return number("id", text) if re.fullmatch(r" *[+-]?[0-9]+ *", text or "") else None


def _texts(node, tag):
    elements = [
        element
        for element in node.getElementsByTagName(tag)
        if element.parentNode.tagName != "rPh"
    ]
    return "".join(child.data for element in elements for child in element.childNodes)


def sheets(content):
    """Return each sheet's name and non-empty cells keyed by (row, column), or None for a corrupt workbook."""
    try:
        package = ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(package.read(name)) for name in package.namelist()
        }
        workbook = parts["xl/workbook.xml"]
        relationships = parts["xl/_rels/workbook.xml.rels"]
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target")
            for rel in relationships.documentElement.childNodes
        }
        return [
            (
                sheet.getAttribute("name"),
                _read_cells(parts, parts["xl/" + targets[sheet.getAttribute("r:id")]]),
            )
            for sheet in workbook.getElementsByTagName("sheet")
        ]
    except (BadZipFile, ExpatError, KeyError):
        return None


def _read_cells(parts, sheet):
    shared_strings_xml = parts.get("xl/sharedStrings.xml")
    shared_strings = (
        [_texts(item, "t") for item in shared_strings_xml.getElementsByTagName("si")]
        if shared_strings_xml
        else []
    )
    styles = parts["xl/styles.xml"].getElementsByTagName("cellXfs")[0].childNodes
    from_1904 = (
        parts["xl/workbook.xml"]
        .getElementsByTagName("workbookPr")[0]
        .getAttribute("date1904")
    )
    epoch = (
        datetime(1904, 1, 1, tzinfo=UTC)
        if from_1904 == "1"
        else datetime(1899, 12, 30, tzinfo=UTC)
    )
    cells = {}
    for cell in sheet.getElementsByTagName("c"):
        cell_type = cell.getAttribute("t")
        value = _texts(cell, "v") or _texts(cell, "t")
        if value and cell_type == "s":
            value = shared_strings[int(value)]
        elif value and cell_type in ("", "b"):
            value = float(value)
            if styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") in (
                "14",
                "22",
                "164",
            ):
                value = epoch + timedelta(seconds=round(value * 86400))
        if value != "" and cell_type != "e":
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(letter) - 64) * 26**n for n, letter in enumerate(reversed(letters))
            )
            cells[int(row_no), col_no] = value
    return cells


def filled_rows(cells):
    """Return a sheet's non-empty rows as positional lists, keyed by row number."""
    rows = defaultdict(list)
    for (row_no, col_no), value in sorted(cells.items()):
        rows[row_no] += [None] * (col_no - len(rows[row_no]) - 1) + [value]
    return dict(rows)


def infer_table_name(path):
    for table in PRIMARY_KEYS:
        if path.startswith(f"raw/{table}/") and path.endswith(
            ".csv" if table == "products" else ".xlsx"
        ):
            return table
    return None


def read_file(file):
    """Return a landed file's validation result and its typed rows keyed by record number."""
    table = infer_table_name(file["file_path"])
    validation = {
        "file_path": file["file_path"],
        "table_name": table,
        "missing_columns": None,
    }
    if table is None:
        return validation | {"status": "ignored"}, {}
    content = (csv_lines if table == "products" else sheets)(file["file_bytes"])
    if content is None:
        return validation | {"status": "unreadable"}, {}
    lines = (
        dict(enumerate(content)) if table == "products" else filled_rows(content[0][1])
    )
    header_row_no = min(lines, default=0)
    header = lines.pop(header_row_no, [])
    if missing_columns := [
        name
        for name in REQUIRED_COLUMNS[table]
        if name not in map_cells_by_header(header, [])
    ]:
        return (
            validation
            | {
                "status": "missing_columns",
                "missing_columns": ",".join(missing_columns),
            },
            {},
        )

    def convert_cell(column, cell):
        if table != "products":
            return coerce_cell(column, cell)
        return parse_csv_id(cell) if column.endswith("_id") else cell or None

    columns = list(SCHEMAS[f"feed_{table}"])[3:]
    rows = {
        n
        - header_row_no: {
            c: convert_cell(c, map_cells_by_header(header, line).get(c))
            for c in columns
        }
        for n, line in lines.items()
    }
    return validation | {"status": "accepted"}, rows


def load_stored_tables(data_dir):
    tables = {
        name: {row[key]: row for row in read_rows(data_dir, f"stored_{name}")}
        for name, key in PRIMARY_KEYS.items()
    }
    for row in tables["products"].values():
        row["department"] = row["department"] or None
    return tables


def _violates_rule(table, row):
    if table == "products":
        return row["product_id"] is None
    required_values = [row[name] for name in REQUIRED_COLUMNS[table] if name != "date"]
    return None in required_values or any(
        (row.get(name) or 0) < 0 for name in DOUBLE_COLUMNS
    )


def get_rejection_reason(tables, table, row):
    if _violates_rule(table, row):
        return "rule_failures"
    parent_tables = ("products", "orders") if table == "order_items" else ()
    return (
        None
        if all(row[PRIMARY_KEYS[parent]] in tables[parent] for parent in parent_tables)
        else "orphans"
    )


def read_files_in_order(files):
    return [
        read_file(file)
        for file in sorted(
            files, key=lambda f: (f["modified_at"], f["file_path"].encode())
        )
    ]


def load(tables, files, run_time):
    """Upsert the files' valid rows into ``tables`` as one batch and return per-table counts."""
    parsed_files = read_files_in_order(files)
    report = []
    for table, key in PRIMARY_KEYS.items():
        table_files = [
            (validation, rows)
            for validation, rows in parsed_files
            if validation["table_name"] == table
        ]
        rows = [row for _, records in table_files for row in records.values()]
        n_rule_failures = 0
        orphans = set()
        written_keys = set()
        for row in rows:
            rejection_reason = get_rejection_reason(tables, table, row)
            if rejection_reason == "rule_failures":
                n_rule_failures += 1
            elif rejection_reason == "orphans":
                orphans.add(tuple(row.values()))
            else:
                if table != "products":
                    row["order_ts"] = parse_datetime(row["order_timestamp"])
                    row["order_date"] = (
                        row["date"] and parse_datetime(row["date"]).date()
                    )
                tables[table][row[key]] = row | {"ingestion_timestamp": run_time}
                written_keys.add(row[key])
        n_accepted_files = sum(
            validation["status"] == "accepted" for validation, _ in table_files
        )
        report.append(
            {
                "table_name": table,
                "files_read": n_accepted_files,
                "files_refused": len(table_files) - n_accepted_files,
                "rows_read": len(rows),
                "rows_rejected": n_rule_failures + len(orphans),
                "rows_written": len(written_keys),
                "table_rows": len(tables[table]),
            }
        )
    return report
