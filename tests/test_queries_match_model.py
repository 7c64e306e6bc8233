"""Jobs that read files or cells match a row-by-row reference implementation in plain Python."""

from collections import defaultdict
from itertools import groupby

import pytest

from tests.support import naive
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import read_rows
from tests.support.marks import parametrize_jobs, on_empty_tables
from tillhouse.queries import files, loads, streams
from tillhouse.queries.workspace import LOAD_TIME


@pytest.fixture(scope="module")
def landed(sf_dir):
    return read_rows(sf_dir, "landed_files")


@pytest.fixture(scope="module")
def workbooks(landed):
    sheets_by_path = {
        f["file_path"]: naive.sheets(f["file_bytes"])
        for f in landed
        if f["file_path"].endswith(".xlsx")
    }
    return {path: sheets for path, sheets in sheets_by_path.items() if sheets}


@pytest.fixture(scope="module")
def sheet_rows(sf_dir):
    rows = sorted(read_rows(sf_dir, "sheet_rows"), key=lambda row: row["row_id"])
    return [
        (row, naive.map_cells_by_header(row["header"], row["cells"])) for row in rows
    ]


@pytest.fixture(scope="module")
def loaded(sf_dir, landed):
    tables = naive.load_stored_tables(sf_dir)
    return tables, naive.load(tables, landed, LOAD_TIME)


@parametrize_jobs(files.check_required_columns)
def test_file_validation_results(result, landed):
    assert_same_rows(result, [naive.read_file(f)[0] for f in landed])


@pytest.mark.parametrize(
    ("job", "table"),
    [(files.read_products_csv, "products"), (files.read_item_workbooks, "order_items")],
)
def test_typed_records(result, landed, table):
    expected = [
        {"file_path": file["file_path"], "record_no": record_no, **row}
        for file in landed
        if naive.infer_table_name(file["file_path"]) == table
        for record_no, row in naive.read_file(file)[1].items()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(files.strict_csv_check)
def test_strict_csv_violations(result, landed):
    expected = []
    for file in landed:
        check, _ = naive.read_file(file)
        if (check["table_name"], check["status"]) == ("products", "accepted"):
            header, *lines = naive.csv_lines(file["file_bytes"])
            ids = [
                map(
                    naive.map_cells_by_header(header, line).get,
                    ("product_id", "department_id"),
                )
                for line in lines
            ]
            violations = {
                "unexpected_columns": len(header) - 4,
                "ragged_records": sum(len(line) != len(header) for line in lines),
                "mistyped_records": sum(
                    any(v and naive.parse_csv_id(v) is None for v in raw_ids)
                    for raw_ids in ids
                ),
            }
            summary = {
                "record_count": len(lines),
                "passes": not any(violations.values()),
            }
            expected.append({"file_path": file["file_path"], **violations, **summary})
    assert_same_rows(result, expected)


@parametrize_jobs(files.read_workbook_cells)
def test_workbook_cells(result, workbooks):
    column_by_type = {
        "str": "text_value",
        "float": "number_value",
        "datetime": "time_value",
    }
    expected = [
        {"file_path": path, "row_no": row_no, "col_no": col_no}
        | dict.fromkeys(column_by_type.values())
        | {column_by_type[type(value).__name__]: value}
        for path, sheets in workbooks.items()
        for (row_no, col_no), value in sheets[0][1].items()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(files.workbook_sheet_inventory)
def test_sheet_inventory(result, workbooks):
    expected = []
    for path, sheets in workbooks.items():
        column_sets = []
        for sheet_no, (sheet_name, cells) in enumerate(sheets, 1):
            header, *data = list(naive.filled_rows(cells).values()) or [[]]
            column_sets.append(set(naive.map_cells_by_header(header, [])))
            expected.append(
                {
                    "file_path": path,
                    "sheet_no": sheet_no,
                    "sheet_name": sheet_name,
                    "header_cells": sum(cell is not None for cell in header),
                    "data_rows": len(data),
                    "continues_first": sheet_no > 1
                    and bool(data)
                    and column_sets[-1] == column_sets[0],
                }
            )
    assert_same_rows(result, expected)


@parametrize_jobs(files.coerce_sheet_numbers)
def test_sheet_number_coercion(result, sheet_rows):
    expected = [
        {
            "row_id": row["row_id"],
            **{
                name: naive.number(name, cells.get(name))
                for name in files.SHEET_NUMBERS
            },
        }
        for row, cells in sheet_rows
    ]
    assert_same_rows(result, expected, tolerance=0)


@parametrize_jobs(files.normalize_sheet_times)
def test_sheet_time_normalization(result, sheet_rows):
    expected = [
        {
            "row_id": row["row_id"],
            "column_name": name,
            "time_text": naive.time_text(name, cell),
        }
        for row, cells in sheet_rows
        for name, cell in cells.items()
        if name.lower() == "date" or "timestamp" in name.lower()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(files.coercion_loss)
def test_coercion_loss(result, sheet_rows):
    columns = defaultdict(list)
    for row, cells in sheet_rows:
        for name in cells.keys() & files.SHEET_FIELDS.keys():
            columns[row["sheet_id"], name].append(cells[name])
    expected = []
    for (sheet_id, name), cells in columns.items():
        non_blank = [cell for cell in cells if (cell or "").strip(" ")]
        unparseable = [
            cell for cell in non_blank if naive.coerce_cell(name, cell) is None
        ]
        expected.append(
            {
                "sheet_id": sheet_id,
                "column_name": name,
                "row_count": len(cells),
                "blank_cells": len(cells) - len(non_blank),
                "lost_cells": len(unparseable),
                "kept_cells": len(non_blank) - len(unparseable),
                "first_lost_text": unparseable[0] if unparseable else None,
            }
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.load_products_csv, "products"),
        (loads.load_orders_workbooks, "orders"),
        (loads.load_order_items_workbooks, "order_items"),
    ],
)
def test_loaded_table(result, loaded, table):
    assert_same_rows(result, list(loaded[0][table].values()))


@parametrize_jobs(loads.load_all_tables)
def test_load_counts(result, loaded):
    assert_same_rows(result, loaded[1])


@parametrize_jobs(loads.load_preview)
def test_preview_counts_all_rows_by_outcome(result, landed, loaded):
    expected, merged_keys = [], set()
    for check, records in reversed(naive.read_files_in_order(landed)):
        if table := check["table_name"]:
            outcome_counts = dict.fromkeys(
                ["rule_failures", "orphans", "superseded", "merged"], 0
            )
            for row in reversed(records.values()):
                key = (table, row[naive.PRIMARY_KEYS[table]])
                outcome = naive.get_rejection_reason(loaded[0], table, row) or (
                    "superseded" if key in merged_keys else "merged"
                )
                outcome_counts[outcome] += 1
                if outcome == "merged":
                    merged_keys.add(key)
            summary = {
                "accepted": check["status"] == "accepted",
                "rows_read": len(records),
            }
            expected.append(
                {
                    "table_name": table,
                    "file_path": check["file_path"],
                    **summary,
                    **outcome_counts,
                }
            )
    assert_same_rows(result, expected)


@parametrize_jobs(loads.load_restart)
def test_restarted_load_matches_uninterrupted_load(result, loaded):
    columns = "product_id department product_name order_id user_id total_amount order_date".split()
    expected = [
        {
            "table_name": table,
            "row_key": key,
            **{name: row.get(name) for name in columns},
        }
        for table, rows in loaded[0].items()
        for key, row in rows.items()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(loads.load_gate_archive)
def test_workflow_archives_raw_files_unless_rejected(result, landed):
    expected = []
    for file in landed:
        path = file["file_path"]
        status = naive.read_file(file)[0]["status"]
        should_archive = (
            path.startswith("raw/")
            and not path.endswith("/")
            and status in ("accepted", "ignored")
        )
        expected.append(
            {
                "file_path": path,
                "final_path": (
                    f"archived/2025/07/02/000000/{path}" if should_archive else path
                ),
                "archived": should_archive,
                "size_bytes": len(file["file_bytes"]),
                "gate_passed": True,
            }
        )
    assert_same_rows(result, expected)


@parametrize_jobs(loads.gate_after_load)
def test_standalone_quality_gate_reports_most_severe_failure_per_run(result, loaded):
    expected = [
        {
            "check_no": check_no,
            "table_name": table,
            "written": table != "returns",
            "registered": table != "returns" and (table != "orders" or check_no < 3),
            "row_count": len(rows),
            "latest_write": LOAD_TIME if rows else None,
            "is_stale": bool(rows) and check_no > 1,
            "verdict": verdict,
        }
        for check_no, verdict in enumerate(
            ["passed", "stale", "missing_catalog_entry", "missing_table"], 1
        )
        for table, rows in (
            loaded[0] | ({"returns": {}} if check_no == 4 else {})
        ).items()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(streams.stream_ingest_files)
def test_stream_ingests_monthly_batches(result, sf_dir, landed):
    tables = naive.load_stored_tables(sf_dir)
    sorted_files = sorted(landed, key=lambda file: file["modified_at"])
    for _, month_files in groupby(
        sorted_files, key=lambda file: f"{file['modified_at']:%Y-%m}"
    ):
        batch = list(month_files)
        naive.load(tables, batch, batch[-1]["modified_at"])
    assert_same_rows(result, list(tables["order_items"].values()))


@on_empty_tables
@parametrize_jobs(loads.load_all_tables)
def test_empty_input_reports_three_empty_tables(result, loaded):
    assert_same_rows(result, loaded[1])


@on_empty_tables
@parametrize_jobs(
    loads.load_gate_archive,
    loads.load_preview,
    streams.stream_ingest_files,
    files.check_required_columns,
)
def test_empty_input_returns_no_rows(result):
    assert collect_rows(result) == []
