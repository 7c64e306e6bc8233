"""End-to-end tests for the command-line interface."""

import csv
import subprocess
import sys
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.datasets import make_item, make_order
from tests.support.landing import (
    read_files_under,
    write_landing_files,
    make_products_csv,
)
from tests.support.workbooks import build_workbook_from_rows
from tillhouse.cli import main

pytestmark = pytest.mark.usefixtures("spark")

REVENUE_SQL = (
    "SELECT order_date, sum(total_amount) AS revenue FROM orders GROUP BY 1 ORDER BY 1"
)


def read_exported_rows(output_dir):
    return [
        row
        for part_file in sorted(output_dir.glob("*.csv"))
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_batch_lifecycle_from_landing_to_restore(tmp_path, capsys):
    database = f"test_{uuid4().hex}"

    def run_cli(command, *args, now="2025-05-02"):
        return main(
            [
                command,
                str(tmp_path),
                *map(str, args),
                "--database",
                database,
                "--now",
                now,
            ]
        )

    landing_files = {
        "raw/products/products.csv": make_products_csv("1,1,Pantry,Tea"),
        "raw/orders/april.xlsx": build_workbook_from_rows(
            [make_order(1, "2025-04-01", 4.5), make_order(2, "2025-04-01", 3.0)]
        ),
        "raw/order_items/april.xlsx": build_workbook_from_rows(
            [make_item(1), make_item(2, order_id=404)]
        ),
    }
    write_landing_files(tmp_path, landing_files)
    assert run_cli("check") == 1
    assert run_cli("run") == 0 and "Archived 3 files" in capsys.readouterr().out
    assert not read_files_under(tmp_path, "raw")
    assert (run_cli("check"), run_cli("check", now="2025-05-04")) == (0, 1)
    check_command = [
        sys.executable,
        "-m",
        "tillhouse",
        "check",
        tmp_path,
        "--database",
        database,
        "--now",
        "2025-05-02",
    ]
    assert (
        subprocess.run(
            check_command,
            cwd=Path(__file__).parents[1],
            capture_output=True,
            timeout=600,
        ).returncode
        == 0
    )

    assert run_cli("query", REVENUE_SQL, "--output", tmp_path / "revenue") == 0
    assert read_exported_rows(tmp_path / "revenue") == [
        {"order_date": "2025-04-01", "revenue": "7.5"}
    ]
    assert (
        run_cli("redrive", "--output", tmp_path / "retried") == 0
        and "no_order" in capsys.readouterr().out
    )
    assert run_cli("expire", "--output", tmp_path / "kept", now="2025-07-01") == 0
    assert "Kept 0 lines" in capsys.readouterr().out
    assert run_cli("ingest") == 0 and "Ingested 0 deliveries" in capsys.readouterr().out

    assert (
        run_cli("restore") == 0 and read_files_under(tmp_path, "raw") == landing_files
    )
    assert run_cli("preview", "--output", tmp_path / "preview") == 0
    orphan_counts = {
        row["table_name"]: row["orphans"]
        for row in read_exported_rows(tmp_path / "preview")
    }
    assert orphan_counts == {"products": "0", "orders": "0", "order_items": "1"}

    pq.write_table(pa.table({"user_id": [1]}), tmp_path / "users.parquet")
    assert run_cli("erase", tmp_path / "users.parquet") == run_cli("compact") == 0
    assert "orders=2, order_items=1, quarantine_lines=1" in capsys.readouterr().out


def test_builtin_jobs_are_listed_and_run_by_name(awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0 and "row_count_check" in capsys.readouterr().out
    assert (
        main(
            [
                "job",
                "row_count_check",
                awkward_dir,
                "--output",
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert [row["has_rows"] for row in read_exported_rows(tmp_path / "counts")] == [
        "true"
    ] * 3
