"""A small synthetic dataset of edge cases, including intentionally corrupt files and rows."""

import json
import math
from pathlib import Path

from tests.support.datasets import (
    utc_datetime,
    feed,
    make_item,
    make_order,
    make_product,
    stored,
    write_dataset,
)
from tests.support.workbooks import RawCell, build_workbook, build_workbook_from_rows

FLOAT_UNSAFE_INT = 2**53 + 1

TIMESTAMP_STRINGS = [
    *(
        "2025-04-01",
        " 2025-04-01 10:00:00 ",
        "2025-04-01T23:59:59.999999Z",
        "2024-02-29 00:00:00.5",
    ),
    *(
        "2025-04-01T00:30:00+02:00",
        "2025-04-01 23:30:00-05:00",
        "1969-12-31 23:59:59.25",
    ),
    *(
        "2025-03-09 02:30:00",
        "1500-06-01 12:00:00",
        "2025/04/01",
        "04/01/2025 08:00:00",
        "13/01/2025",
    ),
    *(
        "2025-02-30",
        "2025-02-29 10:00:00",
        "2025-04-01 24:00:00",
        "2025-04-01 10:00:60",
        "2025-4-1",
    ),
    *(
        "2025",
        "2025-04-01 10:00",
        "2025-04-01Z",
        "2025-04-01 10:00:00.1234567",
        "2025-04-01\n",
    ),
    *(
        "\t2025-04-01",
        "2025-04-01 10:00:00 UTC",
        "2025/04-01",
        "٢٠٢٥-٠٤-٠١",
        "NaT",
        "now",
        "",
        None,
    ),
]

NUMERIC_STRINGS = [
    *(
        "7",
        " +7 ",
        "007",
        "-0",
        "1.9",
        "-1.9",
        "-0.9",
        "1.",
        ".5",
        "1e3",
        "15E-1",
        "1.5e+1",
    ),
    *(
        str(FLOAT_UNSAFE_INT),
        f"{FLOAT_UNSAFE_INT}.9",
        "0." + "9" * 45,
        "0" * 50 + "1",
        "1" + "0" * 50 + "e-50",
        "1e-400",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "9223372036854775807.9",
        "9223372036854775808",
    ),
    *(
        "-9223372036854775808",
        "-9.223372036854775809e18",
        "1e999",
        "0e99999999999",
        "1e99999999999",
    ),
    *(
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "NaN",
        "inf",
        "3d",
        "1f",
        "0x1F",
        "1,234.50",
        "1 2",
        "\t7",
        "٤٢",
        None,
    ),
]

HEADER = b"product_id,department_id,department,product_name"


def _build_stored_tables() -> dict:
    departments = [
        "Pantry",
        "007",
        "Sale: 50%",
        "Tools/DIY",
        " Café",
        None,
        "",
        "pantry",
        "Alone",
    ]
    orders = [
        make_order(1, "2025-03-01", 10.005),
        make_order(2, "2025-03-01", 0.0),
        make_order(3, "2025-03-08", 2.675, user_id=2),
        make_order(4, "2025-03-02", 1e12, user_id=2, date=None),
        make_order(5, "2025-01-31", 7.5, user_id=3, date="1970-01-01"),
        make_order(6, "2025-03-20", 12.0, user_id=3),
        make_order(7, "2025-03-31", 3.0, order_timestamp="2025-03-30 23:59:59.999999"),
        make_order(FLOAT_UNSAFE_INT, "2025-02-28", 5.0, user_id=-4),
        *(
            make_order(100 + n, f"2025-03-{n + 3:02}", 9.0, user_id=5 + n % 3)
            for n in range(22)
        ),
    ]
    items = [
        make_item(1),
        make_item(2, add_to_cart_order=1, reordered=2),
        make_item(3, product_id=2, add_to_cart_order=None, reordered=None, user_id=9),
        make_item(
            4,
            3,
            99,
            "2025-03-08",
            add_to_cart_order=-1,
            days_since_prior_order=6.0,
            user_id=2,
        ),
        make_item(5, 3, 6, "2025-03-09", days_since_prior_order=6.5, user_id=2),
        make_item(6, 4, 7, "2025-03-02", date=None, user_id=2),
        make_item(7, 404, 3, days_since_prior_order=1e300),
        make_item(8, 6, 98, "2025-03-20", user_id=3),
        make_item(FLOAT_UNSAFE_INT, FLOAT_UNSAFE_INT, 5, "2025-02-28", user_id=-4),
        *(
            make_item(
                1000 + 10 * n + p,
                100 + n,
                p,
                f"2025-03-{n + 3:02}",
                user_id=5 + n % 3,
                add_to_cart_order=(n * p) % 4,
            )
            for n in range(22)
            for p in (1, 2, 3, 4)
            if p < 4 or n % 2
        ),
    ]
    return {
        "stored_products": [
            stored(make_product(n, name)) for n, name in enumerate(departments, 1)
        ],
        "stored_orders": [
            stored(row, ingestion_timestamp=utc_datetime("2025-04-01"))
            for row in orders
        ],
        "stored_order_items": [
            stored(row, ingestion_timestamp=utc_datetime("2025-03-31 23:59:59"))
            for row in items
        ],
    }


def _build_feeds() -> dict:
    products = {
        1: [
            make_product(None),
            make_product(1, "Camping"),
            make_product(20, ""),
            make_product(9, "Pantry"),
            make_product(7, None),
        ],
        2: [
            make_product(1, "Camping"),
            make_product(21, "007", None),
            make_product(21, "a=b", 'Tea "x"\t😀'),
        ],
        4: [
            make_product(1),
            make_product(22, None, "", department_id=None),
            make_product(FLOAT_UNSAFE_INT),
            make_product(FLOAT_UNSAFE_INT + 1, name=None),
        ],
    }
    orders = {
        1: [
            *(
                make_order(200 + n, order_timestamp=text, date=text)
                for n, text in enumerate(TIMESTAMP_STRINGS)
            ),
            *(
                make_order(300 + n, date=text)
                for n, text in enumerate(TIMESTAMP_STRINGS)
            ),
            *(
                make_order(30 + n, amount=value)
                for n, value in enumerate([None, math.nan, -0.01, -0.0, -math.inf])
            ),
            make_order(None, user_id=None, order_timestamp="", amount=None),
            make_order(5, "2025-04-02"),
            make_order(1, amount=10.005),
            make_order(40, "2025-05-05", 1e18),
            make_order(42, "2025-05-05", 0.25),
        ],
        2: [
            make_order(1, amount=-1.0),
            make_order(4, "2025-04-03"),
            make_order(41),
            make_order(40, "2025-05-06"),
            make_order(5, "2025-04-09"),
        ],
        3: [
            make_order(3, date="NaT"),
            make_order(41, amount=11.0, order_num=None),
            make_order(41, amount=12.0),
            make_order(43),
        ],
    }
    items = {
        1: [
            *(
                make_item(200 + n, order_timestamp=text, date=text)
                for n, text in enumerate(TIMESTAMP_STRINGS)
            ),
            *(
                make_item(30 + n, days_since_prior_order=days)
                for n, days in enumerate([0.0, -0.0, -1.0, math.nan])
            ),
            *(
                make_item(40, 41),
                make_item(40, 41),
                make_item(41, 404, 404),
                make_item(42, 30),
                make_item(43, 40, 21),
                make_item(46, 43),
            ),
            *(
                make_item(44, days_since_prior_order=math.nan),
                make_item(44),
                make_item(45),
                make_item(45, reordered=None, date=""),
            ),
            *(
                make_item(None),
                make_item(None),
                make_item(50, None),
                make_item(51, product_id=None),
                make_item(52, user_id=None),
            ),
            *(
                make_item(53, -1),
                make_item(54, FLOAT_UNSAFE_INT + 1),
                make_item(55, FLOAT_UNSAFE_INT, FLOAT_UNSAFE_INT),
            ),
        ],
        2: [
            make_item(40, 41),
            make_item(41, 404, 404),
            make_item(1, day="2025-04-05"),
            make_item(1, 404),
            make_item(FLOAT_UNSAFE_INT, day="2025-04-06"),
        ],
        3: [
            make_item(1, order_timestamp="NaT"),
            make_item(43, 40, 21),
            make_item(45, product_id=2),
            make_item(47, 41),
        ],
    }
    feeds = {
        "feed_products": feed(products),
        "feed_orders": feed(orders),
        "feed_order_items": feed(items),
    }
    return {name: rows[::-1] + rows[::3] for name, rows in feeds.items()}


def _build_landed_files() -> list[dict]:
    order_header = list(make_order(1))
    item_header = list(make_item(1))
    mixed_type_orders = [
        make_order(
            60.9,
            order_timestamp=utc_datetime("2025-04-01 10:00:00.6"),
            date=utc_datetime("2025-04-02 23:00"),
            amount=True,
        ),
        make_order("61", order_timestamp=45000.5, user_id=utc_datetime("2025-04-01")),
        make_order(
            62,
            amount=RawCell('s="3"><f>1+1</f><v>2</v>'),
            date=RawCell('s="2"><v>45748</v>'),
        ),
        make_order(63, amount=RawCell('t="e"><v>#N/A</v>'), order_num=""),
        make_order(1e19, date=RawCell('t="str"><f>A1</f><v>04/01/2025</v>')),
        make_order(
            str(FLOAT_UNSAFE_INT),
            date=RawCell('t="inlineStr"><is><t>2025/04/03</t><rPh><t>x</t></rPh></is>'),
        ),
    ]
    may_files = {
        "raw/products/a.csv": HEADER
        + b'\n20,1,007,"Tea, ""green"""\n\n21,x,,back\\slash\n22\n23,1,a,b,c\n,,,\n \n',
        "raw/products/b [1].csv": '\ufeff\r\n"product_name\t", product_id ,department,department_id,department\r\n'
        '" Thé ", +20 ,"",12.5,second\r\n"",9223372036854775808,x, \r\nLast,9,Pantry,-007'.encode(),
        "raw/products/_hidden.csv": HEADER + b"\n24,1,Pantry,Hidden",
        "raw/products/only header.csv": HEADER,
        "raw/products/empty.csv": b"",
        "raw/products/latin.csv": HEADER + b"\n25,1,Caf\xe9,x",
        "raw/products/upper.csv": b"PRODUCT_ID,department,product_name\n26,x,y",
        "raw/products/wrong.xlsx": build_workbook(
            [["kept", None, 1.5], None, [None] * 27 + ["far"]]
        ),
        "raw/orders/odd.xlsx": build_workbook_from_rows(mixed_type_orders),
        "raw/orders/1904.xlsx": build_workbook_from_rows(
            [make_order(64, date=utc_datetime("2025-04-01")), make_order(5)],
            inline=True,
            from_1904=True,
        ),
        "raw/orders/sheets.xlsx": build_workbook(
            {
                "First": [
                    None,
                    [None, *order_header[1:], 7],
                    None,
                    [None, *list(make_order(65).values())[1:]],
                    [""],
                ],
                "More & more": [
                    [f" {name}" for name in reversed(order_header[1:])],
                    ["x"],
                    ["y"],
                ],
                "Header only": [order_header[1:]],
                "Blank": [],
                "Notes": [["note"], ["text"]],
            }
        ),
        "raw/orders/blank.xlsx": build_workbook(
            {"Blank": [], "Data": [order_header, list(make_order(66).values())]}
        ),
        "raw/orders/cut.xlsx": build_workbook_from_rows([make_order(67)])[:-30],
        "raw/orders/broken.xlsx": build_workbook_from_rows(
            [make_order(68)], replaced={"xl/worksheets/sheet1.xml": "<worksheet><"}
        ),
        "raw/orders/lost.xlsx": build_workbook(
            {"A": [order_header], "B": []}, replaced={"xl/worksheets/sheet1.xml": None}
        ),
        "raw/orders/~$lock.xlsx": b"\x05owner",
        "raw/orders/_READY": b"",
        "raw/orders/folder/": b"",
        "raw/order_items/a.xlsx": build_workbook_from_rows(
            [
                make_item(60, 60, 20),
                make_item(61, 70),
                make_item(61, 70),
                make_item(None),
                make_item(None),
                make_item(62, 61),
                make_item(63, 1, 25),
            ]
        ),
        "raw/order_items/no id.xlsx": build_workbook([item_header[1:]]),
        "raw/notes 100%: ü.txt.gz": b"not compressed",
        "Raw/products/elsewhere.csv": HEADER + b"\n27,1,x,y",
    }
    june_files = {
        "raw/products/0.csv": HEADER + b"\n21,2,Camping,Tent",
        "raw/orders/0.xlsx": build_workbook_from_rows(
            [make_order(70), make_order(60, amount=-1), make_order(64, "2025-05-01")]
        ),
        "raw/order_items/0.xlsx": build_workbook_from_rows(
            [make_item(60, 404), make_item(1, day="2025-05-02"), make_item(64, 70)]
        ),
    }
    files_by_mtime = {
        "2025-05-31 23:59:59": may_files,
        "2025-06-01": june_files,
        "2025-06-02": {"raw/late note.txt": b"x"},
    }
    return [
        {"file_path": path, "modified_at": utc_datetime(mtime), "file_bytes": content}
        for mtime, files in files_by_mtime.items()
        for path, content in files.items()
    ]


def _build_sheet_rows() -> list[dict]:
    numeric_header = [
        " id\t",
        "reordered",
        "total_amount",
        "id",
        "ORDER_ID",
        None,
        "user_id",
    ]
    time_header = [
        "order_timestamp\u00a0",
        " date",
        "DATE",
        "Export TimeStamp",
        "date",
        "update",
    ]
    rows = [
        *(
            (1, numeric_header, [text, text, text, "5", "6", "7"])
            for text in NUMERIC_STRINGS
        ),
        *(
            (2, time_header, [text, text, text, text, "2000-01-01", "x", "extra"])
            for text in TIMESTAMP_STRINGS
        ),
        (2, ["id"], []),
        (3, [], ["orphan cell"]),
    ]
    return [
        {
            "row_id": -n,
            "sheet_id": sheet_id,
            "table_name": "orders",
            "header": header,
            "cells": cells,
        }
        for n, (sheet_id, header, cells) in enumerate(rows)
    ]


def _build_quarantine_lines() -> list[dict]:
    def to_json_line(row, rejected_at="2025-03-20T01:00:00+02:00", reason="why") -> str:
        return json.dumps({**row, "reject_reason": reason, "rejected_at": rejected_at})

    valid_line = to_json_line(make_item(80))
    item_lines = [
        *(
            valid_line,
            valid_line,
            to_json_line(make_item(80, 404)),
            to_json_line(make_item(81, 404, 404)),
            to_json_line(make_item(1, 404)),
            to_json_line(make_item(None)),
        ),
        *(
            to_json_line(make_item("82")),
            to_json_line(make_item(83.0)),
            to_json_line(make_item(2**63)),
            to_json_line(make_item(84, order_timestamp=20250301)),
        ),
        *(
            to_json_line(make_item(85, days_since_prior_order=days))
            for days in (-1, "-1", [2], 3)
        ),
        *(
            valid_line[:-1],
            valid_line + "}",
            valid_line + valid_line,
            f"{valid_line},{valid_line}",
            f"[{valid_line}]",
            valid_line + "]",
            f"  {valid_line} ",
        ),
        *("", "null", "5", "{}", "{'id': 86}"),
    ]
    order_lines = [
        to_json_line(make_order(1), "2025-03-03T00:00:00Z"),
        to_json_line(make_order(1), "2025-03-02T23:59:59.999999Z"),
        to_json_line(make_order(None), "2026-01-01", "Why"),
        to_json_line(make_order(2), "yesterday", 7),
        to_json_line(make_order(3), None, ""),
    ]
    lines_by_table = {
        "order_items": item_lines,
        "orders": order_lines,
        "products": [to_json_line(make_product(FLOAT_UNSAFE_INT))],
        "users": [valid_line],
    }
    entries = [
        (table, line) for table, lines in lines_by_table.items() for line in lines
    ]
    return [
        {"entry_id": n, "table_name": table, "json_text": line}
        for n, (table, line) in enumerate(entries)
    ]


def _build_listings() -> dict:
    tables = ("products", "orders", "order_items")
    fresh_logs = {f"dwh/{table}/_delta_log/0.json": "2025-04-01" for table in tables}
    other_keys = [
        *(
            "raw/",
            "raw/x/",
            "raw/.hidden",
            "Raw/a",
            "raw_backup/a",
            "raw/ü a",
            "raw/\uffff",
            "raw/😀",
        ),
        *(f"raw/{n:02}" for n in range(17)),
        *(
            f"archived/{timestamp}/raw/00"
            for timestamp in (
                "2025/03/01/235959",
                "2025/02/30/000000",
                "2025/03/02/240000",
            )
        ),
        *(
            "archived/2025/03/01/235959/raw/new\nline",
            "archived/2025/03/09/000000/raw/",
            "archived/by_hand/raw/a",
        ),
        *("archived/2025/03/08/000000/other/a", "archived/2025/01/01/000000/raw/old"),
        *(
            f"dwh/products/department={value}/a.parquet"
            for value in ("007", "A+B", "%2541", "50%", "a=%e9%2F", "")
        ),
        *(
            "dwh/orders/order_date=__HIVE_DEFAULT_PARTITION__/.parquet",
            "dwh/orders/plain/a.parquet",
        ),
        *(
            "dwh/orders/a=1/b=2/a.parquet",
            "dwh/orders/a=1/a.PARQUET",
            "dwh/orders_old/a=1/a.parquet",
        ),
    ]
    buckets = {
        "fresh": fresh_logs | dict.fromkeys(other_keys, "2025-03-20"),
        "stale": fresh_logs
        | {"dwh/orders/_delta_log/0.json": "2025-03-31 23:59:59.999999"},
        "unlisted": fresh_logs
        | {
            "dwh/products/_delta_log/0.json": "2025-03-01",
            "dwh/orders/_delta_log/": "2025-05-01",
        },
        "unlogged": {
            "dwh/orders/_delta_log_tmp/0": "2025-04-01",
            "dwh/products/_delta_log/0": "2025-01-01",
        },
        "limits": {
            "archived/": "2025-01-02",
            "archived/a": "2025-01-01 23:59:59",
            "rejected/a": "2025-03-03",
            "rejected/b": "2025-03-02 23:59:59",
        },
        "gaps": {
            f"dwh/orders/_delta_log/{n}": f"2025-{mtime}"
            for n, mtime in enumerate(
                ["03-01 12:00", "03-01 12:00", "03-02 12:00", "03-03 12:00:01", "04-02"]
            )
        },
    }
    registered_tables = {
        "fresh": tables,
        "stale": tables,
        "unlisted": ("orders", "Products"),
        "only entries": ("orders",),
    }
    return {
        "bucket_objects": [
            {
                "bucket_name": bucket,
                "object_key": key,
                "size_bytes": len(key) % 5,
                "last_modified": utc_datetime(mtime),
            }
            for bucket, objects in buckets.items()
            for key, mtime in objects.items()
        ],
        "catalog_entries": [
            {
                "bucket_name": bucket,
                "table_name": name,
                "table_path": None,
                "updated_at": utc_datetime("2025-01-01"),
            }
            for bucket, names in registered_tables.items()
            for name in names
        ],
    }


def _build_corrupt_tables() -> dict[str, list[dict]]:
    earlier_ingestion = {"ingestion_timestamp": utc_datetime("2025-03-01")}
    tables = {
        "products": [
            stored(make_product(1)),
            stored(make_product(1, "Old"), **earlier_ingestion),
            *[stored(make_product(None))] * 2,
        ],
        "orders": [
            *(
                stored(make_order(1, amount=amount))
                for amount in (5.0, 7.0, 7.0, float("nan"))
            ),
            stored(
                make_order(2),
                order_ts=None,
                order_date=utc_datetime("1999-01-01").date(),
            ),
            stored(make_order(3, user_id=None)),
        ],
        "order_items": [
            stored(
                make_item(1, days_since_prior_order=float("nan")), **earlier_ingestion
            ),
            stored(make_item(1, product_id=404)),
            stored(make_item(2, order_id=3)),
            stored(make_item(None)),
        ],
    }
    return {
        f"damaged_{name}": [row | {"row_id": -n} for n, row in enumerate(rows)]
        for name, rows in tables.items()
    }


def write_edge_case_dataset(data_dir: Path) -> str:
    return write_dataset(
        data_dir,
        **_build_stored_tables(),
        **_build_corrupt_tables(),
        **_build_feeds(),
        **_build_listings(),
        landed_files=_build_landed_files(),
        sheet_rows=_build_sheet_rows(),
        quarantine_lines=_build_quarantine_lines(),
    )
