"""Helpers for creating and reading on-disk landing directories in tests."""

import os
from pathlib import Path

from tests.support.awkward import HEADER
from tests.support.datasets import utc_datetime


def make_products_csv(*records: str) -> bytes:
    return b"\n".join([HEADER, *(record.encode() for record in records)])


def set_mtime(path: Path, mtime: str) -> None:
    os.utime(path, (utc_datetime(mtime).timestamp(),) * 2)


def write_landing_files(
    root: Path, files: dict[str, bytes], mtime: str = "2025-05-01"
) -> None:
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        set_mtime(path, mtime)


def read_files_under(root: Path, prefix: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in (root / prefix).rglob("*")
        if path.is_file()
    }
