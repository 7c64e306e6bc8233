"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "One\vtwo\fTHREE four",
    "Ünï çödé 漢字かな 🙂🙂 İß",
    "\x00 nul",
    "1234 5678",
]


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_text(
    seed: int, size: int, syllables: str = "ka ri mo tu ne sa li po de vu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(size)
    )


def make_document_rows(texts, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), **columns}
        for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def with_conflicting_columns(docs, column_names: str):
    """Add string columns whose names collide with an operator's internal columns."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in column_names.split())
    )


def write_corpus(
    folder: Path, rows: list[dict], labels: dict[int, int | None] | None = None
) -> str:
    labels = labels or {}
    label_columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), folder / "documents.parquet")
    pq.write_table(pa.table(label_columns), folder / "labels.parquet")
    return str(folder)


def collect_by_doc_id(df) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
