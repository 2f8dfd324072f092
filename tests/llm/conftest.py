"""Fixtures for edge-case and empty datasets."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpuslens.llm.tables import SCHEMAS
from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def odd_corpus(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the smallest dataset, extended with edge-case texts and nulls in the remaining columns."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    extra_rows = {
        "documents": [
            {"doc_id": 10_000 + n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": 10_000 + n, "html": text}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [
            {"doc_id": 10_000},
            {"quality": 1, "toxic": 1},
            {"doc_id": -1, "toxic": 1},
        ],
        "benchmark": [{"item_id": 900}, {"item_id": 901, "text": ""}, {"text": "the"}],
    }
    for name, rows in extra_rows.items():
        original = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        combined = pa.concat_tables(
            [original, pa.Table.from_pylist(rows, original.schema)]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in SCHEMAS:
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)
