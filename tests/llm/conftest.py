import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA


@pytest.fixture
def corpus_folder(tmp_path):
    """Return a function that writes (doc_id, text, source) rows to Parquet, adding ``CONFLICTING_COLUMNS``."""

    def write_corpus(rows: list[tuple], **extra_tables: pa.Table) -> str:
        documents = pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
        for name in CONFLICTING_COLUMNS:
            documents = documents.append_column(name, pa.repeat(name, len(documents)))
        for name, table in {"documents": documents, **extra_tables}.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if any Python code, such as a UDF, is serialised for the executors."""

    def fail_on_serialization(*_):
        raise AssertionError("a native operator serialised Python code")

    monkeypatch.setattr(
        "pyspark.core.rdd._prepare_for_python_RDD", fail_on_serialization
    )
