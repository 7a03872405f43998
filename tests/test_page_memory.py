import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest

from shelfsight.functions import html


@pytest.mark.parametrize(
    "read",
    [lambda pages: html.extract_page_texts(pages, ["markdown"]), html.page_anchors],
)
def test_page_batch_is_not_materialized_as_python_strings(monkeypatch, read):
    def fake_arrow_udf(_):
        return lambda func: SimpleNamespace(asNondeterministic=lambda: func)

    monkeypatch.setattr(html.F, "arrow_udf", fake_arrow_udf)
    # Synthetic pages of about 13 kB each.
    pages = pa.array(
        [f"<a href='/{i}'>{i}</a><p>{'Truyện_ngắn' * 900}" for i in range(600)] + [None]
    )
    expected = [read(pages[i : i + 1])[0].as_py() for i in range(len(pages))]
    tracemalloc.start()
    try:
        result = read(pages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result.to_pylist() == expected
    assert peak_bytes < pages.nbytes / 4
