"""Check that the Python examples in the documentation run against the current code."""

import re
from pathlib import Path

import pytest

REPO_ROOT = Path(__file__).parent.parent


@pytest.mark.parametrize(
    ("page", "shown"), [("README.md", "order_value"), ("docs/guide.md", "closing_mrr")]
)
def test_doc_examples_run(spark, sample_tables, tmp_path, capsys, page, shown):
    code = "\n".join(
        re.findall(r"```python\n(.*?)```", (REPO_ROOT / page).read_text(), re.DOTALL)
    )
    exec(
        code.replace("/data/raw", sample_tables).replace(
            "/warehouse/sales", str(tmp_path)
        ),
        {},
    )
    assert shown in capsys.readouterr().out
