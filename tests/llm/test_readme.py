import re
from pathlib import Path

from tablewright import llm


def test_readme_examples_run(spark, sample_tables, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    exec(
        code.replace("/data/corpus", sample_tables).replace(
            "/data/shards", str(tmp_path / "shards")
        ),
        {},
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 8
    assert spark.read.parquet(f"{tmp_path}/shards-of-tokens").count() > 100
