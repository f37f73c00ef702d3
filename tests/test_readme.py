import re
from pathlib import Path

from galewatch.sources.tables import read_table


def test_readme_python_examples_run(spark, data_dir, tmp_path, output):
    namespace = {
        "spark": spark,
        "data_dir": data_dir,
        "output": output,
        "landing_folder": str(tmp_path / "landing"),
    }
    read_table(spark, data_dir, "scada_readings").write.parquet(
        namespace["landing_folder"]
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert not namespace["job"].alerts.read().isEmpty()
