import random
import re
from pathlib import Path

from galewatch import llm
from galewatch.storage.workspace import create_local_dataframe
from tests.llm.making import make_corpus, generate_words


def test_readme_example_runs(spark):
    docs = make_corpus(
        spark,
        [(n, " ".join(generate_words(random.Random(n % 9), 60))) for n in range(12)],
    )
    namespace = {
        "docs": docs,
        "labels": create_local_dataframe(
            spark, [(1, 1), (2, 1)], "doc_id bigint, quality int"
        ),
    }
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert {row.doc_id for row in namespace["tokens"].collect()} == set(range(9))
