"""Test that the example in the subpackage's README runs."""

import re
from importlib.resources import files

from tests.llm.support import documents, generate_text
from tests.support import table


def test_readme_example_runs(spark, capsys):
    readme = files("visitplan.llm").joinpath("README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    docs = documents(spark, [generate_text(84, 1), generate_text(104, 1)])
    namespace = {
        "docs": docs,
        "labels": table(spark, "doc_id bigint, toxic int", []),
        "secret": "k",
    }
    exec(example, namespace)
    assert "0.8|" in capsys.readouterr().out and namespace["anonymous"].count() == 2
