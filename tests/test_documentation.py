"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from tests.odd_tables import HEADER
from visitplan.plans.catalog import QUERIES

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_all_catalog_queries_are_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)`", (REPO_ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert documented_queries == list(QUERIES)


def test_readme_example_runs(spark, tmp_path, capsys):
    [example] = re.findall(
        r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.DOTALL
    )
    (tmp_path / "eligibility.csv").write_text(f"{HEADER}\n1,tea,0,1,0,1,0,0\n")
    exec(example, {"spark": spark, "path": str(tmp_path)})
    assert capsys.readouterr().out.count("1.0|") == 2
