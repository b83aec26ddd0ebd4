"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from tests.builders import make_source_table, to_parquet_bytes, trip
from tripsieve.queries import available_queries
from tripsieve.trips import TRIPS

REPO_ROOT = Path(__file__).parents[1]


def test_all_queries_and_rules_are_documented():
    row_pattern = re.compile(r"^\| `(\w+)` \|", re.MULTILINE)
    assert set(row_pattern.findall((REPO_ROOT / "docs/queries.md").read_text())) == set(
        available_queries()
    )
    documented_names = set(
        row_pattern.findall((REPO_ROOT / "docs/tables.md").read_text())
    )
    assert {rule.name for rule in TRIPS.rules} <= documented_names


def test_readme_examples_run(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    for month in range(1, 6):
        content = to_parquet_bytes(
            make_source_table([trip(f"2023-{month:02}-05", amount=2.5)])
        )
        (tmp_path / f"landing/citycabs_2023-{month:02}.parquet").write_bytes(content)
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example.replace("/lake", str(tmp_path)), {"spark": spark})
    stdout = capsys.readouterr().out
    assert "2023-05" in stdout and "below_minimum_fare" in stdout
