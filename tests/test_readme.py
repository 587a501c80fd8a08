"""Smoke test for the first Python example in the README."""

import re
from pathlib import Path

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_first_example_runs(spark, awkward_dir, capsys):
    example = re.search(r"```python\n(.*?)```", README, re.DOTALL)[1]
    exec(example.replace("tables/", f"{awkward_dir}/"), {})
    assert "mrr_at_10" in capsys.readouterr().out
