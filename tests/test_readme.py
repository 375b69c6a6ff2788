"""Tests for the README's quick start example and configuration table."""

import re
from pathlib import Path

from telltale.plans import limits

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_quick_start_example_runs(spark, capsys):
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], {})
    output = capsys.readouterr().out
    assert "[milk, tea]|1.386294361" in output and "[milk, rice]|1.386294361" in output


def test_every_limit_is_documented_with_its_default():
    for limit in vars(limits).values():
        if isinstance(limit, limits.Limit):
            assert (
                f"| `{limit.key.removeprefix('spark.telltale.')}` | {limit.default:,} |"
                in README
            )
