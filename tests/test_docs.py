import re
from pathlib import Path

from tillhouse.queries.catalog import QUERIES


def test_docs_list_all_queries():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(QUERIES)
