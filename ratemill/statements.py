"""What each named query returns, stated in plain DuckDB SQL over the same tables.

The statements lie beside the queries, in each package's `sql` folder, and the tests compare the
two. They are written for clarity and not for scale. `${name}` stands for the text of `name.sql`,
and `${name(a, b)}` also puts `a` and `b` in the places `$1` and `$2` of that text.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\((.*?)\))?\}")


def statement(name: str, *arguments: str) -> str:
    """The complete SQL of `name`."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    text = re.sub(
        r"\$(\d)", lambda place: arguments[int(place[1]) - 1], path.read_text("utf-8")
    )
    return _INCLUDE_PATTERN.sub(
        lambda part: statement(part[1], *(part[2] or "").split(", ")), text
    )
