"""End-to-end jobs over a folder of input tables.

Each job function takes ``(spark, tables_dir)`` and returns a DataFrame. Some
jobs have a reference query in SQL next to this module (``<name>.sql``), which
states the same result over the input tables as views; ``reference_sql`` reads
it.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of ``<name>.sql`` in this package.

    A ``{{other}}`` token stands for the statement of ``other.sql``, so shared
    steps (such as the upload list) are written once.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for token in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + token + "}}", reference_sql(token))
    return text
