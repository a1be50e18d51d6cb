"""Convert ABI names and JSON keys to snake_case column names.

Every uppercase ASCII letter starts a new word, so `tokenID` becomes `token_i_d`. One leading underscore
is stripped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

_WORD_START = "(?=[A-Z])"


def snake_case(name: str) -> str:
    """Convert a name known at planning time to snake_case."""
    return "_".join(re.split(_WORD_START, name)).lower().removeprefix("_")


def snake_case_column(name: Column | str) -> Column:
    """Convert each value in a string column to snake_case."""
    return regexp_replace(lower(regexp_replace(name, _WORD_START, "_")), r"\A_", "")
