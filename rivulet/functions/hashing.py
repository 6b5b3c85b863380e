"""Deterministic randomness from MD5.

Every random choice in the library is a hash of a unique row id, never of
``rand(seed)``: the result then does not depend on how rows are split into
partitions or batches, a replayed batch draws the same numbers, and an SQL
engine with MD5 reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default salt of every hash in the library.
DEFAULT_SALT = "42"


def md5_prefix60(text: Column) -> Column:
    """Integer value of the first 15 hex digits (60 bits) of ``md5(text)``."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def priority(id_col: Column | str, salt: str = DEFAULT_SALT) -> Column:
    """Sampling priority of a row: ``H('<salt>:' + id)``; larger wins."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    return md5_prefix60(F.concat(F.lit(f"{salt}:"), ident.cast("string")))


def stable_hash(name: str, id_col: Column | str, salt: str = DEFAULT_SALT) -> Column:
    """Per-column random integer: ``H('<salt>:<name>:' + id)``."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    return md5_prefix60(F.concat(F.lit(f"{salt}:{name}:"), ident.cast("string")))
