"""Column expressions shared by the operators."""

from rivulet.functions.hashing import md5_prefix60, priority, stable_hash
from rivulet.functions.ranges import range_index

__all__ = ["md5_prefix60", "priority", "stable_hash",
           "range_index"]
