"""Internet addresses in one spelling, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUPS = r"(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?"


def strip_line(line: Column | str) -> Column:
    """The line without one leading byte-order mark, then without spaces, tabs
    and carriage returns at both ends."""
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(F.regexp_replace(c, "\\A\ufeff", ""), F.lit(" \t\r"))


def _groups(text: Column) -> Column:
    """The groups between colons; an empty text has none."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":"))


def canonical_address(text: Column | str) -> Column:
    """An address in the only spelling that this function gives it, null if ``text`` is none.

    IPv4 has four decimal numbers without leading zeros and stays as it is.  IPv6
    may be written in any form of RFC 4291 section 2.2 and comes out as eight
    lower-case groups without leading zeros: ``2001:DB8::1`` becomes
    ``2001:db8:0:0:0:0:0:1``.  An IPv4 tail becomes the last two groups.
    """
    c = F.col(text) if isinstance(text, str) else text
    tail = F.regexp_extract(c, rf":({_IPV4})\z", 1)
    numbers = F.split(tail, r"\.").try_cast("array<int>")

    def group(i: int) -> Column:
        return F.hex(F.get(numbers, F.lit(i)) * 256 + F.get(numbers, F.lit(i + 1)))

    # An IPv4 tail is turned into groups first, so that one form is left.
    groups = F.lower(F.when(tail == "", c).otherwise(F.concat(
        F.substring(c, F.lit(1), F.char_length(c) - F.char_length(tail)), group(0), F.lit(":"), group(2))))
    parts = F.split(groups, "::")
    head, rest = _groups(parts[0]), F.when(F.size(parts) == 2, _groups(F.get(parts, F.lit(1)))).otherwise(
        F.array().cast("array<string>"))
    written = F.size(head) + F.size(rest)
    whole = F.concat(head, F.array_repeat(F.lit("0"), F.greatest(8 - written, F.lit(0))), rest)
    shortened = F.size(parts) == 2
    valid = groups.rlike(rf"\A{_GROUPS}(?:::{_GROUPS})?\z") & F.when(shortened, written <= 7).otherwise(written == 8)
    ipv6 = F.when(valid, F.array_join(F.transform(whole, lambda g: F.regexp_replace(g, r"\A0+(?=.)", "")), ":"))
    return F.when(c.rlike(rf"\A{_IPV4}\z"), c).when(c.contains(":"), ipv6)
