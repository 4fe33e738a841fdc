"""IPv4 parsing without Python: validation, numeric value, CIDR blocks.

Every expression returns NULL for text that is not a valid address or
block, so malformed, IPv6 or free-text values never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"([0-9]{1,3})"
IPV4_PATTERN = r"^" + r"\.".join([_OCTET] * 4) + r"\z"
CIDR_PATTERN = r"^" + r"\.".join([_OCTET] * 4) + r"/([0-9]{1,2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i).try_cast("long")


def _number(text: Column, pattern: str) -> Column:
    parts = [_part(text, pattern, i) for i in range(1, 5)]
    ok = None
    for p in parts:
        c = p.isNotNull() & (p <= 255)
        ok = c if ok is None else ok & c
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, value)


def ipv4_number(text) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted-quad address, else NULL."""
    return _number(_col(text), IPV4_PATTERN)


def is_ipv4(text) -> Column:
    """True for four decimal parts of 1-3 digits each 0-255; false otherwise (NULL for NULL)."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(ipv4_number(t).isNotNull())


def cidr_length(text) -> Column:
    """Prefix length of a valid ``a.b.c.d/n`` block with no host bits set, else NULL."""
    t = _col(text)
    n = _part(t, CIDR_PATTERN, 5)
    net = _number(t, CIDR_PATTERN)
    valid = net.isNotNull() & n.isNotNull() & (n <= 32)
    host_free = F.pmod(net, F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(32) - n).cast("int"))) == 0
    return F.when(valid & host_free, n.cast("int"))


def cidr_network(text) -> Column:
    """Numeric network address of a block (NULL when ``cidr_length`` is NULL)."""
    t = _col(text)
    return F.when(cidr_length(t).isNotNull(), _number(t, CIDR_PATTERN))


def prefix_of(number, length) -> Column:
    """The top ``length`` bits of a 32-bit address number."""
    return F.call_function("shiftright", _col(number), (F.lit(32) - _col(length)).cast("int"))
