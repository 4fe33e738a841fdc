"""Domain cleaning and ordered substring rules.

A resolver on a home network appends local search suffixes to names it
cannot answer (``printer.lan``, ``x.wlan0.example``). Cleaning cuts the
name before the first such label; matching is case-sensitive, so
``.LAN`` and ``.land`` stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local search labels stripped by cleaning.
LOCAL_SUFFIXES = ("lan", "wlan0", "#")

# Vendor of a cleaned domain: first rule with a matching substring wins.
DOMAIN_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Flashforge", ("flashforge", "sz3dp")),
    ("Alibaba Cloud", ("alibaba", "aliyuncs")),
    ("NetEase", ("netease", "yunxin", "126.net", "127.net")),
    ("Qiniu", ("qiniu", "qiniuapi")),
    ("Tencent", ("tencent", "myqcloud")),
    ("VoxelShare (Anomaly)", ("voxelshare",)),
)

# Device family of a friendly name: first rule with a matching substring wins.
DEVICE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("3D-Printer", ("3D-Printer",)),
    ("Echo Devices", ("Echo Dot", "Echo Show")),
    ("Ring Cameras", ("Ring #1", "Ring #2", "Ring #3")),
    ("Smart Fans", ("Fan #1", "Fan #2", "Fan #3")),
    (
        "Smart Home",
        (
            "Smart Plug",
            "Smart Switch",
            "Smart Lock",
            "Ecobee",
            "Sprinkler Controller",
            "Robot Vacuum",
            "Garage Door Opener",
        ),
    ),
    ("Kitchen/Grill", ("Traeger Grill", "Oven", "Meater Block")),
    ("Unknown", ("espressif.lan",)),
)

# Map colours of vendor categories; anything else is drawn gray.
CATEGORY_COLORS = {
    "Flashforge": "blue",
    "VoxelShare (Anomaly)": "red",
    "Alibaba Cloud": "green",
    "NetEase": "orange",
    "Qiniu": "lightblue",
    "Tencent": "purple",
}

# Map colours of device families.
GROUP_COLORS = {
    "3D-Printer": "red",
    "Echo Devices": "green",
    "Ring Cameras": "orange",
    "Smart Fans": "lightblue",
    "Smart Home": "purple",
    "Kitchen/Grill": "brown",
    "Other": "cadetblue",
    "Unknown": "blue",
}

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _escape(label: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in label)


def suffix_pattern(suffixes: Sequence[str] = LOCAL_SUFFIXES) -> str:
    """Regex matching the first local label and everything after it."""
    alts = "|".join(_escape(s) for s in suffixes)
    return r"(?s)\.(" + alts + r")(\..*)?\z"


def clean_domain(domain, suffixes: Sequence[str] = LOCAL_SUFFIXES) -> Column:
    """Cut ``domain`` before its first local label; NULL stays NULL."""
    return F.regexp_replace(_col(domain), suffix_pattern(suffixes), "")


def ascii_lower(text) -> Column:
    """Lower-case A-Z only; other characters are left as they are."""
    return F.translate(_col(text), _ASCII_UPPER, _ASCII_LOWER)


def lookup_key(domain) -> Column:
    """Key for matching names to stored answers: ASCII case and one trailing dot ignored."""
    return ascii_lower(F.regexp_replace(_col(domain), r"\.\z", ""))


def first_match(text, rules, default: str = "Other") -> Column:
    """Label of the first rule whose substrings occur in ``text``; NULL text gets ``default``."""
    t = _col(text)
    expr = None
    for label, needles in rules:
        cond = None
        for n in needles:
            c = t.contains(F.lit(n))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def domain_category(clean, rules=DOMAIN_RULES) -> Column:
    return first_match(clean, rules)


def device_group(name, rules=DEVICE_RULES) -> Column:
    return first_match(name, rules)


def lookup(key, mapping: dict, default: str | None = None) -> Column:
    """Value of ``key`` in a small literal mapping, ``default`` when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    val = F.try_element_at(F.create_map(*pairs), _col(key))
    return val if default is None else F.coalesce(val, F.lit(default))
