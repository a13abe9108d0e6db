"""Text normalisation of report labels.

``strip_ws`` removes all leading and trailing Unicode whitespace (tab, no-break space, the
ideographic space and the ASCII separators 0x1C-0x1F), which Spark's ``trim`` does not: it
only removes spaces. ``title_case`` upper-cases a letter that starts the value or follows a
non-letter and lower-cases every other letter, so ``south-east asia`` becomes
``South-East Asia`` and ``2nd class`` becomes ``2Nd Class``; ``initcap`` alone would only
start words after spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace defines it, including 0x1C-0x1F.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"
# Alternating runs of letters and non-letters; each letter run is title-cased on its own.
_RUNS_PATTERN = r"\p{L}+|\P{L}+"


def strip_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; null stays null."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def title_case(c: Column) -> Column:
    """Title-case letter runs: first letter of each run upper, the rest lower."""
    runs = F.regexp_extract_all(c, F.lit(_RUNS_PATTERN), 0)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def upper_strip(c: Column) -> Column:
    """Strip, then upper-case."""
    return F.upper(strip_ws(c))
