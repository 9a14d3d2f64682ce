"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, line
# tabulation, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space (U+2000-U+200A), line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(c: Column) -> Column:
    """Remove all leading and trailing Unicode white space.

    ``F.trim`` only removes spaces; tabs, newlines and no-break spaces must go too.
    """
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def capitalize_name(c: Column) -> Column:
    """Strip, then upper-case the first character and lower-case the rest.

    ``' mARY ANN'`` becomes ``'Mary ann'``; unlike ``initcap`` later words keep
    no capital.
    """
    s = strip_text(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(s.substr(F.lit(2), F.length(s))))


def normalize_email(c: Column) -> Column:
    """Strip and lower-case; no validation."""
    return F.lower(strip_text(c))


def normalize_code(c: Column) -> Column:
    """Strip and upper-case a code (postcode, MAC address, serial); inner text is kept."""
    return F.upper(strip_text(c))


def null_sentinels(c: Column) -> Column:
    """Turn exactly ``'None'`` and the empty string into NULL (case-sensitive, untrimmed)."""
    return F.when(~c.isin("None", ""), c)
