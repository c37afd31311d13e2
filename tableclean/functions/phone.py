"""Nigerian mobile numbers rewritten to the international form 234 + ten digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators deleted before the number is checked: Unicode whitespace (as in
# Python's str.isspace), hyphens, round brackets and dots.
PHONE_SEPARATORS = r"(?U)[\s\x{1c}-\x{1f}\-().]"


def standardize_phone(c, country_code: str = "234", digits: int = 10) -> Column:
    """Rewrite a phone as ``country_code`` followed by exactly ``digits`` digits, or null.

    Steps, in order: null stays null; delete whitespace, hyphens, round brackets
    and dots; delete one leading '+', then one leading '00'; a leading trunk '0'
    becomes the country code; a value not starting with the country code gets it
    prepended; keep the result only if it is the country code plus exactly
    ``digits`` ASCII digits.  Other characters (slashes, letters) make the value
    fail.  Applying the rule to its own output gives the output back.
    """
    raw = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(raw.cast("string"), PHONE_SEPARATORS, "")
    s = F.regexp_replace(s, r"^\+", "")
    s = F.regexp_replace(s, r"^00", "")
    s = F.regexp_replace(s, r"^0", country_code)
    s = F.regexp_replace(s, rf"^(?!{country_code})", country_code)
    # Each step reads the previous one exactly once; the final check keeps the
    # value via a one-element array so it is not computed a second time.
    pattern = rf"^{country_code}[0-9]{{{digits}}}\z"
    return F.try_element_at(F.filter(F.array(s), lambda v: v.rlike(pattern)), F.lit(1))
