"""Column expressions (Column -> Column), all native Spark functions without UDFs."""

from tableclean.functions.dates import DATE_FORMATS, parse_date_column, parse_dates, try_parse_date
from tableclean.functions.phone import standardize_phone
from tableclean.functions.text import strip_space, title_case, utc_text

__all__ = [
    "DATE_FORMATS", "parse_date_column", "parse_dates", "try_parse_date", "standardize_phone",
    "strip_space", "title_case", "utc_text",
]
