"""Parse academic years written in a variety of formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Arabic-Indic digits, in their western and eastern forms.
_ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹"
_YEAR_PATTERN = r"\A([0-9]{4})(?:\.0+| *[/-] *([0-9]{4}|[0-9]{2}))?\z"
# Hijri years 1432 to 1443 each began between August and December of Gregorian year (Hijri year + 578).
_HIJRI_YEAR_RANGE = (1432, 1443)
_HIJRI_OFFSET = 578


def starting_year(text: Column) -> Column:
    """Return the calendar year in which the academic year starts, or null if it cannot be parsed.

    Accepts '2016', '2016.0', '2016/2017', '2016-17' and the Hijri '1438', with optional padding and in
    ASCII or Arabic digits. The years in a range must be consecutive. A Hijri range is converted using its
    second year, which begins in the autumn of the academic year: '1437/1438' maps to 2016.
    """
    normalized = F.translate(F.trim(text), _ARABIC_DIGITS, "0123456789" * 2)
    start_str, end_str = (
        F.regexp_extract(normalized, _YEAR_PATTERN, group) for group in (1, 2)
    )
    year = start_str.try_cast("int")
    autumn_year = F.when(end_str == "", year).otherwise(year + 1)
    calendar_year = F.when(
        autumn_year.between(*_HIJRI_YEAR_RANGE), autumn_year + _HIJRI_OFFSET
    ).otherwise(year)
    return F.when((year + 1).cast("string").endswith(end_str), calendar_year)
