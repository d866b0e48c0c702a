"""Strict parsing of a single CSV line into fields.

`from_csv` requires one schema for all lines and is permissive about malformed quotes. Here the
schema may vary by line, and malformed quoting is detected rather than repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking, so matching takes linear time and cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_record(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null for a null line or malformed quoting."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )
