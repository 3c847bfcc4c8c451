"""Strict parsing of RFC 4180 CSV records.

Spark's CSV parser repairs malformed quoting and needs one schema for all files, but each export has
its own header and malformed records must be reported. The quantifiers are possessive, so matching
takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped (doubled) quote is matched as the end of one quoted segment and the start of the next.
_QUOTED_PATTERN = r'(?:"[^"]*+")'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}++|[^",\r\n]*+)'


def raw_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them. Returns null if the quoting is malformed."""
    matched_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )

    def is_full_match(fields: Column) -> Column:
        return F.octet_length(F.concat_ws(",", fields)) == F.octet_length(record)

    return F.get(F.filter(F.array(matched_fields), is_full_match), 0)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape one element of ``raw_fields``."""
    inner = (
        field.cast("binary").substr(F.lit(2), F.octet_length(field) - 2).cast("string")
    )
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether the record continues on the next line. Malformed quoting ends the record at this line."""
    text = F.concat(F.lit('"'), line) if starts_inside else line
    # Counting quotes is much cheaper than the regex, and rules out nearly every ordinary line.
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return (quote_count % 2 != int(starts_inside)) & text.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+{_QUOTED_PATTERN}*+"[^"]*+\z'
    )
