"""CSV line parsing shared by all jobs that read or audit landing files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field: either quoted (inner quotes doubled) or everything up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?![^,])|[^,]*)'


def is_non_blank(line: Column) -> Column:
    """Return whether a line contains any character other than a space."""
    return F.ltrim(line) != ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, keeping their quotes. An unclosed quote is treated as a literal."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them. Empty fields become null."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
