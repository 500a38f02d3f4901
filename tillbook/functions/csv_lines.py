"""Split CSV lines whose field count and order are not known in advance.

``from_csv`` requires a single schema for all rows and does not report a line's field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers prevent the regex engine from recursing on long fields.
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',({_OPEN_QUOTE_PATTERN}"[^,]*+|[^,]*+)'
_UNTERMINATED_LINE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the line ends in an unterminated quoted field."""
    return line.contains('"') & line.rlike(_UNTERMINATED_LINE_PATTERN)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
