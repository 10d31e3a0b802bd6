"""Splitting one CSV line into fields with Spark's regular-expression functions.

``csv_fields`` reads a line as exported files are written: a double quote that opens a field begins
quoted text, in which commas are text and a doubled quote is one quote, up to the closing quote or the
end of the line; any other quote is plain text. ``has_fields`` is a stricter check of a file's form: it
takes every pair of quotes as a quoted part, wherever it stands. The patterns use possessive
quantifiers, so a long or malformed line is matched in linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD = r'[^,"]*+(?:"[^"]*+"[^,"]*+)*+'
# The last field may end inside an open quote: every comma after it is then part of the field.
LAST_FIELD = FIELD + r'(?:"[^"]*+)?'
QUOTED = r'"((?:[^"]++|"")*+)"?+'


def has_fields(line: Column, n: int) -> Column:
    """True when the line splits into exactly ``n`` fields with balanced quotes."""
    return line.rlike(f"^(?:{FIELD},){{{n - 1}}}{LAST_FIELD}$")


def csv_fields(line: Column) -> Column:
    """The field values of a line as an array, without the quotes around them; empty values stay empty."""
    written = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",((?:{QUOTED})?+[^,]*+)"), F.lit(1))

    def value(field: Column) -> Column:
        quoted = F.replace(F.regexp_extract(field, f"^{QUOTED}", 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(quoted, F.regexp_replace(field, f"^{QUOTED}", ""))).otherwise(field)

    return F.transform(written, value)
