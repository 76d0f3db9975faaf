"""Split CSV text into records and cells.

Spark's CSV reader applies one column order to all files in a folder and can't distinguish a short record from
one with empty cells, so files with varying schemas are parsed with these expressions. They follow RFC 4180 with
LF or CRLF line endings; a quote that doesn't enclose a whole cell is treated as a literal character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

# All repetition uses possessive quantifiers, so long cells can't overflow the regex engine's stack.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|(?<![^,\n])"{QUOTED_CONTENT_PATTERN}"(?=,|\r?\n|\z)|"|\r(?!\n))++'
)
_CELL_PATTERN = rf',"?((?<="){QUOTED_CONTENT_PATTERN}(?="(?:,|\z))|(?<=,)[^,]*+)'


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line endings and empty lines."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_cells(record: Column) -> Column:
    """Split a record into cells and strip their enclosing quotes. Embedded quotes stay escaped (doubled)."""
    regex_cells = regexp_extract_all(concat(lit(","), record), lit(_CELL_PATTERN), 1)
    return when(record.contains('"'), regex_cells).otherwise(split(record, ","))
