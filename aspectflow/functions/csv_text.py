"""Parse CSV content stored in a string column into lines and cells.

Spark's CSV reader uses a single header for the whole scan, but column order varies between annotators' files.
In this parser, a quote opens a quoted cell only at the start of the cell, an unterminated quoted cell runs to the end
of the file, and backslashes and lone carriage returns are literal text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aspectflow.schema import CODES

# Possessive quantifiers keep matching linear in time and constant in stack depth, regardless of cell length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE = rf"(?:\A\x{{FEFF}})?+(?!\r?\n|\z)({_CELL}(?:,{_CELL})*+)"


def split_csv_lines(content: Column | str) -> Column:
    """Split CSV content into header and records, dropping the BOM and empty lines but keeping quoted line breaks."""
    return F.regexp_extract_all(content, F.lit(_LINE), 1)


def _unquote(cell: Column) -> Column:
    unescaped_text = F.replace(
        F.regexp_extract(cell, f'^"({_QUOTED_TEXT})', 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_replace(cell, f'^"{_QUOTED_TEXT}"?', "")
    return F.when(
        cell.startswith('"'), F.concat(unescaped_text, trailing_text)
    ).otherwise(cell)


def parse_csv_line(line: Column | str) -> Column:
    """Parse a CSV line into an array of unquoted cells."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CELL})"), 1),
        _unquote,
    )


def parse_csv_header(content: Column | str) -> Column:
    """Return the cells of the first non-empty line, or null if there is none."""
    return parse_csv_line(F.nullif(F.regexp_extract(content, _LINE, 1), F.lit("")))


def parse_code(cell: Column) -> Column:
    """Parse the code in a label cell, which spreadsheets may pad or write as ``1.0``. Return null if it is invalid."""
    map_entries = ", ".join(f"'{code}', {code}, '{code}.0', {code}" for code in CODES)
    return F.try_element_at(F.expr(f"map({map_entries})"), F.trim(cell))
