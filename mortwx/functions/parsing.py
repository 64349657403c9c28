"""Column expressions that parse the text fields of the raw inputs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so the
parsing runs inside whole-stage code generation on the executors; no Python
worker is involved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a plain decimal number with an optional sign, fraction and
# exponent ("7", "12.0", "-3.25", "1e1", ".5"). Text holding any other
# character is unparsable; this keeps out spellings the JVM's number parser
# would accept, such as "1.5d", "0x1p3", "NaN" or "Infinity". The parser itself
# then rejects malformed arrangements such as "1e" or "+-1".
DECIMAL_CHARACTERS = "0123456789.eE+-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Trimmed text read as a decimal number; NULL when it is not one.

    A character test and the cast replace a regular expression: both are
    cheap per row, which matters on the billions of observations of a load.
    """
    text = F.trim(_col(c))
    plain = F.translate(text, DECIMAL_CHARACTERS, "") == ""
    return F.when(plain, text.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Trimmed text read as a decimal number and truncated toward zero.

    ``"12.0"`` gives 12, ``" 7"`` gives 7 and ``"1e1"`` gives 10. Unparsable
    text, NULL and values outside the integer range give NULL.
    """
    return lenient_double(c).try_cast("int")


def strict_int(c: Column | str) -> Column:
    """Text that is exactly an integer (surrounding spaces allowed); else NULL.

    The checked cast accepts only an optional sign and ASCII digits, so
    ``"12.7"``, ``"1e1"`` and ``"W07"`` give NULL. A failing cast costs many times
    a successful one, so text that starts with a letter is not cast at all.
    """
    text = F.trim(_col(c))
    return F.when(text < ":", text.try_cast("int"))  # signs, digits and spaces come before the colon


def left_of_dash(c: Column | str) -> Column:
    """Text before the first ``-``, less one leading ``Y``; NULL without a dash.

    ``"2015-07"`` gives ``"2015"`` and ``"Y10-19"`` gives ``"10"``.
    """
    c = _col(c)
    head = F.substring_index(c, "-", 1)
    unprefixed = F.when(head.startswith("Y"), head.substr(F.lit(2), F.length(head))).otherwise(head)
    return F.when(F.instr(c, "-") > 0, unprefixed)


def right_of_dash(c: Column | str) -> Column:
    """Everything after the first ``-``; NULL without a dash. ``"a-b-c"`` gives ``"b-c"``."""
    c = _col(c)
    pos = F.instr(c, "-")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))


def period_year(c: Column | str) -> Column:
    """Year of a ``<year>-<week>`` period: the integer before the first dash."""
    return strict_int(left_of_dash(c))


def period_week(c: Column | str) -> Column:
    """Week of a ``<year>-<week>`` period: the integer after the first dash.

    ``"2015-W07"`` and ``"2017-13-1"`` give NULL; ``"2019-5"`` gives 5.
    """
    return strict_int(right_of_dash(c))


def period_week_lenient(c: Column | str) -> Column:
    """Like :func:`period_week`, but also accepts the ``W`` spelling (``2015-W07``)."""
    text = F.trim(right_of_dash(c))
    return strict_int(F.when(text.startswith("W"), text.substr(F.lit(2), F.length(text))).otherwise(text))


def code_prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters of a region code: its ancestor at that level."""
    return F.substring(_col(c), 1, n)


def code_level(c: Column | str) -> Column:
    """Length of a region code, which names its level (5 is a leaf)."""
    return F.length(_col(c))


# One field of a CSV line behind its comma: quoted, with inner quotes doubled, or plain.
CSV_FIELD = ',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def csv_fields(line: Column | str) -> Column:
    """The fields of one CSV line as an array of texts, however many there are.

    A quoted field may hold commas, and a doubled quote in it stands for one.
    Spaces are kept. An empty field is NULL.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD), F.lit(1))

    def plain(field: Column) -> Column:
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when((F.length(field) > 1) & field.startswith('"') & field.endswith('"'), inner).otherwise(field), F.lit(""))

    return F.transform(fields, plain)


def header_names(line: Column | str) -> Column:
    """The column names of a CSV header line, in lower case, without surrounding
    spaces and a byte-order mark."""
    return F.transform(csv_fields(F.regexp_replace(_col(line), "^\uFEFF", "")), lambda name: F.lower(F.trim(name)))


def named_fields(fields: Column | str, names: Column | str, columns: Mapping[str, str]) -> list[Column]:
    """One column per entry of ``columns`` (output name -> header name), picked from
    ``fields`` by the place of its header name in ``names``; NULL where that lacks it."""

    def field(header: str) -> Column:
        place = F.array_position(_col(names), header.lower())
        return F.when(place > 0, F.get(_col(fields), (place - 1).cast("int")))

    return [field(header).alias(name) for name, header in columns.items()]
