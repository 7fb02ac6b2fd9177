"""Text and integer helpers that match how packet logs are written and read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a Java-style trim: every code point from U+0000 to U+0020.
# Other Unicode spaces (such as the no-break space U+00A0) are kept.
ASCII_BLANKS = "".join(chr(code) for code in range(0x00, 0x21))

# An optional sign followed by ASCII digits: the integer text a log size field may hold.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020; nulls stay null."""
    return F.trim(_col(c), F.lit(ASCII_BLANKS))


def is_long_text(c: Column | str) -> Column:
    """True when the trimmed text is a signed decimal integer that fits in 64 bits.

    Never null: a null input is not an integer.
    """
    t = java_trim(c)
    ok = t.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull()
    return F.coalesce(ok, F.lit(False))


def size_class(bytes_col: Column | str, width: int = 100) -> Column:
    """Packet size class ``(bytes div width + 1) * width``, the division truncating toward zero.

    ``0..99 -> 100``, ``100 -> 200``, ``-1 -> 100``, ``-150 -> 0``.
    """
    b = _col(bytes_col).cast("bigint")
    return (F.call_function("div", b, F.lit(width).cast("bigint")) + 1) * F.lit(width).cast(
        "bigint"
    )
