"""Text clean-up and tokenisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default, in code point order:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. Spark's trim() removes only the space.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A token is a maximal run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# One well-formed UTF-8 sequence, written over the upper-case hex of its bytes
# (RFC 3629 table: no overlongs, no surrogates, nothing above U+10FFFF).
_UTF8_SEQUENCE_HEX = "|".join(
    [
        r"[0-7][0-9A-F]",
        r"(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]",
        r"E0[AB][0-9A-F][89AB][0-9A-F]",
        r"(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]",
        r"ED[89][0-9A-F][89AB][0-9A-F]",
        r"F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]",
        r"F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",
        r"F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",
    ]
)
# Walk the hex string byte by byte: keep a well-formed sequence, drop any other byte.
_DROP_INVALID_BYTES = r"\G(?:(" + _UTF8_SEQUENCE_HEX + r")|[0-9A-F]{2})"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip()`` does."""
    return F.btrim(c, F.lit(WHITESPACE))


def repair_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping every byte that is not part of a valid sequence.

    Valid input is only cast. Invalid input is rewritten over its hex form, so a genuine
    U+FFFD in the input survives while the broken bytes around it disappear. The regex runs
    only on rows that need it.
    """
    as_text = raw.cast("string")
    cleaned = F.unhex(F.regexp_replace(F.hex(raw), F.lit(_DROP_INVALID_BYTES), F.lit("$1"))).cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text).when(raw.isNotNull(), cleaned)


def tokens(text: Column) -> Column:
    """Array of the lower-cased tokens of ``text``; null text gives no tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def token_hash(token: Column) -> Column:
    """First 8 hex digits of the MD5 of the token's UTF-8 bytes, as a non-negative long."""
    return F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("long")


def token_bucket(token: Column, num_buckets: int | Column) -> Column:
    """Hash bucket of a token: ``token_hash mod num_buckets``, as an int."""
    b = num_buckets if isinstance(num_buckets, Column) else F.lit(int(num_buckets))
    return F.pmod(token_hash(token), b.cast("long")).cast("int")


def one_line(text: Column) -> Column:
    """Replace every line break (CR, LF or CRLF) by a single space."""
    return F.regexp_replace(text, F.lit(r"\r\n|\r|\n"), F.lit(" "))
