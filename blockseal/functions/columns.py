"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# U+200B (zero width space) and U+FEFF (byte-order mark) are not among them.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# A transaction is a corpus line followed by this tag and its replay pass.
TAG_SEPARATOR = " : suffix"
TAG_PATTERN = r"(?s)\A(.*) : suffix([0-9]+)\z"

GENESIS_TEXT = "Genesis block"
GENESIS_PREVIOUS_HASH = "0"
NONCE_LIMIT = 2 ** 32
DEFAULT_DIFFICULTY = 6
DEFAULT_CHUNK = 1_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def block_digest(seq_no, text, nonce, previous_hash) -> Column:
    """Lowercase hex SHA-256 of decimal seq_no, text, decimal nonce and
    previous_hash, UTF-8, joined with no separator. NULL if any part is."""
    return F.sha2(
        F.concat(_c(seq_no).cast("string"), _c(text), _c(nonce).cast("string"), _c(previous_hash)),
        256,
    )


def zeros_prefix(difficulty) -> Column:
    """The string of ``difficulty`` zeros a valid digest must start with."""
    return F.repeat(F.lit("0"), _c(difficulty))


def meets_difficulty(digest, difficulty) -> Column:
    """True when the digest starts with ``difficulty`` hex zeros; more zeros
    also pass. NULL inputs give NULL (callers treat that as false)."""
    return F.startswith(_c(digest), zeros_prefix(difficulty))


def strip_ws(value) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.regexp_replace(_c(value), STRIP_PATTERN, "")


def tag_line(value, pass_no) -> Column:
    """``<line> : suffix<pass_no>``: the transaction text of a replayed line."""
    return F.concat(_c(value), F.lit(TAG_SEPARATOR), _c(pass_no).cast("string"))


def is_tagged(value) -> Column:
    return _c(value).rlike(TAG_PATTERN)


def tag_body(value) -> Column:
    """Text before the last `` : suffix<digits>`` tag; NULL when untagged."""
    return F.when(is_tagged(value), F.regexp_extract(_c(value), TAG_PATTERN, 1))


def tag_pass_no(value) -> Column:
    """Replay pass number of a tagged value; NULL when untagged or beyond
    the range of a bigint."""
    digits = F.regexp_extract(_c(value), TAG_PATTERN, 2)
    return F.when(is_tagged(value), digits.try_cast("bigint"))


def round2_half_even(x) -> Column:
    """Round a double to two decimals on its exact binary value, halves to
    even (Python's ``round(x, 2)``). ``round``/``bround`` round the decimal
    string instead, so 2.675 would become 2.68; format_number does not."""
    return F.regexp_replace(F.format_number(_c(x), 2), ",", "").cast("double")


def epoch_micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def window_start_micros(ts, interval_s) -> Column:
    """Start (epoch microseconds) of the interval_s-second window holding
    ``ts``, windows aligned to 1970-01-01 00:00 UTC."""
    us = epoch_micros(ts)
    seconds = _c(interval_s).cast("bigint")
    width = F.when(seconds > 0, seconds * F.lit(1_000_000)).otherwise(
        F.raise_error(F.concat(F.lit("batch interval must be positive, got "), seconds.cast("string"))))
    return us - F.pmod(us, width)


def window_start(ts, interval_s) -> Column:
    return F.timestamp_micros(window_start_micros(ts, interval_s))


def utf8_bytes(text) -> Column:
    return F.octet_length(_c(text)).cast("bigint")


def leading_zeros(digest) -> Column:
    """Number of leading '0' characters of a string."""
    return F.length(F.regexp_extract(_c(digest), r"\A0*", 0)).cast("int")


def log2_bucket(x) -> Column:
    """floor(log2(x + 1)) computed exactly from the binary form of x + 1."""
    return (F.length(F.bin(_c(x) + F.lit(1))) - F.lit(1)).cast("int")


def whole_seconds_between(start, stop) -> Column:
    """Whole seconds from start to stop, truncated, whole days included."""
    return F.timestamp_diff("SECOND", _c(start), _c(stop))
