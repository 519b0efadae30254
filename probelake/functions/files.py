"""Column expressions for log file naming, encoding validation and line splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    is_valid_utf8,
    lit,
    nullif,
    regexp_extract,
    replace,
    size,
    split,
    transform,
    when,
)

# File rejection reasons.
NO_BODY = "no_body"
BAD_ENCODING = "bad_encoding"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def log_file_name(target: Column) -> Column:
    """Return the log file name for a target."""
    return concat(lit("ping-"), target, lit(".log"))


def target_of(path: Column) -> Column:
    """Extract the target from a path, or null if the file name does not match ``ping-<target>.log``."""
    return nullif(regexp_extract(path, r"(?:^|/)ping-([^/]+)\.log\z", 1), lit(""))


def unreadable_reason(content: Column) -> Column:
    """Return the rejection reason for a file's content, or null if it is valid UTF-8."""
    return when(content.isNull(), NO_BODY).when(
        ~is_valid_utf8(content.cast("string")), BAD_ENCODING
    )


def ends_mid_line(text: Column) -> Column:
    """Return whether the text ends with an unterminated line."""
    return (text != "") & ~text.endswith("\n") & ~text.endswith("\r")


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CRLF or CR, dropping the line terminators."""
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    trailing_empty_count = (~ends_mid_line(text)).cast("int")
    # Bind the split result to a lambda variable via a single-element array, so the text is split only once.
    wrapped_parts = array(split(normalized, "\n"))
    return transform(
        wrapped_parts,
        lambda parts: F.slice(parts, 1, size(parts) - trailing_empty_count),
    )[0]
