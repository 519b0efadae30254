"""Parse and classify individual log lines using only built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
)

# Line statuses. A probe is a line whose status is not OTHER.
FAIL, OK, OTHER = "fail", "ok", "other"

# Messages that ping prints for a lost packet, keyed by loss reason.
LOSS_PHRASES = {
    "no_answer": "no answer yet",
    "host_unreachable": "Destination Host Unreachable",
    "network_unreachable": "Network is unreachable",
    "no_route": "No route to host",
}

# Any Unicode decimal digit. Kawi, Tangsa and Nag Mundari are missing from Java 17's Unicode tables.
_DIGIT_PATTERN = r"[\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}]"
_TIMESTAMP_TEMPLATE = "DDDD-DD-DD DD:DD:DD"
# The ASCII timestamp alternative and the lookahead on a phrase's first letter are performance optimizations.
_TIMESTAMP_PATTERN = r"\[(?:{}|{})\]".format(
    _TIMESTAMP_TEMPLATE.replace("D", r"\d"),
    _TIMESTAMP_TEMPLATE.replace("D", _DIGIT_PATTERN),
)
_LOSS_PATTERN = "(?=[DNdn])(?iu:{})".format("|".join(LOSS_PHRASES.values()))
_NUMBER_PATTERN = r"\d{1,9}(?!\d)"

_MINUTE_PREFIX_BYTES = len("[YYYY-MM-DD HH:MM:")
_SECOND_SUFFIXES = [f"{second:02d}]" for second in range(60)]


def is_failure(line: Column) -> Column:
    """Return whether the line contains a packet loss phrase (case-insensitive)."""
    # Every loss phrase contains an N and a normal reply does not, so most lines skip the regex.
    return (line.contains("n") | line.contains("N")) & line.rlike(_LOSS_PATTERN)


def is_success(line: Column) -> Column:
    """Return whether the line reports a reply. A line can be both a reply and a loss."""
    # Only replies with a non-default packet size need the regex.
    return line.contains("64 bytes from") | (
        line.contains(" bytes from") & line.rlike(f"{_DIGIT_PATTERN} bytes from")
    )


def status_from_flags(failure: Column, success: Column) -> Column:
    """Derive the status from the `is_failure` and `is_success` flags. Failure takes precedence."""
    return when(failure, FAIL).when(success, OK).otherwise(OTHER)


def status(line: Column) -> Column:
    """Classify a line as 'fail' (loss), 'ok' (reply) or 'other', in that order of precedence."""
    return status_from_flags(is_failure(line), is_success(line))


def has_stamp(line: Column) -> Column:
    """Return whether the line starts with a bracketed timestamp. Only the format is checked."""
    return line.rlike(f"^{_TIMESTAMP_PATTERN}")


def stamp(line: Column) -> Column:
    """Extract the line's timestamp string without its brackets, or null if absent."""
    return when(has_stamp(line), substring(line, 2, len(_TIMESTAMP_TEMPLATE)))


def extract_minute_prefix(line: Column) -> Column:
    """Extract the leading bytes where '[YYYY-MM-DD HH:MM:' is expected, without validating them."""
    return substring(line.cast("binary"), 1, _MINUTE_PREFIX_BYTES).cast("string")


def extract_second(line: Column) -> Column:
    """Extract the seconds (0-59) between `extract_minute_prefix` and the closing bracket, or null if invalid."""
    suffix = substring(line.cast("binary"), _MINUTE_PREFIX_BYTES + 1, 3).cast("string")
    return when(suffix.isin(_SECOND_SUFFIXES), substring(suffix, 1, 2).cast("int"))


def loss_reason(line: Column) -> Column:
    """Return the reason for the first loss phrase in the line, or null if there is none."""
    phrase = regexp_extract(line, _LOSS_PATTERN, 0)
    reasons = [
        when(phrase.rlike(f"(?iu){text}"), reason)
        for reason, text in LOSS_PHRASES.items()
    ]
    return when(is_failure(line), coalesce(*reasons))


def icmp_seq(line: Column) -> Column:
    """Extract the ICMP sequence number, or null if absent."""
    return _extract_first_match(line, f"icmp_seq=({_NUMBER_PATTERN})").cast("int")


def ttl(line: Column) -> Column:
    """Extract the reply's time to live, or null if absent."""
    return _extract_first_match(line, f"ttl=({_NUMBER_PATTERN})").cast("int")


def rtt_ms(line: Column) -> Column:
    """Extract the round-trip time in milliseconds, or null if absent."""
    return _extract_first_match(
        line, rf"time=({_NUMBER_PATTERN}(?:\.{_NUMBER_PATTERN})?) ms"
    ).cast("double")


def is_duplicate(line: Column) -> Column:
    """Return whether ping marked the reply as a duplicate."""
    return line.contains("(DUP!)")


def latency_sample_ms(line: Column, line_status: Column) -> Column:
    """Return the round-trip time for a successful, non-duplicate reply; otherwise null."""
    return when((line_status == OK) & ~is_duplicate(line), rtt_ms(line))


def is_banner(line: Column) -> Column:
    """Return whether the line is ping's startup banner."""
    return line.contains("PING ") & line.rlike(f"^(?:{_TIMESTAMP_PATTERN} )?PING ")


def shape(line: Column, target: Column) -> Column:
    """Return the message template: strip the timestamp, and mask the target as '*' and each number as '#'."""
    message = regexp_replace(line, f"^{_TIMESTAMP_PATTERN} ?", "")
    return regexp_replace(replace(message, target, lit("*")), "[0-9]+", "#")


def _extract_first_match(line: Column, pattern: str) -> Column:
    return get(regexp_extract_all(line, lit(pattern), 1), 0)
