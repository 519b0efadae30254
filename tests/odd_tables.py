"""Generate small random tables with a high density of edge cases that are rare in real data.

All names, addresses and malformed lines are synthetic.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from probelake.sources.tables import SCHEMAS

TARGETS = [
    "busy",
    "Busy",
    "busy ",
    "2001:db8::1",
    "büro",
    "a/b",
    ".",
    "",
    "\U0001f310",
    "Ａ",
    "9",
    "x" * 300,
]
SITES = ["north", "north", "north", "south", "unknown", "all", None]

# Central European daylight saving time starts that night: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 30, 1, 57)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,3)": pa.decimal128(5, 3),
}
_REPLY = "64 bytes from 192.0.2.1: icmp_seq={packet} ttl={ttl} time={rtt} ms"
_EDGE_CASE_REPLIES = [
    _REPLY + " (DUP!)",
    "٤ bytes from gateway: icmp_seq={packet} time={rtt} ms",
    "1 bytes from nowhere",
    "8 bytes from 192.0.2.1: icmp_seq=1234567890 icmp_seq=3 ttl=1234567890 time=1.1234567890 ms time=7 ms",
]
_LOSSES = [
    "no answer yet for icmp_seq={packet}",
    "From 192.0.2.254 icmp_seq={packet} Destination Host Unreachable",
    "ping: sendmsg: NETWORK IS UNREACHABLE",
    "connect: No route to host, no answer yet",
    "92 bytes from 192.0.2.254: Destination Host Unreachable time=3 ms",
    "networK İſ unreachable",
]
_OTHER_MESSAGES = [
    "PING {target} (192.0.2.1) 56(84) bytes of data.",
    "PING again",
    " PING indented",
    "Request timeout for icmp_seq={packet}",
    "Destination Net Unreachable",
    "64 BYTES FROM 192.0.2.1",
    "no  answer yet",
    "torn\0line  \x0b\x85",
    " \t",
    "",
]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "",
    "",
    " [{time}] ",
    "[{time} ",
    "[{time}]",
    "({time}] ",
    "[2025-13-45 99:00:{time:%S}] ",
    "[2025-02-29 10:00:{time:%S}] ",
    "[0000-01-01 00:00:{time:%S}] ",
    "[2025-03-30 23:59:60] ",
    "[2025-03-30 24:00:00] ",
    "[2025-03-30T10:00:{time:%S}] ",
    "[２０２５-03-30 10:00:{time:%S}] ",
    "[2025-03-30 10:00:٠١] ",
]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the schema of the named input table."""
    schema = pa.schema(
        [
            (field.split()[0], _ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[name].split(", ")
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Generate all input tables and write each with its rows in random order."""
    rng = Random(seed)
    files = _generate_files(rng)
    tables = {
        "probe_log": _generate_log(rng),
        "probe_feed": _generate_feed(rng),
        "log_files": files,
        "log_copies": _generate_file_copies(rng, files),
        "report_requests": _generate_requests(rng),
        "probe_targets": _generate_inventory(rng),
        "maintenance_windows": _generate_maintenance_windows(rng),
        "trouble_tickets": _generate_tickets(rng),
        "trunk_log": _generate_log(Random(seed + 1)),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))


def _generate_probe_output(
    rng: Random, target: str, count: int
) -> list[tuple[datetime, str]]:
    """Generate (timestamp, message) pairs of probe output. Failures on all targets cluster at the start of a minute."""
    time = START
    packet = rng.choice([1, 4080, 65500])
    ttl = 60
    base_rtt = 10
    loss = None
    output = []
    while len(output) < count:
        time += timedelta(
            seconds=rng.choices(
                [1, 0, -2, 60, 61, 4000, 4 * 86400], [800, 20, 8, 3, 3, 1, 3]
            )[0]
        )
        packet = (
            rng.choices([packet + 1, max(packet - 2, 0), 1], [100, 6, 1])[0] % 65536
        )
        if rng.random() < (0.25 if loss else 0.6 if time.second < 3 else 0.06):
            loss = None if loss else rng.choices(_LOSSES, [6, 2, 1, 1, 2, 1])[0]
        if rng.random() < 0.05:
            ttl = rng.choice([60, 61])
            base_rtt = rng.choice([10, 10, 10, 50])
        default = loss or _REPLY
        template = (
            rng.choice(_OTHER_MESSAGES + _LOSSES + _EDGE_CASE_REPLIES)
            if rng.random() < 0.15
            else default
        )
        text = template.format(
            target=target, packet=packet, ttl=ttl, rtt=base_rtt + rng.randrange(30) / 10
        )
        output += [(time, text)] * rng.choices([1, 2], [30, 1])[0]
    return output


def _lines(rng: Random, target: str, count: int) -> list[str]:
    timestamp_format = rng.choice(["", "[{time}] "])
    lines = []
    for time, text in _generate_probe_output(rng, target, count):
        if rng.random() < 0.15:
            timestamp_format = (
                rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.3 else "[{time}] "
            )
        lines.append(timestamp_format.format(time=time) + text)
    return lines


def _generate_seq_numbers(rng: Random, count: int) -> list[int]:
    seq = rng.choice([0, -40, 2**32 - 40])
    return [
        seq := seq + rng.choices([1, 2, 10**12], [200, 6, 1])[0] for _ in range(count)
    ]


def _generate_log(rng: Random) -> list[tuple]:
    logs = {
        target: _lines(rng, target, 900 if target == "busy" else 200)
        for target in TARGETS
    }
    logs["never stamped"] = [text for _, text in _generate_probe_output(rng, "", 150)]
    logs["never probed"] = ["", "broken\rin\ntwo", "﻿[2025-03-30 02:00:00] PING"]
    logs["never up"] = [
        f"[{START + timedelta(seconds=second)}] no answer yet" for second in range(130)
    ]
    logs["new year"] = [
        f"[{datetime(2024, 12, 31, 23) + timedelta(minutes=minute)}] no answer yet"
        for minute in (58, 59, 60)
    ]
    return [
        (target, *row)
        for target, lines in logs.items()
        for row in zip(_generate_seq_numbers(rng, len(lines)), lines)
    ]


def _generate_feed(rng: Random) -> list[tuple]:
    deliveries = []
    for target in [*TARGETS[:8], "never up", "newcomer"]:
        output = _generate_probe_output(rng, target, 120)
        for index, (seq, (time, text)) in enumerate(
            zip(_generate_seq_numbers(rng, len(output)), output)
        ):
            observed_at = time + timedelta(microseconds=rng.choice([0, 999999]))
            delays = {
                rng.choices([0, 0.5, 45, 90, 86400], [10, 2, 2, 2, 1])[0]
                for _ in range(rng.randint(1, 2))
            }
            for delay in delays:
                message = rng.choices(
                    [text, text + "\r\n\n", None, "no answer yet\nfor two"],
                    [40, 3, 1, 1],
                )[0]
                received_at = START + timedelta(seconds=index + delay)
                delivery = (
                    target,
                    seq,
                    observed_at if rng.random() < 0.95 else None,
                    message,
                    received_at,
                )
                deliveries += [delivery] * rng.choices([0, 1, 2], [1, 30, 1])[0]
    return deliveries


def _generate_file_body(rng: Random) -> bytes | None:
    lines = _lines(rng, "host", rng.choice([3, 60, 120]))
    body = "".join(
        line + rng.choices(["\n", "\r\n", "\r"], [8, 1, 1])[0] for line in lines
    ).encode()
    edge_cases = [
        None,
        b"",
        b"\n\r",
        b"\xef\xbb\xbf" + body,
        body + b"\xed\xa0\x80",
        body + "cut �".encode(),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.4 else body


def _generate_files(rng: Random) -> list[tuple]:
    names = [
        f"ping-{target}.log" for target in [*TARGETS[:5], "", "8.8.8.8", TARGETS[-1]]
    ] + ["PING-A.LOG", ".hidden"]
    paths = [
        f"{folder}/{name}"
        for folder in ("desk", "desk/été", "_lab 2")
        for name in names
    ]
    paths += [
        "desk",
        "ping-busy.log",
        "/rooted/../ping-busy.log",
        "desk//ping-busy.log",
        "desk/",
        "desk/%41~1=+@*",
    ]
    return [(path, _generate_file_body(rng)) for path in paths]


def _generate_file_copies(rng: Random, files: list[tuple]) -> list[tuple]:
    copies = []
    for copy_id in range(50):
        path, body = rng.choice([*files[:20], ("new/ping-busy.log", b"")])
        body = body or b""
        new_body = rng.choice(
            [
                body,
                body[: len(body) // 2],
                body + (_generate_file_body(rng) or b""),
                _generate_file_body(rng),
            ]
        )
        copies.append(
            (copy_id - 5, path, START + timedelta(hours=rng.randrange(3)), new_body)
        )
    return copies


def _generate_requests(rng: Random) -> list[tuple]:
    choices = [
        ["desk", "desk", "desk/été", "desk/", "elsewhere"],
        [None, "", *TARGETS[:5]],
        [None, None, None, "", ".hidden", "ping-busy.log", "ping-busy.log "],
        [None, None, 1, 2, 5, 1000, 0, -1],
        [None, None, "hour", "hour", "day", "day", "", "Day", "detail"],
    ]
    return [(request_id, *map(rng.choice, choices)) for request_id in range(150)]


def _generate_inventory(rng: Random) -> list[tuple]:
    targets = [
        *TARGETS[:-2],
        "never up",
        "new year",
        *[f"spare{index}" for index in range(25)],
    ]
    tiers = [Decimal("50"), Decimal("75.5"), Decimal("99.999"), None]
    return [
        (
            target,
            rng.choice(SITES),
            rng.choice(["fastnet", "fastnet", "fastnet", "unknown", "", None]),
            rng.choices(
                [targets[index - 1], rng.choice(targets), target, "9", None],
                [12, 6, 1, 1, 2],
            )[0],
            rng.choice(tiers),
        )
        for index, target in enumerate(targets)
    ]


def _generate_timestamp(rng: Random) -> datetime:
    return START + timedelta(seconds=rng.randrange(-700, 2400) / 2)


def _generate_maintenance_windows(rng: Random) -> list[tuple]:
    windows = []
    for window_id in range(60):
        start = _generate_timestamp(rng)
        duration = rng.choice([None, -5, 0, 0.25, 1, 7, 7, 20, 70])
        end = None if duration is None else start + timedelta(seconds=duration)
        windows.append((window_id, rng.choice(SITES), start, end))
    ends = {
        "south": START + timedelta(days=5),
        "north": START,
        "all": datetime(9999, 12, 31),
    }
    return windows + [
        (-index, site, START, end) for index, (site, end) in enumerate(ends.items(), 1)
    ]


def _generate_tickets(rng: Random) -> list[tuple]:
    return [
        (
            ticket_id,
            rng.choice([*TARGETS, "never up", "stranger", None]),
            (
                _generate_timestamp(rng) + timedelta(days=rng.choice([0, 0, 0, 2, 9]))
                if ticket_id % 20
                else None
            ),
            rng.choice(["uplink", "wireless", "routing", None]),
        )
        for ticket_id in range(200)
    ]
