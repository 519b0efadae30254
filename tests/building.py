"""Helpers for building test logs, feeds and expected timestamps. All data is synthetic."""

import re
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from probelake.sources.tables import SCHEMAS

MESSAGES = {
    "S": "64 bytes from 192.0.2.1: icmp_seq=1 ttl=60 time=9.5 ms",
    "N": "no answer yet for icmp_seq=1",
    "H": "From 192.0.2.254 Destination Host Unreachable",
    "U": "ping: sendmsg: Network is unreachable",
    "B": "92 bytes from 192.0.2.254: Destination Host Unreachable",
    "X": "PING 192.0.2.1 56(84) bytes of data.",
}


def at(seconds: float) -> datetime:
    """Return the datetime ``seconds`` after 2025-06-02 10:00."""
    return datetime(2025, 6, 2, 10) + timedelta(seconds=seconds)


def stamp(seconds: int | None) -> str | None:
    return None if seconds is None else str(at(seconds))


def make_lines(spec: str) -> list[str]:
    """Build log lines from `MESSAGES` symbols: 'N2' is message N with timestamp ``at(2)``; 'N' has no timestamp."""
    tokens = re.findall(r"([A-Z])(\d*)", spec)
    return [
        (f"[{stamp(int(second))}] " if second else "") + MESSAGES[symbol]
        for symbol, second in tokens
    ]


def make_text(spec: str) -> bytes:
    return "".join(f"{line}\n" for line in make_lines(spec)).encode()


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), SCHEMAS.get(schema, schema)
    )


def make_log(
    spark: SparkSession, specs: dict[str, str], first_seq: int = 1
) -> DataFrame:
    """Build a probe log from one `make_lines` spec per target."""
    rows = [
        (target, *row)
        for target, spec in specs.items()
        for row in enumerate(make_lines(spec), first_seq)
    ]
    return frame(spark, "probe_log", rows)
