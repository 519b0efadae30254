"""Byte-level file I/O that runs on executors for `probelake.sources.folders`.

Spark's text source is unsuitable here: it fails on file names containing a colon (as in logs of
IPv6 targets), skips empty and dot-prefixed files, drops byte-order marks and offers no control
over output file names. These functions only read and write lines; Spark does all the parsing.
"""

import posixpath
import re
import sys
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

from probelake.functions.files import BAD_ENCODING, NO_BODY

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE = {"location": pa.string(), "file_path": pa.string()}
_RANGE = {"start": pa.int64(), "end": pa.int64()}
FILE_SCHEMA = pa.schema({**_FILE, "size": pa.int64()})
BLOCK_SCHEMA = pa.schema(
    {
        **_FILE,
        **_RANGE,
        "lines": pa.int64(),
        "checksum": pa.int64(),
        "reason": pa.string(),
    }
)
TEXT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "first_seq": pa.int64(), "lines": pa.list_(pa.string())}
)

_BATCH_BYTES = 8 << 20
_LINE_ENDING = re.compile(rb"\r\n|\r|\n")

# Markers used in escaped paths. Each contains a character that is always escaped, so they are unambiguous.
_EMPTY = "="
_NO_EXTENSION = ".@"
_CONTINUED = "+/+"
_MAX_NAME_LENGTH = 200

# Flat layouts are hashed into this many bucket folders, "~00" to "~ff", so that they can be listed in parallel.
NUM_BUCKETS = 256
_BUCKET_PATTERN = "~[0-9a-f]{2}/"
_PART_PATTERN = r"part-\d{10}-\d{10}\.txt"
_LOG_PART_PATTERN = re.compile(rf"(?s)((?:.*/)?){_BUCKET_PATTERN}(.+)/{_PART_PATTERN}")


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def escape_path(path: str, nested: bool = True) -> str:
    """Encode a string as a relative path that is safe on any file system, including case-insensitive ones.

    With ``nested``, slashes are folder separators. Only file names contain a dot, so they never collide with folders.
    Otherwise, the string is encoded as a single name inside its hash bucket.
    """

    def escape(segment: str, unsafe_pattern: str) -> str:
        return (
            re.sub(
                unsafe_pattern, lambda match: "%" + match[0].encode().hex("%"), segment
            )
            or _EMPTY
        )

    def split_long_name(segment: str) -> str:
        return _CONTINUED.join(
            segment[i : i + _MAX_NAME_LENGTH]
            for i in range(0, len(segment), _MAX_NAME_LENGTH)
        )

    *folders, name = path.split("/") if nested else [path]
    name = escape(name, r"^\.|[^a-z0-9._-]")
    segments = [
        *(escape(folder, "[^a-z0-9_-]") for folder in folders),
        name if "." in name else name + _NO_EXTENSION,
    ]
    return ("" if nested else f"~{crc32(path.encode()) % NUM_BUCKETS:02x}/") + "/".join(
        map(split_long_name, segments)
    )


def unescape_path(location: str) -> str:
    """Decode a path produced by `escape_path`."""
    name = re.sub(f"^{_BUCKET_PATTERN}", "", location)
    for marker in (_CONTINUED, _NO_EXTENSION, _EMPTY):
        name = name.replace(marker, "")
    return unquote(name)


def find_text_files(uri: str, name: str) -> list[dict]:
    """Return `FILE_SCHEMA` rows for the named file in a folder, or for all part files of the named log."""
    fs, root = open_folder(uri)
    for location in (escape_path(name, nested=False), name):
        candidates = [fs.get_file_info(f"{root}/{location}")]
        if candidates[0].type == FileType.Directory:
            entries = fs.get_file_info(FileSelector(candidates[0].path))
            candidates = [
                entry
                for entry in entries
                if re.fullmatch(_PART_PATTERN, entry.base_name)
            ]
        if files := [
            (posixpath.relpath(entry.path, root), name, entry.size)
            for entry in candidates
            if entry.is_file
        ]:
            return [dict(zip(FILE_SCHEMA.names, file)) for file in files]
    return []


def plan_listing(uri: str, num_tasks: int) -> list[tuple[str, bool]]:
    """Traverse breadth-first until there are enough folders for ``num_tasks``; return (folder, recursive) pairs."""
    fs, root = open_folder(uri)
    visited, frontier = [], [root]
    while frontier and len(frontier) < min(num_tasks, NUM_BUCKETS // 2):
        visited += frontier
        entries = (
            entry
            for folder in frontier
            for entry in fs.get_file_info(FileSelector(folder))
        )
        frontier = [entry.path for entry in entries if entry.type == FileType.Directory]
    return [(folder, False) for folder in visited] + [
        (folder, True) for folder in frontier
    ]


def list_files(
    folders: Iterator[pa.RecordBatch], uri: str, escaped: bool
) -> Iterator[pa.RecordBatch]:
    """List the files for each (folder, recursive) row, yielding `FILE_SCHEMA` batches."""
    fs, root = open_folder(uri)
    for batch in folders:
        for row in batch.to_pylist():
            files = []
            for entry in fs.get_file_info(
                FileSelector(row["folder"], recursive=row["recursive"])
            ):
                if entry.is_file:
                    location = posixpath.relpath(entry.path, root)
                    files.append(
                        {
                            "location": location,
                            "file_path": _get_logical_path(location, escaped),
                            "size": entry.size,
                        }
                    )
            yield pa.RecordBatch.from_pylist(files, FILE_SCHEMA)


def inspect_blocks(
    blocks: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Validate, count and checksum the lines that start in each byte range, yielding `BLOCK_SCHEMA` batches.

    Missing files and permission errors are reported as unreadable. Other I/O errors fail the task so Spark retries it.
    """
    fs, root = open_folder(uri)
    for batch in blocks:
        block_rows = batch.to_pylist()
        for block in block_rows:
            try:
                with fs.open_input_file(f"{root}/{block['location']}") as file:
                    start, end = (
                        _next_line_start(file, block[bound], block["size"])
                        for bound in ("start", "end")
                    )
                    body = file.read_at(end - start, start)
                body.decode()
                block.update(
                    start=start,
                    end=end,
                    lines=len(body.splitlines()),
                    checksum=crc32(body),
                )
            except (FileNotFoundError, PermissionError):
                block["reason"] = NO_BODY
            except UnicodeDecodeError:
                block["reason"] = BAD_ENCODING
        yield pa.RecordBatch.from_pylist(block_rows, BLOCK_SCHEMA)


def read_blocks(blocks: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """Read inspected blocks, yielding `TEXT_SCHEMA` batches of a few megabytes each."""
    fs, root = open_folder(uri)
    buffered_rows, buffered_bytes = [], 0
    for block in (block for batch in blocks for block in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{block['location']}") as file:
            body = file.read_at(block["end"] - block["start"], block["start"])
        if crc32(body) != block["checksum"]:
            raise OSError(f"file changed while it was being read: {block['file_path']}")
        buffered_rows.append({**block, "lines": body.splitlines()})
        buffered_bytes += len(body)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, TEXT_SCHEMA)
            buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, TEXT_SCHEMA)


def write_files(
    pieces: Iterator[pa.RecordBatch], uri: str, nested: bool, workspace: str
) -> Iterator[pa.RecordBatch]:
    """Write sorted (file_path, part, body) rows to a folder and yield each file's location.

    If part is empty, the path names a file; otherwise it names the folder containing that part file.
    Each file is staged in ``workspace`` and moved into place once complete, which isolates task
    attempts. An existing file is left untouched; `FileExistsError` is raised if its size differs.
    """
    (fs, root), (_, staging_path) = open_folder(uri), open_folder(workspace)
    for (path, part), chunks in groupby(
        _concat_pieces_by_file(pieces), key=lambda chunk: chunk[0]
    ):
        temp_path = f"{staging_path}/{uuid4().hex}"
        location = f"{root}/{escape_path(path, nested)}/{part}".rstrip("/")
        with fs.open_output_stream(temp_path, compression=None) as file:
            size = sum(file.write(content) for _, content in chunks)
        existing = fs.get_file_info(location)
        if existing.type == FileType.NotFound:
            fs.create_dir(posixpath.dirname(location))
            fs.move(temp_path, location)
        elif existing.size != size:
            raise FileExistsError(location)
        yield pa.record_batch({"location": [location]})


def _get_logical_path(location: str, escaped: bool) -> str:
    """Return the logical path of a physical file. All part files of a log share one logical path."""
    if part_match := _LOG_PART_PATTERN.fullmatch(location):
        return part_match[1] + unescape_path(part_match[2])
    return unescape_path(location) if escaped else location


def _concat_pieces_by_file(
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, str], pa.Buffer]]:
    """Concatenate the bodies of consecutive rows in each batch that belong to the same file."""
    for batch in pieces:
        paths, parts, bodies = batch["file_path"], batch["part"], batch["body"]
        run_ends = sorted(
            {
                end
                for column in (paths, parts)
                for end in pc.run_end_encode(column).run_ends.to_pylist()
            }
        )
        contents = pc.binary_join(
            pa.ListArray.from_arrays([0, *run_ends], bodies),
            pa.scalar(b"", bodies.type),
        )
        for end, content in zip(run_ends, contents):
            yield (paths[end - 1].as_py(), parts[end - 1].as_py()), content.as_buffer()


def _next_line_start(
    file: pa.NativeFile, position: int, size: int, chunk_size: int = 4096
) -> int:
    """Return the offset of the first line starting at or after ``position``, or ``size`` if there is none."""
    if position == 0:
        return 0
    for offset in range(position - 1, size, chunk_size):
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        line_ending = _LINE_ENDING.search(
            file.read_at(min(chunk_size + 1, size - offset), offset)
        )
        if line_ending and line_ending.start() < chunk_size:
            return offset + line_ending.end()
    return size
