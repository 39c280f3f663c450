"""Read and write files whose names and exact contents come from the data.

Spark's writers cannot set file names or write text verbatim, so tasks write these files through
PyArrow file systems.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchyard.session import overriding
from launchyard.sources.folders import ScratchDir, qualify_path

Batches = Iterator[pa.RecordBatch]
_Rows = Iterator[tuple[str, bytes]]
_Files = Iterator[tuple[str, Iterable[bytes]]]

_COPY_BYTES = 8 * 1024 * 1024

# Arrow batch size for transferring file contents between Spark and a Python worker.
BATCH_BYTES = 2 * 1024 * 1024
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop folder URI to a PyArrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def read_files(filesystem: fs.FileSystem, paths: Iterable[str]) -> Iterator[pa.Array]:
    """Yield file contents in order, in arrays no larger than `BATCH_BYTES` plus one file."""
    buffer, buffered_bytes = [], 0
    for path in paths:
        with filesystem.open_input_stream(path) as stream:
            buffer.append(stream.read())
        buffered_bytes += len(buffer[-1])
        if buffered_bytes >= BATCH_BYTES:
            yield pa.array(buffer, pa.binary())
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.array(buffer, pa.binary())


def write_texts(texts: DataFrame, folder: str) -> None:
    """Write one file per `(path, text)` row. Rows with the same path must have the same text."""

    def generate_files(rows: _Rows) -> _Files:
        seen_paths = set()
        for path, text in rows:
            if path not in seen_paths:
                seen_paths.add(path)
                yield path, [text]

    _write_files_atomically(texts, folder, generate_files)


def write_lists(items: DataFrame, header: str, footer: str, folder: str) -> None:
    """Write one file per path from `(path, order, item)` rows, with a line for each item.

    Items are sorted by `order`, comma-separated and written between `header` and `footer`.
    """

    def generate_files(rows: _Rows) -> _Files:
        for path, lines in groupby(rows, lambda row: row[0]):
            yield path, _wrap_lines(
                header, (b",%b\n" % item for _, item in lines), footer
            )

    sorted_items = items.repartition("path").sortWithinPartitions("path", "order")
    _write_files_atomically(sorted_items.select("path", "item"), folder, generate_files)


def write_long_lists(items: DataFrame, header: str, footer: str, folder: str) -> None:
    """Write files like `write_lists` when they have too many items to sort in a single task.

    A distributed sort writes part files, so each output file's writer only concatenates bytes.
    """
    keyed_items = items.withColumn("file", F.hex("path"))
    with ScratchDir(items.sparkSession) as scratch:
        parts_dir = qualify_path(items.sparkSession, scratch.path("parts"))
        lines = keyed_items.orderBy("file", "order").selectExpr("file", "',' || item")
        lines.write.partitionBy("file").text(parts_dir, compression="none")

        def generate_files(rows: _Rows) -> _Files:
            for path, file_key in rows:
                chunks = _read_part_files(f"{parts_dir}/file={file_key.decode()}")
                yield path, _wrap_lines(header, chunks, footer)

        _write_files_atomically(
            keyed_items.select("path", "file").distinct(), folder, generate_files
        )


def _read_part_files(folder: str) -> Iterator[bytes]:
    """Yield the bytes of Spark's text part files in a folder, in partition order."""
    filesystem, root = open_folder(folder)
    parts = [
        part
        for part in filesystem.get_file_info(fs.FileSelector(root))
        if part.extension == "txt"
    ]
    for part in sorted(
        parts, key=lambda part: (int(part.base_name.split("-")[1]), part.path)
    ):
        with filesystem.open_input_stream(part.path) as stream:
            while chunk := stream.read(_COPY_BYTES):
                yield chunk


def _wrap_lines(header: str, lines: Iterator[bytes], footer: str) -> Iterator[bytes]:
    """Wrap comma-prefixed lines in a header and footer, dropping the first comma."""
    yield f"{header}\n".encode() + next(lines)[1:]
    yield from lines
    yield footer.encode()


def _write_files_atomically(
    rows: DataFrame, folder: str, generate_files: Callable[[_Rows], _Files]
) -> None:
    """Convert each partition's `(path, text)` rows to files and stream them to `folder`.

    Each file is written under a temporary name and then renamed, so a failed or retried task never
    leaves a partial file at the final path.
    """
    folder = qualify_path(rows.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        filesystem, root = open_folder(folder)
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch[0].to_pylist(), batch[1].to_pylist())
        )
        created_subfolders = set()
        for path, chunks in generate_files(pairs):
            subfolder = posixpath.dirname(f"{root}/{path}")
            if subfolder not in created_subfolders:
                filesystem.create_dir(subfolder)
                created_subfolders.add(subfolder)
            temp_path = f"{subfolder}/.{uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, buffer_size=64 * 1024
            ) as stream:
                stream.writelines(chunks)
            filesystem.move(temp_path, f"{root}/{path}")
        yield from ()

    binary_df = rows.toDF("path", "text").selectExpr(
        "path", "binary(coalesce(text, '')) AS bytes"
    )
    with overriding(rows.sparkSession, _SMALL_BATCHES):
        binary_df.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
            "append"
        ).save()
