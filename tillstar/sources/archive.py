"""Archived landing files, stored as one row per file with its `file_path` and full contents in `file_text`."""

import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources import filesystem
from tillstar.sources.landing import is_order_file

_BYTE_ORDER_MARK = "\ufeff"
_IRREGULAR_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)"


def read_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Split archived files into lines, in the format of `landing.read_lines`. An empty file yields one empty line."""
    text = F.col("file_text")
    text_without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.split(F.replace(text_without_bom, F.lit("\r"), F.lit("\n")), "\n")
    return archive_df.select(
        "file_path", F.posexplode_outer(lines).alias("position", "line")
    )


def extract_archive(archive_df: DataFrame, root: str) -> int:
    """Extract the archived files under `root` and return the number of files written.

    Spark's writers cannot set file names, so each task writes its files directly. Writes are atomic, which makes
    task retries safe and lets a stream watch the root. Paths that are absolute or contain `.` or `..` segments are
    never written: order files with such a path raise an error, and other files are skipped.
    """
    uri = re.sub(r"\As3[an]:", "s3:", filesystem.to_uri(archive_df.sparkSession, root))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                target_path = f"{base_path}/{path}"
                parent_dir = target_path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid4().hex}.part"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, target_path)
            yield batch.select(["file_path"])

    path = F.col("file_path")
    is_irregular = path.rlike(_IRREGULAR_PATH_PATTERN)
    path_error = F.raise_error(
        F.concat(F.lit("order file would lie outside its depot folder: "), path)
    )
    validated_df = archive_df.filter(~is_irregular | is_order_file(path)).select(
        F.when(is_irregular, path_error).otherwise(path).alias("file_path"), "file_text"
    )
    return validated_df.mapInArrow(write_files, "file_path string").count()
