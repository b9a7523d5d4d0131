"""List a landing folder of CSV sales files.

``list_landing_objects`` lists every object under a folder with Spark's
binary-file source, selecting path, length and modification time only, so
no file content is loaded; the header of each CSV object is then read from
a bounded prefix of the object (its first line) inside the tasks.

The result is the table ``landing_files`` that the load jobs read;
``martworks.sources.csv_files`` reads the lines of the listed objects. Spark's
binary-file listing skips zero-byte objects and names starting with '_' or '.'.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.contract import MANIFEST_SCHEMA

# Bytes read at a time until the header line ends.
HEADER_READ_BYTES = 1 << 16


def _open(path: str):
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(quote(path, safe=":/@"))
    return fs.open_input_stream(inner)


def _read_headers(batches):
    import csv

    for pdf in batches:
        headers = []
        for path, size in zip(pdf["path"], pdf["size_bytes"]):
            if size == 0 or not path.lower().endswith(".csv"):
                headers.append(None)
                continue
            with _open(path) as stream:
                prefix = part = stream.read(HEADER_READ_BYTES)
                while part and b"\n" not in part:
                    part = stream.read(HEADER_READ_BYTES)
                    prefix += part
            first = prefix.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r")
            headers.append(next(csv.reader([first])) if first else None)
        yield pdf.assign(header=headers)


def list_landing_objects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object under ``folder``: path, file_name, size_bytes, modified_at, header."""
    objects = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            "path",
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return objects.mapInPandas(_read_headers, MANIFEST_SCHEMA)
