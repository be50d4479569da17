"""Folders of landed text files: what lies in them, and their content with the file that each piece is from."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path`` (below ``folder``) and ``bytes`` of every file, empty ones included, which no scan returns."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["folder"]:
                files, root = FileSystem.from_uri(path)
                waiting = [root]
                while waiting:
                    found = files.get_file_info(FileSelector(waiting.pop()))
                    waiting += [entry.path for entry in found if not entry.is_file]
                    yield pd.DataFrame([(entry.path[len(root):].lstrip("/"), entry.size) for entry in found if entry.is_file],
                                       columns=["file_path", "bytes"])

    return spark.createDataFrame([(folder,)], "folder string").mapInPandas(walk, "file_path string, bytes long")


def read_text_files(spark: SparkSession, folder: str, whole: bool = False) -> DataFrame:
    """``file_path`` (below ``folder``) and ``text`` of every line of the files, or of every ``whole`` file."""
    root = FileSystem.from_uri(folder)[1].rstrip("/")
    # Spark gives paths as URLs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(path, F.locate(root, path) + len(root) + 1, F.length(path))
    return spark.read.text(folder, wholetext=whole, recursiveFileLookup=True).select(
        below.alias("file_path"), F.col("value").alias("text"))
