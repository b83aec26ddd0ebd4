"""Streaming landing zone sources that expose each micro-batch as a regular ``Landing``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.sources.inputs import stream_reader
from tripsieve.sources.landing import (
    FolderLanding,
    Landing,
    TableLanding,
    file_name_from_uri,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Arrivals:
    """A file ``stream``; ``open`` builds a ``Landing`` from a micro-batch and the pending files."""

    stream: DataFrame
    open: Callable[[DataFrame, DataFrame], Landing]

    @classmethod
    def in_table(cls, stream: DataFrame) -> Arrivals:
        """Create a source from a stream of ``file_name``, ``landed_at`` and ``content`` rows."""
        return cls(stream, lambda batch, _pending: TableLanding(batch))

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Arrivals:
        """Watch a directory. Only names are streamed and tasks open the files, so any size works.

        Each file name is processed once, so a file must be fully written before it appears.
        """

        def open_batch(file_names: DataFrame, pending: DataFrame) -> Landing:
            # Empty files trigger a micro-batch but produce no rows, so look them up by name.
            empty_files = FolderLanding.expecting(pending, folder).files.filter(
                "size = 0"
            )
            landed_files = file_names.union(empty_files.select("file_name")).distinct()
            return FolderLanding.expecting(landed_files, folder)

        listing = (
            stream_reader(spark)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(folder)
        )
        return cls(
            listing.select(file_name_from_uri(F.col("_metadata.file_path"))), open_batch
        )
