"""Read directories of JSON files that contain one document each."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.conditions import first_match
from orderloom.functions.strict_json import parse_json_document
from orderloom.session import shuffle_partitions
from orderloom.shipping import ship_package
from orderloom.sources.files import Folder, resolve_arrow_path

_NAME_PATTERN = "*.{[jJ][sS][oO][nN],[jJ][sS][oO][nN].gz}"
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})


class JsonFileSource:
    """Reader for the `*.json` files (case-insensitive, optionally gzipped) under `folder`.

    Documents are not splittable, so reads are parallelised across files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, folder).absolute()
        self._scan = spark.read.text(
            folder,
            wholetext=True,
            pathGlobFilter=_NAME_PATTERN,
            recursiveFileLookup=True,
        )

    def texts(self) -> DataFrame:
        """Return the `path` and text `body` of each non-empty file. Invalid UTF-8 gives null."""
        body = F.try_validate_utf8("value").alias("body")
        # Scans return paths as URIs. Escape plus signs so they are not decoded as spaces.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        return self._scan.select(path.alias("path"), body)

    def empty_files(self) -> DataFrame:
        """Return the `path` of each zero-byte file, which Spark scans always skip.

        Listing runs on the executors: one task lists the root directory, then its subdirectories
        are repartitioned and listed in parallel.
        """
        spark = self._scan.sparkSession
        schema = "path string, is_folder boolean"
        ship_package(spark)
        root_df = spark.createDataFrame(
            pa.table([[self._folder], [True]], schema=_LISTING_SCHEMA)
        )
        children_df = root_df.mapInArrow(
            lambda batches: _expand_folders(batches, recursive=False), schema
        )
        repartitioned_df = children_df.repartition(shuffle_partitions(spark), "path")
        listing_df = repartitioned_df.mapInArrow(
            lambda batches: _expand_folders(batches, recursive=True), schema
        )
        return listing_df.filter(~F.col("is_folder")).select("path")

    def values(self, schema: str) -> DataFrame:
        """Return one row per file: `path`, `status` and the content parsed with `schema` as `value`.

        The status is `parsed`, or the reason the value is null: `empty`, `not_json` (which includes
        trailing content after the first value) or `other_shape` (valid JSON with a schema mismatch).
        """
        body = F.col("body")
        parsed_df = self.texts().withColumn("parsed", parse_json_document(body, schema))
        status = first_match(
            {
                "parsed": F.isnotnull("parsed"),
                "not_json": parse_json_document(body, "string").isNull(),
            },
            "other_shape",
        )
        non_empty_df = parsed_df.select(
            "path", status.alias("status"), F.col("parsed")[0].alias("value")
        )
        empty_files_df = self.empty_files().withColumn("status", F.lit("empty"))
        return non_empty_df.unionByName(empty_files_df, allowMissingColumns=True)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into its subdirectories and empty JSON files, skipping hidden ones."""
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(False))
        for folder in batch.filter(batch["is_folder"])["path"].to_pylist():
            filesystem, root = resolve_arrow_path(folder)
            entries = []
            for info in filesystem.get_file_info(
                fs.FileSelector(root, recursive=recursive)
            ):
                relative_path = info.path.removeprefix(root)
                is_json = relative_path.removesuffix(".gz").lower().endswith(".json")
                is_hidden = "/." in relative_path or "/_" in relative_path
                if not is_hidden and (not info.is_file or is_json and info.size == 0):
                    entries.append(
                        {"path": folder + relative_path, "is_folder": not info.is_file}
                    )
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)
