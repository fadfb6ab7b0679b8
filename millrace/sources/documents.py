"""Read non-splittable files, such as JSON arrays or CSV uploads, as one row per file."""

from dataclasses import dataclass
from posixpath import split

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from millrace.schemas import BIGINT, INSTANT, TEXT, build_schema
from millrace.sources.folder import Folder
from millrace.sources.named_files import read_text_files
from millrace.sources.task_files import list_files, resolve_task_folder

LISTING_SCHEMA = build_schema(object_key=TEXT, uploaded_at=INSTANT)
DOCUMENT_SCHEMA = build_schema(build_schema(file_id=BIGINT), LISTING_SCHEMA, body=TEXT)

# Internal Hadoop and Millrace paths alongside the documents: checksums, markers, temp files, copies and work folders.
INTERNAL_FILE_PATTERN = (
    r"(\A|/)(\.[^/]+\.crc|_SUCCESS|[._]draft-\p{XDigit}{32}|[^/]*\.parquet)\z"
)
INTERNAL_FOLDER_PATTERN = r"(\A|/)_(temporary|staging|receipts|replaced|enrichment)/"


@dataclass(frozen=True)
class Documents:
    """A document source: a single file, a folder of files or, if `packed`, a Parquet table with one file per row.

    Tasks read unpacked files through `filesystem`, if provided. It must be rooted at their folder.
    """

    location: str
    packed: bool = False
    filesystem: FileSystem | None = None

    def root(self, spark: SparkSession) -> str:
        """Return the folder that the object keys of unpacked files are relative to."""
        return self._root_and_key(spark)[0]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the documents as rows of `file_id`, `object_key`, `uploaded_at` and `body`."""
        return (
            spark.read.schema(DOCUMENT_SCHEMA).parquet(self.location)
            if self.packed
            else self.fetch(self.listing(spark))
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """List the `object_key` and `uploaded_at` of unpacked files, including empty and hidden ones."""
        root, key = self._root_and_key(spark)
        files = list_files(
            spark, resolve_task_folder(spark, root, self.filesystem), key
        ).toDF(*LISTING_SCHEMA.names)
        return files.filter(
            ~col("object_key").rlike(
                f"{INTERNAL_FILE_PATTERN}|{INTERNAL_FOLDER_PATTERN}"
            )
        )

    def fetch(self, files: DataFrame) -> DataFrame:
        """Read a subset of the files from `listing`, returning the same columns as `read`."""
        folder = resolve_task_folder(
            files.sparkSession, self.root(files.sparkSession), self.filesystem
        )
        return read_text_files(files, folder).select(
            xxhash64("object_key").alias("file_id"), *LISTING_SCHEMA.names, "body"
        )

    def _root_and_key(self, spark: SparkSession) -> tuple[str, str]:
        path = Folder(spark, self.location)
        return split(path.qualified) if path.is_file() else (path.qualified, "")
