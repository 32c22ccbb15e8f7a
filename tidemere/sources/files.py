"""Read raw files from nested folders, and list their paths as a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemere.functions.names import parent_folder
from tidemere.operators.schema import union_widened
from tidemere.runtime import temporary_folder
from tidemere.storage import Folder, literal_path

# By default a stream ignores a new file that is a week older than the newest one it has seen.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}

FILES_PER_GROUP = 100_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_files(
    spark: SparkSession,
    paths: Iterable[str | Folder],
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files and folders recursively into a single DataFrame.

    If a schema is given, only its columns are read and those missing from a file are null. Otherwise,
    the schemas of all files are merged.
    """
    reader = spark.read.format(file_format).option("recursiveFileLookup", True)
    reader = (
        reader.option("mergeSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.load([literal_path(str(path)) for path in paths])


def read_widened(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read Parquet files into a single DataFrame, widening column types that differ between files.

    Spark only merges identical types. If schema merging fails, each half of the files is read recursively and the
    results are widened as in `merge_schemas`. Passing files oldest first keeps the splits per type change low.
    """
    try:
        return read_files(spark, files)
    except Py4JJavaError as error:
        if len(files) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    middle = len(files) // 2
    return union_widened(
        [read_widened(spark, files[:middle]), read_widened(spark, files[middle:])]
    )


@contextmanager
def reading_listed(
    spark: SparkSession,
    names: DataFrame,
    files_per_group: int = FILES_PER_GROUP,
    read: Callable[[SparkSession, Sequence[str]], DataFrame] = read_widened,
) -> Iterator[DataFrame | None]:
    """Yield the rows of the listed files (Parquet by default), or None if there are no files.

    `names` must have a `file_path` column, preceded by any columns to sort the files by, such as `written_at`.
    The yielded DataFrame is only valid inside the `with` block.

    Spark plans a read from a list of paths, so lists longer than `files_per_group` are first compacted group by
    group into a few large files in a temporary folder, which are then read as a single DataFrame.
    """
    collected_files = sorted(names.limit(files_per_group + 1).collect())
    if len(collected_files) <= files_per_group:
        yield (
            read(spark, [file.file_path for file in collected_files])
            if collected_files
            else None
        )
        return
    with temporary_folder(spark, "file-groups") as staging:
        sorted_paths = (
            file.file_path for file in names.sort(*names.columns).toLocalIterator()
        )
        group_paths = []
        while paths := list(islice(sorted_paths, files_per_group)):
            group_paths.append((staging / f"group-{len(group_paths)}").path)
            read(spark, paths).hint("rebalance").write.parquet(group_paths[-1])
        yield read_widened(spark, group_paths)


def compute_listing_fingerprint(folder: Folder) -> str:
    """Fingerprint a folder's recursive listing to detect new files, without opening files or fetching paths."""
    files = read_files(
        folder.spark, [folder], _FILE_SCHEMA, "binaryFile"
    )._jdf.inputFiles()
    paths = (
        getattr(folder.spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(files)
        .toSet()
    )
    return f"{paths.size()}-{paths.hashCode() % 2**32:08x}"


def stream_files(
    folder: Folder,
    schema: StructType | str,
    file_format: str = "parquet",
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the rows of files arriving under a folder. `max_bytes` limits the size of each micro-batch."""
    reader = (
        folder.spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    reader = reader.options(**KEEP_OLD_FILES)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(folder.path)


def list_files(spark: SparkSession, folders: Iterable[str | Folder]) -> DataFrame:
    """Return the `file_path` and `length` of every file under the folders, without opening any."""
    return read_files(spark, folders, _FILE_SCHEMA, "binaryFile").selectExpr(
        "path AS file_path", "length"
    )


def count_small_files(
    spark: SparkSession, folders: Iterable[str | Folder], threshold_bytes: int
) -> DataFrame:
    """Count all files (`n_files`) and those smaller than the threshold (`n_small`) per non-empty `folder`."""
    per_folder = list_files(spark, folders).groupBy(parent_folder().alias("folder"))
    return per_folder.agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("length") < threshold_bytes).alias("n_small"),
    )


def stream_file_names(folder: Folder) -> DataFrame:
    """Stream the `written_at` time and `file_path` of files arriving under a folder, without opening any."""
    files = stream_files(folder, _FILE_SCHEMA, "binaryFile")
    return files.selectExpr(
        "unix_millis(modificationTime) AS written_at", "path AS file_path"
    )
