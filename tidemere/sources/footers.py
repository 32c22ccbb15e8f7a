"""Read the schemas of many Parquet files from their footers, on the executors."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def describe_parquet_files(files: DataFrame) -> DataFrame:
    """Return the top-level `columns` and a hash of the full schema (`footer`) for each `file_path`."""

    # Nested and self-contained, so that executors don't need this package installed.
    def read_footers(batches: Iterator) -> Iterator:
        import hashlib
        import re
        from urllib.parse import quote

        import pyarrow as pa
        import pyarrow.fs
        import pyarrow.parquet

        def describe_file(file_path: str) -> dict:
            scheme, host, path = re.fullmatch(
                r"(\w+):(?://([^/]*))?(.*)", file_path, re.DOTALL
            ).groups("")
            uri = f"{scheme.replace('s3a', 's3')}://{host}{quote(path)}"
            file_system, fs_path = pyarrow.fs.FileSystem.from_uri(uri)
            with file_system.open_input_file(fs_path) as file:
                schema = pyarrow.parquet.read_schema(file).remove_metadata()
            digest = hashlib.sha256(schema.serialize()).hexdigest()
            return {"file_path": file_path, "columns": schema.names, "footer": digest}

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    describe_file(file_path)
                    for file_path in batch["file_path"].to_pylist()
                ]
            )

    repartitioned = files.select("file_path").repartition(
        files.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        read_footers, "file_path string, columns array<string>, footer string"
    )
