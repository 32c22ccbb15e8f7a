"""Read raw JSON Lines with strict parsing, preserving malformed lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tidemere.functions import json
from tidemere.functions.names import input_file_path, parent_folder, quoted, sql_text
from tidemere.functions.partitions import folder_name
from tidemere.runtime import collect_metadata, create_empty_df
from tidemere.sources.files import FILES_PER_GROUP, read_files, reading_listed
from tidemere.storage import Folder, unique_suffix

Path = tuple[str, ...]

IS_MALFORMED = "is_malformed"
REJECTED_VALUES = "_refused_values"
MAX_COLUMNS = 20_000


def read_json_lines(spark: SparkSession, paths: Iterable[str | Folder]) -> DataFrame:
    """Read text files into one row per line, with columns `file_path` and `body`."""
    return read_files(spark, paths, "body string", "text").select(
        input_file_path().alias("file_path"), "body"
    )


@contextmanager
def reading_json_files(
    files: DataFrame, files_per_group: int = FILES_PER_GROUP
) -> Iterator[DataFrame]:
    """Yield `read_json_lines` for any number of files listed by `file_path`. Only valid inside the `with` block."""
    spark = files.sparkSession
    with reading_listed(
        spark, files.select("file_path"), files_per_group, read_json_lines
    ) as lines:
        yield (
            create_empty_df(spark, "file_path string, body string")
            if lines is None
            else lines
        )


def write_json_folders(lines: DataFrame, root: Folder) -> dict[str, Folder]:
    """Write captured lines back to files under `root`, in the folders given by their `file_path`.

    Each folder's small files are compacted into a few large ones. Returns the output location of each folder.
    """
    staging = root / ".incoming" / unique_suffix()
    routed = lines.select(parent_folder().alias("folder"), "body")
    routed.select(folder_name("folder").alias("to"), "body").write.partitionBy(
        "to"
    ).text(staging.path)
    folder_names = (
        routed.select("folder").distinct().withColumn("to", folder_name("folder"))
    )
    destinations = {}
    for folder, partition_value in sorted(collect_metadata(folder_names, "folders")):
        destinations[folder] = root / "/".join(
            map(_escape_path_segment, folder.split("/"))
        )
        staged_folder = staging / f"to={partition_value}"
        if destinations[folder].exists():
            for file in staged_folder.find("part-*"):
                (staged_folder / file).move_to(destinations[folder] / file)
        else:
            staged_folder.move_to(destinations[folder])
    return destinations


def _escape_path_segment(name: str) -> str:
    """Escape a folder name taken from the data to prevent path traversal."""
    return quote(name, safe="=") if name.strip(".") else "%" + name


@dataclass(frozen=True)
class JsonSchema:
    """The schema of a JSON table.

    Attributes:
        kinds: The data type at each field path.
        pinned: The types that a job relies on, which override those inferred by a crawl. A pinned field
            becomes a column only once it is in `kinds`.
        contested: The fields for which a crawl found values incompatible with the column type. These
            values are preserved as JSON text in the map column `_refused_values`.
    """

    kinds: Mapping[Path, str] = field(default_factory=dict)
    pinned: Mapping[Path, str] = field(default_factory=dict)
    contested: frozenset[Path] = frozenset()

    @classmethod
    def declare(
        cls,
        required: Mapping[str, str],
        optional: Mapping[str, str] | None = None,
        may_widen: Mapping[str, str] | None = None,
    ) -> JsonSchema:
        """Declare fields by dotted path. Optional ones appear once crawled; all but `may_widen` have pinned types."""
        return cls(
            _with_parent_paths({**required, **(may_widen or {})}),
            _with_parent_paths({**required, **(optional or {})}),
        )

    def extended(self, discovered: DataFrame) -> JsonSchema:
        """Merge in the result of `discover_columns`. Existing columns stay and can only widen from bigint to double."""
        field_types = dict(self.kinds)
        conflicting_paths = set(self.contested)
        for segments, observed_types in sorted(
            collect_metadata(discovered.select("path", "kinds"), "columns", MAX_COLUMNS)
        ):
            path = tuple(segments)
            field_types[path] = self.pinned.get(path) or _evolve_type(
                field_types.get(path), observed_types
            )
            if not json.is_compatible_kind(field_types[path], observed_types):
                conflicting_paths.add(path)
        return replace(self, kinds=field_types, contested=frozenset(conflicting_paths))

    def read(self, lines: DataFrame) -> DataFrame:
        """Parse the lines, adding `is_malformed` and the typed fields; see `query`."""
        for projection in self._steps(lines.columns):
            lines = lines.selectExpr(*projection)
        return lines

    def query(self, source: str, passthrough_columns: Sequence[str]) -> str:
        """Build SQL that selects `passthrough_columns`, `is_malformed` and the typed fields from a table of lines.

        A line that isn't exactly one JSON object is malformed and has no fields. A field whose JSON type
        doesn't match its column is null and doesn't affect the others. Field names match exactly; on a
        case-insensitive name collision, underscores are appended to the column name.
        """
        for projection in self._steps(passthrough_columns):
            source = f"(SELECT {', '.join(projection)} FROM {source})"
        return source[1:-1]

    def _steps(self, passthrough_columns: Sequence[str]) -> list[list[str]]:
        quoted_columns = [quoted(name) for name in passthrough_columns]
        fields = self._columns(
            (), "_members", [*passthrough_columns, IS_MALFORMED, REJECTED_VALUES]
        )
        if self.contested:
            entries = ", ".join(map(self._refused_entry, sorted(self.contested)))
            fields.append(
                (
                    REJECTED_VALUES,
                    f"map_filter(map({entries}), (path, text) -> text IS NOT NULL)",
                )
            )
        return [
            ["*", f"{json.parse_with_sentinel('body')} AS _sealed"],
            # The generator blocks predicate pushdown, which would parse the line again for each filter.
            [
                *quoted_columns,
                f"explode(array({json.unwrap_parsed_value('_sealed', 'body', json.JSON_OBJECT_TYPE)})) AS _members",
            ],
            [
                *quoted_columns,
                f"_members IS NULL AS {IS_MALFORMED}",
                *(f"{sql} AS {quoted(name)}" for name, sql in fields),
            ],
        ]

    def _columns(
        self, parent: Path, map_sql: str, reserved: Sequence[str] = ()
    ) -> list[tuple[str, str]]:
        """Return the name and SQL expression of each column of the object at `parent`."""
        used_names = {"", *(name.lower() for name in reserved)}
        columns = []
        for path in (
            path for path in {**self.pinned, **self.kinds} if path[:-1] == parent
        ):
            name = path[-1]
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            if path in self.kinds:
                columns.append(
                    (name, self._value(path, json.member(map_sql, path[-1])))
                )
        return columns

    def _value(self, path: Path, value_sql: str) -> str:
        if self.kinds[path] != json.STRUCT:
            return json.cast_variant(value_sql, self.kinds[path])
        map_sql = json.object_to_map(value_sql)
        # Parquet can't store a struct without fields.
        fields = self._columns(path, map_sql) or [("_empty", "CAST(NULL AS BOOLEAN)")]
        struct_args = ", ".join(f"{sql_text(name)}, {sql}" for name, sql in fields)
        return f"CASE WHEN {map_sql} IS NOT NULL THEN named_struct({struct_args}) END"

    def _refused_entry(self, path: Path) -> str:
        """Build SQL for a map entry: a field's dotted path, and its JSON text if incompatible with the column type."""
        value_sql = json.member("_members", path[0])
        for name in path[1:]:
            value_sql = json.member(json.object_to_map(value_sql), name)
        is_rejected = f"{self._value(path, value_sql)} IS NULL AND NOT is_variant_null({value_sql})"
        dotted_path = ".".join(quoted(name) if "." in name else name for name in path)
        return f"{sql_text(dotted_path)}, CASE WHEN {is_rejected} THEN to_json({value_sql}) END"


def _evolve_type(current_type: str | None, observed_types: Sequence[str]) -> str:
    """Infer or widen the type of an unpinned column from the types observed by a crawl."""
    if current_type is None:
        return next(
            dtype
            for dtype in (*observed_types, json.MIXED)
            if json.is_compatible_kind(dtype, observed_types)
        )
    return (
        json.DOUBLE
        if current_type == json.BIGINT and json.DOUBLE in observed_types
        else current_type
    )


def _with_parent_paths(declared_types: Mapping[str, str]) -> dict[Path, str]:
    field_types: dict[Path, str] = {}
    for dotted_path, dtype in declared_types.items():
        path = tuple(dotted_path.split("."))
        field_types |= {path[:depth]: json.STRUCT for depth in range(1, len(path))} | {
            path: dtype
        }
    return field_types
