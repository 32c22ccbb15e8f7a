"""Table crawler: infer the schema of a raw JSON table and register its folders as partitions."""

from __future__ import annotations

import os.path
from collections.abc import Iterable, Mapping, Sequence
from itertools import takewhile
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tidemere.errors import WriteConflict
from tidemere.functions.names import (
    parent_folder,
    has_column,
    quoted_list,
    percent_decode_sql,
)
from tidemere.functions.partitions import UNPARTITIONED
from tidemere.operators.discovery import (
    FILES_PER_FOLDER,
    discover_columns,
    extend_columns,
    sample_files,
)
from tidemere.runtime import (
    collect_metadata,
    create_empty_df,
    materialize,
    create_small_df,
)
from tidemere.sources.files import list_files
from tidemere.sources.json_lines import (
    MAX_COLUMNS,
    JsonSchema,
    Path,
    reading_json_files,
)
from tidemere.storage import Folder
from tidemere.tables.catalog import CatalogEntry, TableLayout, PartitionLocation
from tidemere.tables.store import TableStore

FOLDER_COLUMN = "_folder"

_INVENTORY_SCHEMA = "path array<string>, column_type string, first_crawl int, last_crawl int, type_conflict boolean"
_INFERRED_KINDS_SCHEMA = "path array<string>, kinds array<string>"
_FOLDERS, _KINDS = "folders", "kinds"


class JsonCrawler:
    """Keeps a JSON table's catalog entry in sync with its files.

    The files are registered as the text table `<name>_lines`, with one partition per folder. `<name>` is a view
    that parses them strictly (see `JsonSchema.query`). In addition to the JSON fields, the view exposes each
    line's raw `body`, an `is_malformed` flag, and its `_folder` relative to the root.

    Schema evolution is additive: new columns, including nested ones, are added and existing columns are never
    dropped. Results of earlier crawls are persisted in `state`, so a crawl only needs to read new files.

    Args:
        declared: Fields whose types a job depends on. These override the inferred types.
        widen: Whether to widen an existing column to a fractional or string type when such values appear. If
            False, the column keeps its type and those values are read as null.
    """

    def __init__(
        self,
        entry: CatalogEntry,
        root: Folder,
        state: Folder,
        declared: JsonSchema = JsonSchema(),
        widen: bool = True,
    ) -> None:
        self.entry = entry
        self.root = root
        self._state = TableStore(state)
        self._declared = declared
        self._widen = widen

    def inventory(self) -> DataFrame:
        """Return all columns discovered so far (see `extend_columns`). Crawls are numbered from 0."""
        return (
            self._state.read()
            if self._state.head()
            else create_empty_df(self.root.spark, _INVENTORY_SCHEMA)
        )

    def crawl(
        self,
        per_folder: int | None = FILES_PER_FOLDER,
        *,
        new_folders_only: bool = False,
    ) -> DataFrame:
        """Crawl the files under the root and return the discovered columns. Only sampled files are opened."""
        files = list_files(self.root.spark, [self.root])
        if new_folders_only:
            files = files.filter(
                ~parent_folder().isin(
                    list(self._state.head().notes.get(_FOLDERS, {}).values())
                )
            )
        if per_folder is not None:
            files = sample_files(files, per_folder)
        folders = [
            row[0]
            for row in collect_metadata(
                files.select(parent_folder()).distinct(), "folders"
            )
        ]
        with reading_json_files(files) as lines:
            return self.crawl_lines(lines, {folder: folder for folder in folders})

    def crawl_lines(
        self,
        lines: DataFrame,
        locations: Mapping[str, str | Folder],
        *,
        keep_folders: bool = True,
    ) -> DataFrame:
        """Crawl an existing DataFrame of lines (`file_path`, `body`) and return the discovered columns.

        `locations` maps each folder of the input to its storage location. If `keep_folders` is False, any other
        previously registered folders are dropped from the table.
        """
        self._claim_name()
        discovered = materialize(discover_columns(lines), "columns")
        head = self._state.head()
        folders = dict(head.notes.get(_FOLDERS, {})) if keep_folders else {}
        folders |= {folder: str(location) for folder, location in locations.items()}
        kinds = {
            tuple(path): field_kinds for path, field_kinds in head.notes.get(_KINDS, [])
        }
        for path, observed_kinds in collect_metadata(
            discovered.select("path", "kinds"), "columns", MAX_COLUMNS
        ):
            known_kinds = kinds.setdefault(tuple(path), observed_kinds)
            if self._widen:
                kinds[tuple(path)] = sorted({*known_kinds, *observed_kinds})
        notes = {_FOLDERS: folders, _KINDS: list(kinds.items())}
        commit = self._state.write(
            extend_columns(self.inventory(), discovered, head.number + 1),
            head,
            notes=notes,
        )
        self._register(folders, kinds, commit.number)
        return discovered

    def _claim_name(self) -> None:
        """Free the catalog name for the view. Only a plain table at the same location may be replaced."""
        if self.entry.exists() and not get_lines_table_entry(self.entry).exists():
            if not self.entry.is_free_for(self.root.path):
                raise WriteConflict(
                    f"{self.entry} is taken by something other than the table in {self.root}"
                )
            self.entry.drop()

    def _register(
        self, folders: Mapping[str, str], kinds: Mapping[Path, list[str]], version: int
    ) -> None:
        fields = [path[0] for path in (*kinds, *self._declared.kinds)]
        layout = build_folder_layout(
            self.root,
            StructType().add("body", "string"),
            folders,
            "text",
            version,
            fields,
        )
        lines_table = get_lines_table_entry(self.entry)
        lines_table.sync(layout)

        inferred = create_small_df(
            self.root.spark,
            [(list(path), field_kinds) for path, field_kinds in kinds.items()],
            _INFERRED_KINDS_SCHEMA,
        )
        relative_path_sql = f"substr({percent_decode_sql('_metadata.file_path')}, {len(self.root.path) + 2})"
        folder_sql = percent_decode_sql(f"regexp_extract({relative_path_sql}, '(.*)/')")
        source = f"(SELECT {quoted_list(layout.schema.names)}, {folder_sql} AS {FOLDER_COLUMN} FROM {lines_table})"
        self.entry.define_view(
            self._declared.extended(inferred).query(
                source, [*layout.schema.names, FOLDER_COLUMN]
            )
        )


def get_lines_table_entry(entry: CatalogEntry) -> CatalogEntry:
    """Return the entry of the text table that backs a view registered by `JsonCrawler`."""
    return entry.catalog.entry(entry.database, f"{entry.name}_lines")


def build_folder_layout(
    root: Folder,
    schema: StructType,
    locations: Mapping[str, str],
    file_format: str,
    version: int = 0,
    taken: Sequence[str] = (),
) -> TableLayout:
    """Build a table layout with one partition per folder. Names in `taken` are not used as partition columns."""
    keys, partition_names = infer_partitions(locations, [*schema.names, *taken])
    partitions = {
        partition_names[folder]: PartitionLocation(location)
        for folder, location in locations.items()
    }
    schema = StructType([*schema, *(StructField(key, StringType()) for key in keys)])
    return TableLayout(
        root.path,
        schema,
        keys,
        partitions or {UNPARTITIONED: PartitionLocation(root.path)},
        version,
        file_format,
    )


def infer_partitions(
    folders: Iterable[str], taken: Sequence[str] = ()
) -> tuple[tuple[str, ...], dict[str, str]]:
    """Infer the partition columns and each folder's partition name from a table's folder paths.

    Each directory level below the common non-partition prefix becomes a column. If all folders at a level use
    Hive-style `key=value` names with the same key, the column is `key`; otherwise it is `partition_<level>`.
    """
    paths = {folder: folder.split("/") for folder in folders}
    base_depth = len(
        list(
            takewhile(
                lambda name: "=" not in name, os.path.commonprefix(list(paths.values()))
            )
        )
    )
    keys: list[str] = []
    segments: dict[str, list[str]] = {folder: [] for folder in paths}
    for level in range(max(map(len, paths.values()), default=0) - base_depth):
        names = {
            folder: path[base_depth + level]
            for folder, path in paths.items()
            if base_depth + level < len(path)
        }
        prefixes = {name.partition("=")[:2] for name in names.values()}
        key, separator = prefixes.pop()
        is_hive_style = (
            not prefixes
            and separator
            and key.isidentifier()
            and not has_column([*taken, *keys], key)
        )
        keys.append(key if is_hive_style else f"partition_{level}")
        for folder in paths:
            name = names.get(folder, "")
            value = unquote(name.partition("=")[2]) if is_hive_style else name
            segments[folder].append(f"{keys[-1]}={quote(value, safe='')}")
    return tuple(keys), {folder: "/".join(parts) for folder, parts in segments.items()}
