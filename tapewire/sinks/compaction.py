"""An append-only table with small-file compaction, and discovery of superseded directories."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tapewire.folders import VISIBLE_FILES_GLOB, Folder
from tapewire.sinks.tables import LOAD_ID, AppendTable, create_empty_df, get_load_marker

_REWRITE_PREFIX = "rewrite-"
_SUPERSEDES_MANIFEST = "_supersedes"


class CompactingTable(AppendTable):
    """An append-only table with size-tiered compaction. Full-size loads are never recompacted.

    A piece is a leaf directory: a load's directory or, in a partitioned table, one partition of a
    load. Pieces in the same size tier are merged once ``merge_count`` of them accumulate. A row is
    therefore rewritten once per tier, and each partition holds only a few small pieces per tier,
    regardless of the number of loads.

    A rewrite is itself a load, committed by one atomic rename together with a manifest of the
    pieces it supersedes. An interrupted rewrite leaves the table unchanged.
    """

    merge_count = 8
    full_bytes = 2**28

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        split_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(folder, schema, split_by, sort_by)
        self._sizes: dict[str, int] = {}

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        # Compact first, so that a compaction error cannot make a committed load appear failed.
        self.rewrite(self._mergeable(self.merge_count, self._order_of_size))
        super().append(rows, load_id)

    def pieces(self) -> list[str]:
        """Return the active data directories, relative to the table root."""
        all_pieces, superseded = self._listed()
        return [piece for piece in all_pieces if piece not in superseded]

    def scattered(self) -> list[str]:
        """Return the small pieces of every partition that has more than one."""
        return self._mergeable(2, lambda _: 0)

    def compact(self) -> None:
        """Compact all small pieces now. This is a no-op if there is nothing to merge."""
        self.rewrite(self.scattered())

    def rewrite(
        self,
        pieces: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Replace the given pieces with ``transform`` applied to their rows, keeping the rest."""
        if not pieces:
            return
        all_pieces, superseded = self._listed()
        superseded = (superseded & set(all_pieces)) | set(pieces)
        df = transform(self._read_pieces(sorted(set(pieces))).drop(LOAD_ID))
        source_loads = {_parse_load_id(piece) for piece in pieces}
        for load_id in source_loads:
            get_load_marker(self.folder, load_id).create()

        def write(staging_dir: Folder) -> None:
            self._write(df if self.sort_by else df.hint("rebalance"), staging_dir)
            staging_dir.write_json(_SUPERSEDES_MANIFEST, {"pieces": sorted(superseded)})

        latest_rewrite = _find_latest_rewrite(self.folder)
        sequence_number = (
            int(latest_rewrite.rpartition("-")[2]) + 1 if latest_rewrite else 0
        )
        self.load_folder(f"{_REWRITE_PREFIX}{sequence_number:012d}").publish(write)
        active_loads = {
            _parse_load_id(piece) for piece in all_pieces if piece not in superseded
        }
        for piece in pieces:
            if _parse_load_id(piece) in active_loads:
                (self.folder / piece).retire()
        for load_id in source_loads - active_loads:
            self.load_folder(load_id).retire()

    def read_with_load_ids(self) -> DataFrame:
        """Return all rows with the ID of the load that currently contains each one."""
        return self._read_pieces(self.pieces())

    def _read_pieces(self, pieces: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        schema = StructType(list(self.schema)).add(LOAD_ID, "string")
        if not pieces:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*self._fewest_paths(pieces)).select(*schema.names)

    def _fewest_paths(self, pieces: Sequence[str]) -> list[str]:
        """Collapse fully selected loads to one path, as Spark runs a task per path given many."""
        partial_loads = {
            _parse_load_id(piece) for piece in set(self._found()) - set(pieces)
        }
        paths = {
            p if _parse_load_id(p) in partial_loads else p.partition("/")[0]
            for p in pieces
        }
        return [(self.folder / path).path for path in sorted(paths)]

    def _found(self) -> list[str]:
        return self.folder.matching(
            "/".join(f"{name}=*" for name in (LOAD_ID, *self.split_by))
        )

    def _listed(self) -> tuple[list[str], set[str]]:
        """Return a consistent snapshot of all pieces on disk and the superseded ones."""
        while True:
            latest_rewrite = _find_latest_rewrite(self.folder)
            all_pieces = self._found()
            if latest_rewrite == _find_latest_rewrite(self.folder):
                return all_pieces, set(
                    _read_superseded_paths(self.folder, latest_rewrite)
                )

    def _order_of_size(self, size_bytes: int) -> int:
        return int(math.log(max(size_bytes, 1), self.merge_count))

    def _mergeable(self, min_count: int, tier_fn: Callable[[int], int]) -> list[str]:
        """Return the small pieces of each partition and size tier with at least ``min_count``."""
        pieces, size_cache = self.pieces(), self._sizes
        counts = Counter(map(_parse_subfolder, pieces))
        pieces = (
            piece for piece in pieces if counts[_parse_subfolder(piece)] >= min_count
        )
        self._sizes = {
            p: size_cache.get(p) or (self.folder / p).contents().bytes for p in pieces
        }
        groups = defaultdict(list)
        for piece, size_bytes in self._sizes.items():
            if size_bytes < self.full_bytes:
                groups[_parse_subfolder(piece), tier_fn(size_bytes)].append(piece)
        return [
            piece
            for group in groups.values()
            if len(group) >= min_count
            for piece in group
        ]


def find_superseded_folders(root: Folder) -> Iterator[Folder]:
    """Yield the directories under a working directory that no table will read again.

    A run only deletes data it wrote itself. Output from earlier runs must be removed by the owner.
    """
    names = root.matching(VISIBLE_FILES_GLOB)
    versions = [
        int(name.partition("=")[2]) for name in names if name.startswith("version=")
    ]
    if any(name.startswith(("version=", f"{LOAD_ID}=")) for name in names):
        for version in sorted(versions)[:-1]:
            yield from (
                root / load for load in root.matching(f"version={version}/{LOAD_ID}=*")
            )
        pieces = (
            root / piece
            for piece in _read_superseded_paths(root, _find_latest_rewrite(root))
        )
        yield from filter(Folder.exists, pieces)
    else:
        for name in names:
            if name != "progress":
                yield from find_superseded_folders(root / name)


def _parse_load_id(piece: str) -> str:
    return piece.partition("/")[0].partition("=")[2]


def _parse_subfolder(piece: str) -> str:
    return piece.partition("/")[2]


def _find_latest_rewrite(table_dir: Folder) -> str | None:
    return max(table_dir.matching(f"{LOAD_ID}={_REWRITE_PREFIX}*"), default=None)


def _read_superseded_paths(table_dir: Folder, rewrite_name: str | None) -> list[str]:
    """Read the superseded paths from a rewrite's manifest.

    Each manifest carries over earlier entries that are still on disk, so only the latest is needed.
    """
    return (
        (table_dir / rewrite_name).read_json(_SUPERSEDES_MANIFEST)["pieces"]
        if rewrite_name
        else []
    )
