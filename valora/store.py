"""A versioned table store on any Hadoop-compatible file system.

Plain Parquet has no MERGE or UPDATE, and overwriting a folder that the
running plan reads fails.  A table is therefore a row of numbered folders: a
whole version (``v000001``) and what was added since (``a000002``, ...).
Stored files are never touched again.  A folder counts once its commit marker
(``_SUCCESS``) exists, so a write that dies half-way changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from valora.operators.benefit_series import series_cashflows
from valora.operators.common import last_wins
from valora.operators.curve_grids import grid_points

# Keyed tables: the key, and what makes one row of a key newer than another.
# Batches are added as they come; reading picks each key's newest row.
NEWEST_WINS = {
    "quotes": (["value_date", "swap_id", "tenor"], ["last_updated", "source_file"]),
    "contracts": (["contract_no", "value_date"], ["last_updated", "source_file"]),
}
# Tables kept in parts, so that a job writes only the part it changes.
PARTS = {"curve_points": ("fitted_points", "published_points"), "cashflows": ()}
# Rows of these tables that are kept packed in a table of their own, and what unpacks them.
PACKED = {"curve_points": ("fitted_grids", grid_points), "cashflows": ("benefit_series", series_cashflows)}
# Small numbers in any order: their differences take the least room.
WRITING = {"fitted_grids": {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary": "false"},
           "benefit_series": {"compression": "zstd", "parquet.enable.dictionary": "false"}}
# A keyed table is written out whole again after this many additions.
MOST_ADDITIONS = 32


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _folders(self, table: str) -> list[tuple[int, str, bool]]:
        """(number, name, committed) of every folder of ``table``, oldest first."""
        p = self._Path(f"{self.root}/{table}")
        fs = p.getFileSystem(self._conf)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name[0] in "va" and name[1:].isdigit():
                found.append((int(name[1:]), name, fs.exists(self._Path(status.getPath(), "_SUCCESS"))))
        return sorted(found)

    def versions(self, table: str) -> list[int]:
        """Numbers of the committed folders, oldest first."""
        return [number for number, _, committed in self._folders(table) if committed]

    def paths(self, table: str) -> list[str]:
        """The folders that make up ``table`` now: its newest whole version and what was added since."""
        current: list[str] = []
        for _, name, committed in self._folders(table):
            if committed:
                current = [*(current if name[0] == "a" else []), f"{self.root}/{table}/{name}"]
        return current

    def exists(self, table: str) -> bool:
        parts = PARTS.get(table, (table,)) or PACKED[table][:1]  # a table may be kept packed only
        return all(self.versions(part) for part in parts)

    def read(self, table: str, default: DataFrame | None = None) -> DataFrame | None:
        if not self.exists(table):
            return default
        if table in PARTS:
            return self._read_parts(table)
        paths = self.paths(table)
        rows = self.spark.read.parquet(*paths)
        if table in NEWEST_WINS and len(paths) > 1:
            key, order = NEWEST_WINS[table]
            payload = [c for c in rows.columns if c not in key + order]
            rows = last_wins(rows, key, order, payload).select(*rows.columns)
        return rows

    def _read_parts(self, table: str, only: DataFrame | None = None) -> DataFrame:
        def chosen(part: str) -> DataFrame:
            rows = self.read(part)
            return rows if only is None else rows.join(only, only.columns, "left_semi")
        parts = [chosen(part) for part in PARTS[table]]
        packed, unpack = PACKED[table]
        if self.exists(packed):
            parts.append(unpack(chosen(packed)))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def read_only(self, table: str, keys: DataFrame) -> DataFrame:
        """The rows of a table in parts whose key is among ``keys``; others are not even unpacked."""
        return self._read_parts(table, keys)

    def _write(self, table: str, df: DataFrame, kind: str, partition_by: list[str] | None = None) -> str:
        # Number past every folder, committed or not: readers ignore what a dead write left.
        folders = self._folders(table)
        path = f"{self.root}/{table}/{kind}{(folders[-1][0] if folders else 0) + 1:06d}"
        writer = df.write.mode("errorifexists").options(**WRITING.get(table, {}))
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return path

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the whole next version of ``table`` and return it read back."""
        return self.spark.read.parquet(self._write(table, df, "v", partition_by))

    def append(self, table: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to ``table`` in files of their own.

        In a keyed table they replace older rows of the same key on reading, so
        adding the same batch twice changes nothing."""
        self._write(table, df, "a")
        if table in NEWEST_WINS and len(self.paths(table)) > MOST_ADDITIONS:
            self.write(table, self.read(table))

    def create(self, table: str, schema: StructType | str) -> None:
        """Make an empty, typed ``table`` if it is missing."""
        if not self.exists(table):
            self.write(table, self.spark.createDataFrame([], schema))
