"""Source tables by their warehouse name, ``schema.table``.

An unload names its source the way the warehouse does. A :class:`Warehouse` maps those names
to lazily built DataFrames: Parquet or ORC folders, catalog tables, or JDBC relations. The
schema always comes from the source; nothing here declares one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeshift.sources.jdbc import read_jdbc_even, read_jdbc_table

JDBC_FETCH_ROWS = 10_000


class SourceError(Exception):
    """The source table cannot be resolved or read."""


class Warehouse:
    """Resolves ``schema.table`` names, compared lower-cased, to DataFrames."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]):
        self._loaders = {name.lower(): loader for name, loader in loaders.items()}

    @classmethod
    def from_files(
        cls, spark: SparkSession, base_dir: str, tables: Mapping[str, str], file_format: str = "parquet"
    ) -> Warehouse:
        """Tables stored as ``<base_dir>/<file>.<format>``; ``tables`` maps warehouse name to file stem."""
        base = base_dir.rstrip("/")

        def loader(stem: str) -> Callable[[], DataFrame]:
            return lambda: spark.read.format(file_format).load(f"{base}/{stem}.{file_format}")

        return cls({name: loader(stem) for name, stem in tables.items()})

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Warehouse:
        return cls({name: (lambda df=df: df) for name, df in frames.items()})

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        tables: Mapping[str, str],
        options: Mapping[str, str] | None = None,
        splits: Mapping[str, tuple] | None = None,
    ) -> Warehouse:
        """Tables read over JDBC; ``tables`` maps warehouse name to the database's table or view.

        A day unload's filter on such a table is pushed into the database's query. ``splits`` maps a
        warehouse name to a whole-number column, a number of tasks and, if values of the column repeat very
        often, a second column: that table is then read by about so many tasks of about equal size. Rows are fetched ``JDBC_FETCH_ROWS`` at a time unless
        ``options`` says otherwise.
        """
        options = {"fetchsize": str(JDBC_FETCH_ROWS)} | dict(options or {})

        def loader(name: str, relation: str) -> Callable[[], DataFrame]:
            if name in (splits or {}):
                column, partitions, *second = splits[name]
                return lambda: read_jdbc_even(spark, url, relation, column, partitions, *second, options=options)
            return lambda: read_jdbc_table(spark, url, relation, options)

        return cls({name: loader(name, relation) for name, relation in tables.items()})

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: list[str]) -> Warehouse:
        return cls({name: (lambda n=name: spark.table(n)) for name in names})

    def names(self) -> list[str]:
        return sorted(self._loaders)

    def has(self, name: str | None) -> bool:
        return name is not None and name.lower() in self._loaders

    def read(self, name: str) -> DataFrame:
        """The whole table, every row and column, with the source's schema and column order.

        Each call builds a new DataFrame, so a long-running job (a stream serving requests)
        sees files added to the source since its last read.
        """
        key = name.lower()
        if key not in self._loaders:
            raise SourceError(f"source table {name!r} does not exist")
        try:
            return self._loaders[key]()
        except Exception as exc:
            raise SourceError(f"source table {name!r} cannot be read: {exc}") from exc


def scan_full_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read every row and column of ``schema.table``, repeats and nulls kept."""
    return warehouse.read(table)
