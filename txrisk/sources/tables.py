"""Partitioned Parquet tables. Any Parquet reader can query them; writes go through :mod:`txrisk.sources.writes`."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import ClassVar, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, unix_micros
from pyspark.sql.types import DataType, DateType, StructField, StructType

from txrisk.functions.clock import (
    HOUR,
    timestamp_literal,
    period_index,
    add_micros,
    utc_date,
)
from txrisk.functions.numeric import all_of
from txrisk.operators.skew import salted_join
from txrisk.schemas import LONG, build_schema
from txrisk.session import create_literal_df
from txrisk.sources.storage import Location

COLUMNS_FILE = "_columns.json"


class TableError(Exception):
    """Raised when a table is missing or does not have the expected schema."""


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the function that derives it from the ``source`` column."""

    name: str
    kind: DataType
    source: str
    derive: Callable[[str], Column]

    @classmethod
    def by_day(cls, name: str, timestamp_col: str) -> Partitioning:
        """Partition by UTC day."""
        return cls(name, DateType(), timestamp_col, utc_date)

    @classmethod
    def by_period(
        cls, name: str, timestamp_col: str, period_micros: int
    ) -> Partitioning:
        """Partition into periods of ``period_micros`` microseconds, numbered from the Unix epoch."""
        return cls(
            name,
            LONG,
            timestamp_col,
            lambda column: period_index(unix_micros(column), period_micros),
        )

    @classmethod
    def by_hour(cls, name: str, timestamp_col: str) -> Partitioning:
        """Partition by hour."""
        return cls.by_period(name, timestamp_col, HOUR)

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.derive(self.source).alias(self.name)


@dataclass(frozen=True, eq=False)
class Layout:
    """A table's schema, partitioning and non-nullable columns."""

    schema: StructType
    partitioning: Partitioning | None = None
    required: tuple[str, ...] = ()

    @property
    def full_schema(self) -> StructType:
        """The read schema, including the partition column."""
        partitioning = self.partitioning
        return build_schema(
            self.schema,
            **({partitioning.name: partitioning.kind} if partitioning else {}),
        )

    def is_complete(self) -> Column:
        """Return a predicate that is true when all required columns are non-null."""
        return all_of(col(name).isNotNull() for name in self.required)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this layout. Missing columns become null, and a null in a required column fails the write."""
        input_columns = set(df.columns)

        def build_select_expr(field: StructField) -> str:
            expr = f"CAST({f'`{field.name}`' if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()})"
            if field.name in self.required:
                expr = f"coalesce({expr}, raise_error('{field.name} is required'))"
            return f"{expr} AS `{field.name}`"

        conformed_df = df.selectExpr(*map(build_select_expr, self.schema.fields))
        return (
            conformed_df.select("*", self.partitioning.value())
            if self.partitioning
            else conformed_df
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A directory of Parquet files with a known layout."""

    spark: SparkSession
    folder: Location
    layout: Layout

    # Whether readers rely on the order in which files appear.
    is_ordered: ClassVar[bool] = False

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: Layout) -> Self:
        """Create an empty table, or open it if it already exists."""
        folder = Location.of(spark, path)
        if (folder / COLUMNS_FILE).exists() or folder.names():
            return cls.open(spark, path, layout)
        folder.add_text(COLUMNS_FILE, json.dumps(_column_types(layout.full_schema)))
        return cls(spark, folder, layout)

    @classmethod
    def open(cls, spark: SparkSession, path: str, *layouts: Layout) -> Self:
        """Open an existing table whose columns exactly match one of ``layouts``. Never creates the table."""
        folder = Location.of(spark, path)
        actual_types = read_column_types(spark, folder)
        for layout in layouts:
            if actual_types == _column_types(layout.full_schema):
                return cls(spark, folder, layout)
        raise TableError(
            f"{folder} has the columns {actual_types}, not {_column_types(layouts[0].full_schema)}"
        )

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current contents, or a subset of its :meth:`files`."""
        schema = self.layout.full_schema
        if files is not None and not files:
            return create_literal_df(self.spark, [], schema)
        paths = (
            [str(self.folder)]
            if files is None
            else [f"{self.folder}/{name}" for name in files]
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(self.folder))
            .parquet(*paths)
        )

    def read_between(self, start: datetime | date, end: datetime | date) -> DataFrame:
        """Read the rows in ``[start, end)`` from a day-partitioned table, pruning all other partitions."""
        day = col(self.layout.partitioning.name)
        timestamp = col(self.layout.partitioning.source)
        min_ts = timestamp_literal(start)
        max_ts = add_micros(timestamp_literal(end), -1)
        return self.read().filter(
            day.between(utc_date(min_ts), utc_date(max_ts))
            & timestamp.between(min_ts, max_ts)
        )

    def files(self, partitions: Iterable | None = None) -> list[str]:
        """List the data files of the given partition values (all by default), relative to the table directory."""
        partitioning = self.layout.partitioning
        if partitioning is None:
            return self.folder.names()
        folders = (
            self.folder.names()
            if partitions is None
            else [f"{partitioning.name}={value}" for value in partitions]
        )
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in (self.folder / folder).names()
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` as strings, since some may be outside Python's date range."""
        return [
            row[0]
            for row in df.select(self.layout.partitioning.value().cast("string"))
            .distinct()
            .collect()
        ]

    def files_holding(
        self, keys: DataFrame, candidate_files: Sequence[str] | None = None
    ) -> list[str]:
        """List the files containing a row that matches one of the distinct ``keys``. Reads only the key columns."""
        existing_df = self.read(candidate_files)
        if not existing_df.inputFiles():
            return []
        return self._distinct_files(
            salted_join(
                existing_df.select(*keys.columns, self._file()),
                keys,
                keys.columns,
                "left_semi",
            )
        )

    def files_where(self, condition: Column) -> list[str]:
        """List the files containing a row that satisfies ``condition``."""
        return self._distinct_files(self.read().filter(condition).select(self._file()))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for writing, so that small partitions yield few files and large ones span several tasks."""
        partitioning = self.layout.partitioning
        if partitioning is None:
            return self.layout.conform(df).hint("rebalance")
        rebalanced_df = self.layout.conform(df).hint("rebalance", partitioning.name)
        return rebalanced_df.sortWithinPartitions(
            partitioning.name, partitioning.source
        )

    def write_files(self, df: DataFrame, folder: Location) -> Table:
        """Write ``df`` to a new directory using this table's layout, and return it as a separate table."""
        partitioning = self.layout.partitioning
        self.arrange(df).write.parquet(
            str(folder), partitionBy=partitioning and partitioning.name
        )
        return Table(self.spark, folder, self.layout)

    def _file(self) -> Column:
        partitioning = self.layout.partitioning
        folder = (
            [concat(lit(f"{partitioning.name}="), partitioning.name)]
            if partitioning
            else []
        )
        return concat_ws("/", *folder, "_metadata.file_name").alias("_file")

    @staticmethod
    def _distinct_files(df: DataFrame) -> list[str]:
        return sorted(row[0] for row in df.select("_file").distinct().collect())


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema.fields}


def read_column_types(spark: SparkSession, folder: Location) -> dict[str, str]:
    """Return the declared column types, or infer them from the Parquet files if the table was created externally."""
    if (folder / COLUMNS_FILE).exists():
        return json.loads((folder / COLUMNS_FILE).read_text())
    if not folder.names():
        raise TableError(f"there is no table at {folder}")
    try:
        return _column_types(spark.read.parquet(str(folder)).schema)
    except AnalysisException as error:
        raise TableError(f"there is no table at {folder}") from error
