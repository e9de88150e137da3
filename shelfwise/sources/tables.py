"""Typed loading of the shop tables.

``Store`` is the bundle every operator takes as its first argument. Tables
are read lazily, each with its declared schema; a file that lacks a
declared column, or holds one with another type, is refused before any
data is read. Extra columns in a file are ignored, so the scan only ever
reads the declared (and then only the referenced) columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schemas import PARTITION_COLUMNS, REQUEST_SCHEMAS, SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "orc": ".orc", "json": ".json", "csv": ".csv"}.get(fmt, "")
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table, validated against its declared schema."""
    declared = SCHEMAS.get(name) or REQUEST_SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt in ("parquet", "orc"):
        # Self-describing formats: compare the stored schema (footer only).
        raw = spark.read.format(fmt).load(path)
        check_schema(name, raw.schema, declared)
        extra = [c for c in PARTITION_COLUMNS.get(name, ()) if c in raw.columns]
        return raw.select(*[F.col(f.name) for f in declared.fields], *extra)
    reader = spark.read.format(fmt).schema(declared)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(path)


class Store(Mapping):
    """Lazily loaded bundle of shop tables, indexed by table name.

    Tables may also be supplied directly (``Store.of(spark, books=df, ...)``),
    which is how bulk jobs pass changed tables on to the next step.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Store":
        return cls(spark, None, tables=tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None or name not in SCHEMAS | REQUEST_SCHEMAS:
                raise KeyError(name)
            self._tables[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self):
        names = list(TABLES) if self.root is not None else []
        return iter(dict.fromkeys(names + list(self._tables)))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def replace(self, **tables: DataFrame) -> "Store":
        """A new bundle with some tables swapped for changed versions."""
        merged = dict(self._tables)
        merged.update(tables)
        return Store(self.spark, self.root, self.fmt, merged)


def load_store(spark: SparkSession, root: str, fmt: str = "parquet") -> Store:
    return Store(spark, root, fmt)


LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, CAST({len(SCHEMAS[name].fields)} AS INTEGER) AS columns"
    f" FROM {name}" for name in TABLES)


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet",
                names: Iterable[str] = TABLES, register: bool = True) -> DataFrame:
    """Read every table with its declared schema and register it as a view.

    Fails as a whole if any table is missing a declared column or holds
    one with another type. Returns one row per table with its row count and
    declared column count; the counts run as one job over all tables.
    """
    store = load_store(spark, root, fmt)
    frames = []
    for name in names:
        df = store[name]  # validates the schema eagerly
        if register:
            df.createOrReplaceTempView(name)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count",
                F.lit(len(SCHEMAS[name].fields)).cast("int").alias("columns"),
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
