"""Typed access to a company's thirteen ERP extracts.

A :class:`Tables` bundle resolves each table under a company data root (or a
catalog database), checks it against the declared schema and hands out lazy
DataFrames. Nothing is read until an action runs; the schema check reads only
file footers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schema as S
from salesflow.sources import files


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declaration."""


class MissingTable(FileNotFoundError):
    """A table the report needs is not present under the data root."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly the declared columns."""
    problems = S.schema_differences(df.schema, S.TABLES[name])
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*S.TABLES[name].fieldNames())


# Files that matched their declaration, by table and path, with their state at that time.
_MATCHED: dict[tuple[str, str], tuple[int, ...]] = {}


class Tables:
    """Lazy, schema-checked DataFrames of one company's extracts.

    ``root`` is the company's data root; table ``name`` is read from
    ``{root}/{name}.parquet`` or, failing that, the directory ``{root}/{name}``.
    ``layout`` overrides the relative location of individual tables, and
    ``frames`` supplies ready DataFrames from any other source, for example
    ``spark.read.jdbc(...)`` renamed to the declared columns; they are checked
    against the declaration like files. Codes compare exactly unless
    ``normalize_codes`` is set, which upper-cases the code columns and drops their
    trailing blanks, as a case-insensitive collation would compare them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        layout: Mapping[str, str] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        database: str | None = None,
        check: bool = True,
        normalize_codes: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.layout = dict(layout or {})
        self.database = database
        self.check = check
        self.normalize_codes = normalize_codes
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._checked: set[str] = set()

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, **kw) -> "Tables":
        """Read the thirteen tables from a catalog database instead of a folder."""
        return cls(spark, None, database=database, **kw)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of this bundle in which some tables are replaced by given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, layout=self.layout, frames=merged,
                      database=self.database, check=self.check, normalize_codes=self.normalize_codes)

    def locations(self, name: str) -> list[str]:
        """Candidate paths of table ``name`` under the root, in lookup order."""
        if name in self.layout:
            rel = self.layout[name]
            return [rel if rel.startswith(("/", "file:", "hdfs:", "s3", "gs:", "abfs"))
                    else f"{self.root}/{rel}"]
        return [f"{self.root}/{name}.parquet", f"{self.root}/{name}"]

    def _read(self, name: str) -> DataFrame:
        if self.database is not None:
            df = self.spark.table(f"{self.database}.{name}")
            return check_schema(name, df) if self.check else df
        if self.root is None:
            raise MissingTable(f"table {name}: no data root or frame given")
        last: Exception | None = None
        for path in self.locations(name):
            try:
                # Footers are read again only if the files changed since they matched.
                state = files.state(self.spark, path) if self.check else None
                if self.check and (state is None or _MATCHED.get((name, path)) != state):
                    df = check_schema(name, self.spark.read.parquet(path))
                    if state is not None:
                        _MATCHED[name, path] = state
                    return df
                return self.spark.read.schema(S.TABLES[name]).parquet(path)
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                last = exc
        raise MissingTable(f"table {name} not found under {self.root}") from last

    def table(self, name: str) -> DataFrame:
        if name not in S.TABLES:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            self._frames[name] = self._normalized(name, self._read(name))
        elif name not in self._checked:
            # Frames handed in (from JDBC, another catalog, a test) meet the same check.
            df = check_schema(name, self._frames[name]) if self.check else self._frames[name]
            self._frames[name] = self._normalized(name, df)
        self._checked.add(name)
        return self._frames[name]

    def _normalized(self, name: str, df: DataFrame) -> DataFrame:
        """Code columns upper-cased without trailing blanks, when ``normalize_codes``."""
        if not self.normalize_codes:
            return df
        return df.withColumns({c: F.upper(F.rtrim(F.col(c))) for c in S.CODE_COLUMNS[name]})

    def stream(self, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read table ``name`` as a file stream with its declared schema.

        A directory root streams every file that lands in it. A single-file table is
        addressed through a one-file glob, since file streams watch directories.
        """
        reader = self.spark.readStream.schema(S.TABLES[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = self.locations(name)[0]
        if name not in self.layout:
            try:
                self.spark.read.parquet(f"{self.root}/{name}").schema
                path = f"{self.root}/{name}"
            except AnalysisException:
                path = f"{self.root}/{name}.parque[t]"
        return reader.parquet(path)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in S.TABLES:
            raise AttributeError(name)
        return self.table(name)

    # Explicit accessors keep editors and readers informed.
    sales_order: DataFrame
    sales_order_line: DataFrame
    delivery: DataFrame
    delivery_line: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    invoice_text_place: DataFrame
    stock_log: DataFrame
    stock_log_line: DataFrame
    lot: DataFrame
    business_partner: DataFrame
    item: DataFrame
    code_list: DataFrame


def invoice_headers(tables: Tables) -> DataFrame:
    """Invoice headers as stored, every scalar column (the text lines are a separate table)."""
    return tables.invoice.drop("text_lines")
