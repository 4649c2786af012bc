"""Typed source tables, each stored as a Parquet file or directory under one data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from swipewatch import schemas
from swipewatch.sources.bank import BankTables

SCHEMAS = {
    "card_transactions": schemas.TRANSACTIONS.fact_schema,
    "blacklist_snapshots": schemas.BLACKLIST.fact_schema,
    "terminal_snapshots": schemas.TERMINALS.fact_schema,
    "terminal_history": schemas.TERMINALS.history_schema,
    "inbox_files": schemas.INBOX,
    "inbox_resends": schemas.RESENDS,
    "dispute_cases": schemas.DISPUTES,
    **schemas.BANK_TABLES,
}

BATCH_BYTES_PER_CORE = 1 << 30


class SourceTables:
    """Lazily loads ``<data_dir>/<name>.parquet`` tables with fixed schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def location(self, name: str) -> str:
        """Return the path to a table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, with micro-batches sized to the cluster's parallelism."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # File streams require a directory or glob; the braces turn a single file path into a glob.
        path_glob = f"{self.data_dir}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path_glob)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("card_transactions")

    @cached_property
    def blacklist(self) -> DataFrame:
        return self.read("blacklist_snapshots")

    @cached_property
    def terminals(self) -> DataFrame:
        return self.read("terminal_snapshots")

    @property
    def feeds(self) -> dict[schemas.Feed, DataFrame]:
        return {
            schemas.TRANSACTIONS: self.transactions,
            schemas.BLACKLIST: self.blacklist,
            schemas.TERMINALS: self.terminals,
        }

    @cached_property
    def terminal_history(self) -> DataFrame:
        return self.read("terminal_history")

    @cached_property
    def inbox(self) -> DataFrame:
        return self.read("inbox_files")

    @cached_property
    def resends(self) -> DataFrame:
        return self.read("inbox_resends")

    @cached_property
    def disputes(self) -> DataFrame:
        return self.read("dispute_cases")

    @cached_property
    def clients(self) -> DataFrame:
        return self.read("bank_clients")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("bank_accounts")

    @cached_property
    def bank(self) -> BankTables:
        return BankTables.from_tables(self.read)
