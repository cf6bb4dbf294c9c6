"""The tables and output folders of one monitoring deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwatch import schemas
from ledgerwatch.operators.merge import MERGE_KEY
from ledgerwatch.operators.normalize import REJECT_KEY
from ledgerwatch.storage.files import Location
from ledgerwatch.storage.scratch import create_scratch_folder
from ledgerwatch.storage.table import ExternalTable, Table


class Warehouse:
    """All tables, exports and streaming checkpoints under one root folder.

    With ``keep_raw``, the transactions table also stores each row's raw record as a JSON string.
    It stays enabled once the table has a ``raw`` column, so that later merges don't drop that data.
    """

    def __init__(self, spark: SparkSession, root: str, keep_raw: bool = False):
        self.spark = spark
        self.root = str(root)
        self.transactions = self.table(
            "transactions",
            schemas.TRANSACTIONS,
            "timestamp_utc",
            indexed_keys=MERGE_KEY,
        )
        self.merge_log = self.table(
            "transactions",
            schemas.MERGE_LOG,
            "pulled_at",
            indexed_keys=MERGE_KEY,
            section="merge_log",
        )
        self.keep_raw = keep_raw or "raw" in self.transactions.stored_columns()
        if self.keep_raw:
            self.transactions.schema.add("raw", "string")
        self.alert_thresholds = self.table("alert_thresholds", schemas.ALERT_THRESHOLDS)
        self.alert_log = self.table("alert_log", schemas.ALERT_LOG, "alert_time")
        self.wallet_metrics = self.table(
            "wallet_metrics", schemas.WALLET_METRICS, hash_column="observed_wallet"
        )
        self.daily_totals = self.table(
            "wallet_metrics", schemas.TOKEN_TOTALS, "last_tx", section="daily_totals"
        )
        self.wallet_metrics_hist = self.table(
            "wallet_metrics_hist", schemas.WALLET_METRICS_HISTORY, "snapshot_ts"
        )
        self.failure_log = self.table("failure_log", schemas.FAILURE_LOG)
        self.quarantine = self.table(
            "quarantine", schemas.QUARANTINE, indexed_keys=REJECT_KEY
        )

    @classmethod
    def temporary(cls, spark: SparkSession, keep_raw: bool = False) -> "Warehouse":
        """Create an empty warehouse in scratch space for trial runs."""
        return cls(spark, create_scratch_folder(spark), keep_raw)

    def attach(self, **tables: DataFrame) -> "Warehouse":
        """Override the named tables with read-only tables backed by the given DataFrames."""
        for name, df in tables.items():
            if not isinstance(getattr(self, name, None), Table):
                raise ValueError(f"{name} is not a stored table of the warehouse")
            setattr(self, name, ExternalTable(df))
        return self

    def table(
        self,
        name: str,
        schema: StructType | str,
        day_column: str | None = None,
        **options: object,
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/tables/{name}", schema, day_column, **options
        )

    def unused_folders(self) -> list[str]:
        """List the unreferenced data folders and files across all tables."""
        names = Location(self.spark, f"{self.root}/tables").names()
        tables = [self.table(name, StructType()) for name in names]
        return [folder for table in tables for folder in table.unused_folders()]

    def output_folder(self, name: str) -> str:
        """Return the output folder for the named JSON export."""
        return f"{self.root}/out/{name}"

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/streams/{name}"
