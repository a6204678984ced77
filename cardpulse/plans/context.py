"""Shared inputs of the jobs: the raw exports, current rows and the period slice."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators.current import current_rows_where, current_transactions
from cardpulse.operators.lookup import load_mcc_lookup
from cardpulse.operators.ingest import read_month_table
from cardpulse.operators.periods import Period, in_period, period_slice, raw_text_may_fall_in
from cardpulse.schema import PERIOD_COLUMNS
from cardpulse.session import workspace
from cardpulse.sources.raw import RawTables

DEFAULT_PERIOD = Period("2020-11", "last_3_months")


@dataclass
class JobContext:
    """Lazily built frames over one data folder.

    Nothing here triggers an action; every accessor returns a new lazy frame
    over the same plan, so Spark reuses identical exchanges within one query.
    """

    spark: SparkSession
    data_dir: str
    period: Period = field(default=DEFAULT_PERIOD)
    month_table: str | None = None

    @property
    def raw(self) -> RawTables:
        return RawTables(self.spark, self.data_dir)

    def current(self, columns: list[str] | None = None) -> DataFrame:
        """Current rows (only ``columns`` when given): from the ingested month table, else the feed."""
        if self.month_table:
            table = read_month_table(self.spark, self.month_table)
            return table.select(*columns) if columns else table
        return current_transactions(self.raw.feed(), columns)

    def slice(self) -> DataFrame:
        """The period's current rows.

        With an ingested month table this is a scan of the period's month
        folders only. From the raw feed, only the period's lines are
        deduplicated in full; all other lines contribute just
        ``(id, received_at)`` to a narrow aggregate.
        """
        if self.month_table:
            return period_slice(self.current(), self.period)
        return current_rows_where(
            self.raw.feed(),
            in_period(self.period) & F.col("ts").isNotNull(),
            prefilter=raw_text_may_fall_in(self.period),
            columns=PERIOD_COLUMNS,
        )

    def shared_slice(self) -> DataFrame:
        """The period slice for reports that read it in several branches.

        From the raw feed, the slice is checkpointed once into the shared
        checkpoint folder (only the period's rows), so each branch reads it
        instead of deriving it again from the whole feed. A slice of an
        ingested month table is already a pruned scan and is returned as is.
        """
        if self.month_table:
            return self.slice()
        workspace(self.spark)
        return self.slice().checkpoint(eager=True)

    def lookup(self) -> DataFrame:
        return load_mcc_lookup(self.raw.lookup_source())

    def holders(self) -> DataFrame:
        return self.raw.holders()

    def cards(self) -> DataFrame:
        return self.raw.cards()
