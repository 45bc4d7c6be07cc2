"""Query a stored warehouse by table, as trips joined to their dimensions, or with SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import numbers
from tripmart.functions.sql import aggregate, make_literal_df, with_sql_columns
from tripmart.period import Period, key_of
from tripmart.sources.store import MissingTableError, Snapshot, Table, TableStore
from tripmart.warehouse import facts, model

Parameter = int | float | str

_REVENUE_COLUMNS = {
    model.STG_TRIP: "total_amount",
    model.FACT_TRIP: "total_amount",
    model.FACT_DAILY: "total_total_amount",
}


class Warehouse:
    """A snapshot of the star schema, isolated from concurrent loads."""

    def __init__(self, snapshot: Snapshot) -> None:
        self.snapshot = snapshot
        self.tables = [table for table in model.TABLES if table in snapshot]
        if not self.tables:
            raise MissingTableError(f"No warehouse has been loaded at {snapshot.path}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Warehouse:
        """Open the latest committed version of the warehouse at ``path``."""
        return cls(TableStore(spark, path).snapshot())

    def read(self, table: Table | str) -> DataFrame:
        """Read a table, given as a ``Table`` or by name, with the schema it was written with."""
        if isinstance(table, str):
            table = next((t for t in model.TABLES if t.name == table), Table(table))
        return self.snapshot.read(table)

    def labelled(self, fact: DataFrame, *roles: model.Role) -> DataFrame:
        """Join fact rows to the dimensions for the given roles."""
        tables = {role.dimension for role in roles if role.needs_lookup}
        return facts.with_labels(
            fact, {table: self.read(table) for table in tables}, roles
        )

    def trips(self, period: Period, *roles: model.Role) -> DataFrame:
        """Return trips picked up in ``period``, with dimension labels for the given roles."""
        return self.trips_on(period.days, *roles)

    def trips_on(self, days: Iterable[date | int], *roles: model.Role) -> DataFrame:
        """Return labelled trips for the given dates or date keys, reading only those partitions."""
        return self.labelled(
            self.snapshot.read(model.FACT_TRIP, set(map(key_of, days))), *roles
        )

    def daily_cells(self, period: Period) -> DataFrame:
        daily_fact = self.snapshot.read(model.FACT_DAILY, period.month_keys)
        return daily_fact.filter(period.holds_key("date_key"))

    def labelled_cells(self, daily_fact: DataFrame) -> DataFrame:
        """Replace the vendor and location keys in daily fact rows with their labels."""
        non_key_columns = [
            name for name in daily_fact.columns if name not in facts.CELL_KEY_COLUMNS
        ]
        return self.labelled(daily_fact, *model.DAILY_ROLES).select(
            *facts.CELL_LABEL_COLUMNS, *non_key_columns
        )

    def register_views(self) -> None:
        """Register each stored table as a temporary view.

        Filter on either fact's ``pickup_month`` or the trip ``pickup_date_key`` to prune partitions.
        """
        for table in model.TABLES:
            if table not in self.tables:
                self.snapshot.spark.catalog.dropTempView(table.name)
                continue
            df = self.snapshot.read_with_partition(table)
            if table == model.FACT_TRIP:
                partition_column = table.partitioning.column
                keyed_df = with_sql_columns(
                    df,
                    pickup_date_key=partition_column,
                    pickup_month=f"INT({partition_column} div 100)",
                )
                df = keyed_df.drop(partition_column)
            df.createOrReplaceTempView(table.name)

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Parameter] | Sequence[Parameter] = (),
    ) -> DataFrame:
        """Run SQL against the warehouse, binding parameters to ``:name`` or ``?`` placeholders.

        Values are never interpolated into the SQL text, so embedded quotes are treated as data.
        """
        self.register_views()
        values = (
            dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
        )
        return self.snapshot.spark.sql(statement.rstrip("; \t\r\n"), args=values)

    def summary(self) -> DataFrame:
        """Scan each stored table and return its row count and, where applicable, its revenue."""
        amount_dfs = (
            self.read(table).selectExpr(
                f"{position} AS position",
                f"{_REVENUE_COLUMNS.get(table, 'NULL')} AS amount",
            )
            for position, table in enumerate(self.tables)
        )
        totals = aggregate(
            reduce(DataFrame.union, amount_dfs).groupBy("position"),
            rows="count(*)",
            amount="sum(amount)",
        )
        table_metadata = make_literal_df(
            self.snapshot.spark,
            ["position", "table_name", "has_revenue"],
            (
                (i, table.name, table in _REVENUE_COLUMNS)
                for i, table in enumerate(self.tables)
            ),
        )
        revenue_sql = f"CAST(coalesce(amount, 0) AS {numbers.MONEY_SUM})"
        return table_metadata.join(totals, "position", "left").selectExpr(
            "table_name",
            "coalesce(rows, 0) AS row_count",
            f"IF(has_revenue, {revenue_sql}, NULL) AS total_amount",
        )
