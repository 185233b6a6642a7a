"""JDBC-backed warehouse table.

Executors read from and write to the database in parallel. Statements that the DataFrame writer
cannot express run over a single direct JDBC connection. The database's JDBC jar must be on the
application's classpath, or among its jars with the ``driver`` class specified.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, fields
from functools import reduce
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliofeed.functions.text import null_safe_in_sql
from heliofeed.operators.constraints import (
    STORED_CONSTRAINTS,
    Constraints,
    enforce_constraints,
)
from heliofeed.schemas import (
    STORED_SCHEMA,
    MAX_TEXT_LENGTH,
    Schema,
    to_cast_exprs,
    drop_fields,
)
from heliofeed.session import create_local_df
from heliofeed.warehouse.batches import Staged

JDBC_CONF_PREFIX = "spark.heliofeed.jdbc."

_DATES_PER_STATEMENT = 500
_INSERT_SCHEMA = drop_fields(STORED_SCHEMA, "id")
# VARCHAR length may count bytes, UTF-16 units or characters; 4x fits the longest text in each case.
_SQL_TYPES = {
    "string": f"VARCHAR({4 * MAX_TEXT_LENGTH})",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "double": "DOUBLE PRECISION",
}
# Some databases ignore trailing spaces in string comparisons; a suffix makes them significant.
_EXACT_DATE_SQL = "\"process_date\" || '.'"


@dataclass(frozen=True)
class Database:
    """JDBC connection, parallelism and batching settings."""

    url: str = field(repr=False)
    table: str = "ejections"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    identity: str = "BIGINT GENERATED BY DEFAULT AS IDENTITY"
    connections: int = 8
    batch_size: int = 10_000
    rows_per_transaction: int = 1_000_000

    @classmethod
    def from_session(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> "Database":
        """Read each field from the Spark config key ``spark.heliofeed.jdbc.<field>``."""
        settings = {
            field_def.name: int(value) if field_def.type is int else value
            for field_def in fields(cls)
            if (value := spark.conf.get(JDBC_CONF_PREFIX + field_def.name, None))
            is not None
        }
        if settings.setdefault("url", default_url) is None:
            raise ValueError(f"set {JDBC_CONF_PREFIX}url")
        return cls(**settings)

    @property
    def credentials(self) -> dict[str, str]:
        """The user and password, if set, as JDBC properties."""
        properties = {"user": self.user, "password": self.password}
        return {key: value for key, value in properties.items() if value is not None}

    @property
    def options(self) -> dict[str, str]:
        """The credentials and driver class as Spark JDBC reader and writer options."""
        return {**self.credentials, **({"driver": self.driver} if self.driver else {})}


class DatabaseTable:
    """JDBC table of batches, indexed by process date, with database-generated ids.

    The constructor creates the table if it does not exist.
    """

    def __init__(self, spark: SparkSession, database: Database) -> None:
        self.spark = spark
        self.name = database.table
        self._database = database
        if database.driver:
            jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(database.driver)
        with self._transaction() as connection:
            if not self._exists(connection):
                column_defs = f'"id" {database.identity} PRIMARY KEY, {_build_column_definitions(_INSERT_SCHEMA)}'
                _create(connection, self.name, column_defs, "process_date")

    def read(self) -> DataFrame:
        """Read all rows in parallel, in evenly sized partitions."""
        (df,) = self._in_shares([("1 = 1", [])])
        return df

    def read_batches(self, dates: Sequence[str | None]) -> DataFrame:
        """Read the batches that exactly match ``dates``, using the process date index."""
        predicates = list(_build_date_predicates(dates))
        dfs = [create_local_df(self.spark, [], STORED_SCHEMA)]
        for (_, params), df in zip(predicates, self._in_shares(predicates)):
            chunk_dates = params[: len(params) // 2] or [None]
            exact_match = null_safe_in_sql(
                "(process_date || '.')", params[len(params) // 2 :] or [None]
            )
            dfs.append(
                df.filter(null_safe_in_sql("process_date", chunk_dates)).filter(
                    exact_match
                )
            )
        return reduce(DataFrame.union, dfs).coalesce(self._database.connections)

    def dates(self) -> list[str]:
        """Return the distinct non-null process dates in the table, sorted."""
        suffixed_dates = self._answer(
            f'SELECT DISTINCT {_EXACT_DATE_SQL} AS "label" FROM {self.name}'
        )
        return sorted(value[:-1] for value in suffixed_dates if value is not None)

    def highest_id(self) -> int:
        """Return the maximum id, or 0 if the table is empty."""
        return self._answer(f'SELECT MAX("id") AS "id" FROM {self.name}')[0] or 0

    def stage(
        self, batches_df: DataFrame, counts: Mapping[str, Column] | None = None
    ) -> Staged:
        """Materialize the batches, validate the table constraints and compute ``counts``."""
        typed_df = batches_df.selectExpr(*to_cast_exprs(_INSERT_SCHEMA))
        staged = Staged.of(typed_df, ["datetime_event"], STORED_CONSTRAINTS, counts)
        return staged.numbered("row_number", after=0)

    def restore(self, df: DataFrame) -> None:
        """Import exported rows with their original ids, overwriting batches with the same dates."""
        df = df.selectExpr(*to_cast_exprs(STORED_SCHEMA))
        enforce_constraints(df, Constraints(primary_key=("id",)))
        staged = Staged.of(df, ["id"], STORED_CONSTRAINTS).numbered(
            "row_number", after=0
        )
        self._load(staged, cleared=set(staged.batch_sizes), layout=STORED_SCHEMA)
        restart_clause = f'ALTER COLUMN "id" RESTART WITH {self.highest_id() + 1}'
        with self._transaction() as connection:
            _execute(connection, f"ALTER TABLE {self.name} {restart_clause}")

    def publish(self, staged: Staged, dates: Iterable[str] = ()) -> None:
        """Delete existing rows for the staged dates and ``dates``, then insert the staged rows."""
        self._load(staged, cleared={*dates, *staged.batch_sizes})

    def confirm(self) -> None:
        """Do nothing: this table has no load ledger, so a retry is the same as a rerun."""

    def append(self, batches_df: DataFrame) -> None:
        """Insert rows without deleting existing ones."""
        self._load(self.stage(batches_df), cleared=set())

    def delete(self, dates: Iterable[str]) -> None:
        """Atomically delete the batches that exactly match ``dates``."""
        with self._transaction() as connection:
            for predicate, params in _build_date_predicates(dates):
                _execute(
                    connection, f"DELETE FROM {self.name} WHERE {predicate}", *params
                )

    def _load(
        self, staged: Staged, cleared: set[str], layout: Schema = _INSERT_SCHEMA
    ) -> None:
        """Write a staging table in parallel, then load it with one transaction per chunk of dates.

        Existing rows for the ``cleared`` dates are deleted in the same transactions.

        Spark commits each task separately, and again on retry, so writing directly to the target
        could leave a partial or duplicated batch. Row numbers distinguish retry duplicates from
        legitimately identical rows. Null strings are encoded with a flag column because some
        databases reject the nulls that Spark binds.
        """
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        nullable_string_cols = [
            name
            for name, data_type in layout.items()
            if data_type == "string" and name not in STORED_CONSTRAINTS.not_null
        ]
        flagged_df = staged.rows.withColumns(
            {f"has_{c}": F.isnotnull(c) for c in nullable_string_cols}
        )
        staging_df = flagged_df.fillna("", nullable_string_cols)
        select_list = ", ".join(
            (
                f'CASE WHEN "has_{name}" THEN "{name}" END AS "{name}"'
                if name in nullable_string_cols
                else f'"{name}"'
            )
            for name in layout
        )
        columns = ", ".join(f'"{name}"' for name in layout)
        with self._transaction() as connection:
            _create(
                connection,
                staging_table,
                _build_column_definitions(dict(staging_df.dtypes)),
                "process_date",
            )
        try:
            staging_df.write.format("jdbc").options(
                **self._options(staging_table),
                numPartitions=self._database.connections,
                batchsize=self._database.batch_size,
            ).save(mode="append")
            row_counts = {**dict.fromkeys(cleared, 0), **staged.batch_sizes}
            for dates in chunk_dates_by_size(
                row_counts, self._database.rows_per_transaction
            ):
                with self._transaction() as connection:
                    for predicate, params in _build_date_predicates(
                        cleared.intersection(dates)
                    ):
                        _execute(
                            connection,
                            f"DELETE FROM {self.name} WHERE {predicate}",
                            *params,
                        )
                    for predicate, params in _build_date_predicates(
                        dates, '"has_process_date"'
                    ):
                        dedup_sql = f'SELECT DISTINCT "row_number", {select_list} FROM {staging_table}'
                        select_sql = f"SELECT {columns} FROM ({dedup_sql} WHERE {predicate}) once"
                        _execute(
                            connection,
                            f"INSERT INTO {self.name} ({columns}) {select_sql}",
                            *params,
                        )
        finally:
            with self._transaction() as connection:
                _execute(connection, f"DROP TABLE {staging_table}")

    def _in_shares(
        self, predicates: Sequence[tuple[str, list[str]]]
    ) -> list[DataFrame]:
        """Return one DataFrame of the whole table per predicate, range-partitioned by ``id``.

        Partitions are balanced by the number of rows matching the predicate; the caller applies
        the filter itself. Reloads leave gaps in the ids, so equal-width ranges would be skewed.
        The database finds each boundary through its id index. The first and last ranges are
        unbounded, so concurrently inserted rows fall into exactly one partition.
        """
        with self._transaction() as connection:
            count_sql = f"SELECT COUNT(*) FROM {self.name} WHERE "
            row_counts = [
                _query_scalar(connection, count_sql + sql, *params)
                for sql, params in predicates
            ]
            rows_per_partition = max(
                -(-sum(row_counts) // self._database.connections), 1
            )
            boundaries_per_predicate = [
                (
                    list(self._borders(connection, rows_per_partition, *predicate))
                    if count > rows_per_partition
                    else []
                )
                for predicate, count in zip(predicates, row_counts)
            ]
        options = {
            **self._database.options,
            "fetchsize": str(self._database.batch_size),
        }
        return [
            self.spark.read.jdbc(
                self._database.url,
                self.name,
                predicates=_build_id_range_predicates(boundaries),
                properties=options,
            ).selectExpr(*to_cast_exprs(STORED_SCHEMA))
            for boundaries in boundaries_per_predicate
        ]

    def _borders(
        self,
        connection: JavaObject,
        rows_per_partition: int,
        predicate: str,
        params: Sequence[str],
    ) -> Iterator[int]:
        """Yield the partition boundaries: the first id of each partition after the first."""
        offset_clause = (
            f'ORDER BY "id" OFFSET {rows_per_partition} ROWS FETCH NEXT 1 ROWS ONLY'
        )
        lower_bound = "1 = 1"
        id_query = f'SELECT "id" FROM {self.name} WHERE {predicate}'
        while (
            boundary := _query_scalar(
                connection, f"{id_query} AND {lower_bound} {offset_clause}", *params
            )
        ) is not None:
            yield boundary
            lower_bound = f'"id" >= {boundary}'

    def _answer(self, query: str) -> list:
        """Push a single-column query down to the database and collect its values."""
        reader = self.spark.read.format("jdbc").options(
            **self._options(f"({query}) answer")
        )
        return [value for (value,) in reader.load().collect()]

    def _exists(self, connection: JavaObject) -> bool:
        """Look the table up in JDBC metadata, so an auth failure is not mistaken for its absence."""
        metadata = connection.getMetaData()
        name = self.name
        if (
            metadata.storesUpperCaseIdentifiers()
            or metadata.storesLowerCaseIdentifiers()
        ):
            name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
        schema, _, table = name.rpartition(".")
        result_set = metadata.getTables(
            None, schema or connection.getSchema(), table, None
        )
        try:
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
            return False
        finally:
            result_set.close()

    def _options(self, table: str) -> dict[str, str]:
        return {"url": self._database.url, "dbtable": table, **self._database.options}

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._database.credentials.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def chunk_dates_by_size(
    row_counts: Mapping[str | None, int], max_rows: int
) -> list[list[str | None]]:
    """Split the sorted dates into chunks of at most ``max_rows`` rows, or of one oversized batch."""
    chunks, chunk_rows = [], 0
    for process_date in sorted(row_counts, key=lambda d: (d is None, d)):
        if not chunks or chunk_rows + row_counts[process_date] > max_rows:
            chunks.append([])
            chunk_rows = 0
        chunks[-1].append(process_date)
        chunk_rows += row_counts[process_date]
    return chunks


def _build_date_predicates(
    dates: Iterable[str | None], not_null_sql: str = '"process_date" IS NOT NULL'
) -> Iterator[tuple[str, list[str]]]:
    """Yield SQL predicates and bind parameters that together match exactly these dates."""
    dates = set(dates)
    if None in dates:
        yield f"NOT ({not_null_sql})", []
    non_null_dates = sorted(dates - {None})
    for start in range(0, len(non_null_dates), _DATES_PER_STATEMENT):
        chunk = non_null_dates[start : start + _DATES_PER_STATEMENT]
        placeholders = ", ".join("?" * len(chunk))
        predicate = f'{not_null_sql} AND "process_date" IN ({placeholders}) AND {_EXACT_DATE_SQL} IN ({placeholders})'
        yield predicate, [*chunk, *(f"{process_date}." for process_date in chunk)]


def _build_id_range_predicates(boundaries: Sequence[int]) -> list[str]:
    if not boundaries:
        return ["1 = 1"]
    bounded_ranges = (
        f'"id" >= {lower} AND "id" < {upper}' for lower, upper in pairwise(boundaries)
    )
    return [f'"id" < {boundaries[0]}', *bounded_ranges, f'"id" >= {boundaries[-1]}']


def _build_column_definitions(layout: Schema) -> str:
    not_null_cols = STORED_CONSTRAINTS.not_null
    return ", ".join(
        f'"{name}" {_SQL_TYPES[data_type]}'
        + (" NOT NULL" if name in not_null_cols else "")
        for name, data_type in layout.items()
    )


def _create(
    connection: JavaObject, table: str, column_defs: str, index_col: str
) -> None:
    _execute(connection, f"CREATE TABLE {table} ({column_defs})")
    index_name = f"{table.rpartition('.')[2]}_by_{index_col}"
    _execute(connection, f'CREATE INDEX {index_name} ON {table} ("{index_col}")')


def _execute(connection: JavaObject, sql: str, *parameters: str) -> None:
    with _prepare_statement(connection, sql, parameters) as statement:
        statement.execute()


def _query_scalar(connection: JavaObject, sql: str, *parameters: str) -> int | None:
    with _prepare_statement(connection, sql, parameters) as statement:
        result_set = statement.executeQuery()
        return result_set.getLong(1) if result_set.next() else None


@contextmanager
def _prepare_statement(
    connection: JavaObject, sql: str, parameters: Sequence[str]
) -> Iterator[JavaObject]:
    statement = connection.prepareStatement(sql)
    try:
        for position, value in enumerate(parameters, start=1):
            statement.setString(position, value)
        yield statement
    finally:
        statement.close()
