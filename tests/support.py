"""Test helpers for writing source tables, running the reference SQL and comparing results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.plain_sql import load_job_sql
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import file_name
from tillwise.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_file(folder: Path, table: str, rows: list[dict]) -> Path:
    """Append a Parquet file to a source table, filling missing columns with nulls."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    table_dir = folder / file_name(table)
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return path


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all source tables to ``folder``. Unspecified tables are written empty."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return folder


def run_sql(folder: Path, query: str) -> pa.Table:
    """Run a query in DuckDB with the source tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = folder / file_name(table)
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by rounded values first to minimise the effect of floating-point error on order."""

    def sort_key(row: tuple) -> list[str]:
        rounded = (
            f"{value + 0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        )
        return [
            *rounded,
            *(f"{value + 0:.11e}" for value in row if isinstance(value, float)),
        ]

    return sorted(zip(*table.to_pydict().values(), strict=True), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and tiny float errors."""
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_plain_sql(job, result_df, folder: Path) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(folder, load_job_sql(job)))


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class Stopped(Exception):
    """Raised to simulate the application being killed."""


class FaultInjectingWarehouse(Warehouse):
    """Warehouse over the same tables that simulates a crash just before or after a table write.

    The first ``spared`` writes to the target table succeed.
    """

    def __init__(self, warehouse, before=None, after=None, spared=0):
        super().__init__(warehouse.spark, warehouse.root, warehouse.name)
        self.before = before
        self.after = after
        self.spared = spared

    def _stop_at(self, table, target_table):
        if table == target_table:
            self.spared -= 1
            if self.spared < 0:
                raise Stopped(table)

    def _write(self, table, *args):
        self._stop_at(table, self.before)
        result = super()._write(table, *args)
        self._stop_at(table, self.after)
        return result
