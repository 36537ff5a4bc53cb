"""Column expressions composed from Spark's built-in functions. Arguments are column names or SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def alias_columns(**columns: str | Column) -> list[Column]:
    """Alias each SQL expression or column to its keyword, for use in ``select`` and ``agg``."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def struct_sql(columns: Iterable[str]) -> str:
    """Return SQL for a struct of the columns, which compares like a tuple."""
    return f"struct({', '.join(columns)})"


def raise_if_unparsed_sql(parsed: str, text: str, value_label: str) -> str:
    """Return SQL that evaluates to ``parsed`` but fails the query if a non-null ``text`` parsed to null."""
    return f"coalesce({parsed}, IF({text} IS NULL, NULL, raise_error(concat('Unreadable {value_label}: ', {text}))))"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with a column in any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
