"""Declarative table and constraint metadata shared by loaders and audits."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of the owning table refer to ``parent_columns`` of ``parent``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """Everything a job needs to know about one table.

    ``columns`` lists ``(name, spark_sql_type)`` pairs in table order.
    ``source`` is the stored table the spec reads; ``output`` the folder name
    a load writes; ``partition_column`` the column a load partitions by.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    source: str = ""
    output: str = ""
    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_column: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string, columns in table order."""
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)

    def type_of(self, column: str) -> str:
        for c, t in self.columns:
            if c == column:
                return t
        raise KeyError(column)
