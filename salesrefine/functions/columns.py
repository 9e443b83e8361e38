"""Helpers for building column lists from mappings."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column, given as an expression or a name, to its key in the mapping."""
    return [
        (F.col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


class FieldRules:
    """Maps each typed output column to its raw source field and parser."""

    def __init__(self, **rules: tuple[str, Callable[[Column], Column]]):
        self._rules = rules
        self.fields = {column: field for column, (field, _) in rules.items()}

    @cached_property
    def columns(self) -> list[Column]:
        """The parsing expressions, cached because building them takes hundreds of JVM calls."""
        return [
            parser(F.col(field)).alias(column)
            for column, (field, parser) in self._rules.items()
        ]


def stack_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Column | str]]
) -> Column:
    """Return a generator expression that unpivots a row into one per ``rows`` entry, with its key in ``label_col``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias(label_col), *alias_columns(row))
                for name, row in rows.items()
            )
        )
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so predicate pushdown cannot cause it to be re-evaluated."""
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Array functions may otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
