"""A semantic layer: measures and dimensions are declared once and then queried by name.

Each measure is aggregated from its own table, and dimensions are only reached through many-to-one
relationships. A join can therefore never fan out and inflate a measure.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from fieldlens.errors import ModelError
from fieldlens.functions.measures import or_zero
from fieldlens.operators.integrity import referential_integrity_report
from fieldlens.operators.joins import broadcast_if_small, lookup_join, union_by_name
from fieldlens.sources.literals import single_row_df


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from ``child`` to ``parent`` on a shared join key.

    Orphaned child rows are grouped under null dimensions, or dropped if ``required`` is set.
    """

    child: str
    parent: str
    key: str
    required: bool = False
    one_to_one: bool = False


@dataclass(frozen=True)
class Dimension:
    """An expression to group or filter by, computed from the columns of ``tables``.

    Tables in ``also_in`` have their own copy of those columns, e.g. the date in each fact table.
    """

    tables: tuple[str, ...]
    value: Column
    also_in: tuple[str, ...] = ()

    def tables_for(self, base_table: str) -> set[str]:
        """Return the tables needed to compute this dimension for a measure of ``base_table``."""
        return {base_table} if base_table in self.also_in else set(self.tables)


@dataclass(frozen=True)
class Measure:
    """A metric over one table: ``finish`` applied to the sums of ``parts``, or a distinct count.

    ``parts`` are the additive components and may use columns of the parent tables in ``borrows``.
    If ``is_sum`` is set, the measure equals the sum of its single component.
    """

    table: str
    parts: tuple[Column, ...] = ()
    finish: Callable[..., Column] = or_zero
    distinct: str | None = None
    borrows: tuple[str, ...] = ()
    is_sum: bool = False

    @classmethod
    def sum_of(cls, table: str, value: Column, data_type: str = "bigint") -> Measure:
        """Create a sum that ignores nulls and is 0 when there are no values."""
        return cls(
            table, (value,), lambda total: or_zero(total).cast(data_type), is_sum=True
        )

    @classmethod
    def mean_of(
        cls,
        table: str,
        value: Column,
        weight: Column | int = 1,
        borrows: tuple[str, ...] = (),
    ) -> Measure:
        """Create a weighted mean that ignores nulls and is null when there are no values."""
        parts = (value * weight, when(value.isNotNull(), weight))
        return cls(
            table, parts, lambda a, b: try_divide(a.cast("double"), b), borrows=borrows
        )


@dataclass(frozen=True)
class Between:
    """An inclusive range filter; either bound may be omitted."""

    low: Any = None
    high: Any = None


@dataclass(frozen=True)
class Request:
    """A query for measures by dimensions. A filter is a value, a list or a :class:`Between`.

    ``subtotals`` lists grouping sets over the dimensions, and the result's ``level`` column holds
    the index of each row's grouping set. ``top`` limits the result to that many rows, ordered by
    the first measure descending. ``excluded`` maps dimensions to values to filter out; rows where
    such a dimension is null are kept.
    """

    measures: Sequence[str]
    dimensions: Sequence[str] = ()
    filters: Mapping[str, Any] = field(default_factory=dict)
    subtotals: Sequence[Sequence[str]] = ()
    top: int | None = None
    excluded: Mapping[str, Sequence] = field(default_factory=dict)

    @property
    def used(self) -> list[str]:
        """The distinct dimensions used for grouping or filtering."""
        return list(dict.fromkeys([*self.dimensions, *self.filters, *self.excluded]))

    @classmethod
    def from_json(cls, text: str) -> Request:
        """Parse a request stored with an answer; a range is ``{"low": ..., "high": ...}``."""
        try:
            fields = json.loads(text)
            filters = {
                name: Between(**spec) if isinstance(spec, dict) else spec
                for name, spec in fields.pop("filters", {}).items()
            }
            return cls(**fields, filters=filters)
        except (AttributeError, TypeError) as error:
            raise ValueError(f"not a request: {error}") from error


@dataclass(frozen=True)
class SemanticModel:
    """Named measures and dimensions over tables whose relationships (``links``) form a tree."""

    links: Sequence[Relationship]
    dimensions: Mapping[str, Dimension]
    measures: Mapping[str, Measure]

    def query(self, tables: Mapping[str, DataFrame], request: Request) -> DataFrame:
        """Evaluate a request, or raise :class:`ModelError` if it cannot be answered correctly."""
        group_cols = _grouping_columns(request)
        sums_df = self.sum_parts(tables, request)
        result_df = sums_df.select(*group_cols, *map(self.figure, request.measures))
        if request.top is None:
            return result_df
        return result_df.orderBy(desc(request.measures[0]), *group_cols).limit(
            request.top
        )

    def sum_parts(self, tables: Mapping[str, DataFrame], request: Request) -> DataFrame:
        """Sum each measure's components per group, into columns named by :meth:`part_names`."""
        self._check_request(request)
        base_tables = dict.fromkeys(
            self.measures[name].table for name in request.measures
        )
        dfs = [
            self._aggregate(tables, base_table, request) for base_table in base_tables
        ]
        # Spark emits no grand total row for empty input, so add a placeholder with null sums.
        dfs += [
            single_row_df(dfs[0].sparkSession, lit(level).alias("level"))
            for level, subset in enumerate(request.subtotals)
            if not subset
        ]
        sums_df = union_by_name(dfs)
        if len(dfs) > 1:
            parts = [
                part for name in request.measures for part in self.part_names(name)
            ]
            sums_df = sums_df.groupBy(*_grouping_columns(request)).agg(
                *(F.sum(p).alias(p) for p in parts)
            )
        return sums_df

    def part_rows(self, tables: Mapping[str, DataFrame], request: Request) -> DataFrame:
        """Return row-level dimensions and components for a request of one table's sums or means."""
        self._check_request(request)
        (base_table,) = {self.measures[name].table for name in request.measures}
        lookup_tables = {
            table for name in request.measures for table in self.measures[name].borrows
        }
        needed_tables = lookup_tables.union(
            *(self.dimensions[name].tables_for(base_table) for name in request.used)
        )
        df = self._with_parents(tables, base_table, needed_tables, hashed=True)
        df = self._select(df, request.used, request)
        return df.select(
            *(
                col(_dimension_column_name(name)).alias(name)
                for name in request.dimensions
            ),
            *(
                value.alias(part)
                for part, value in self._parts(request.measures).items()
            ),
        )

    def part_names(self, measure: str) -> list[str]:
        """Return the names of the columns that hold a measure's summed components."""
        return [
            f"_{measure}_{i}" for i in range(len(self.measures[measure].parts) or 1)
        ]

    def figure(self, measure: str) -> Column:
        """Return the expression that computes a measure from its summed components."""
        return (
            self.measures[measure]
            .finish(*map(col, self.part_names(measure)))
            .alias(measure)
        )

    def dimensions_of(self, measure: str) -> list[str]:
        """Return the dimensions a measure can be grouped by without double counting."""
        base_table = self.measures[measure].table
        reachable = self._reached_from(base_table)
        return [
            name
            for name, dim in self.dimensions.items()
            if dim.tables_for(base_table) <= reachable
        ]

    def check_definitions(self, tables: Mapping[str, DataFrame]) -> None:
        """Raise :class:`ModelError` if the model references a missing table or column."""
        self._check_keys(tables)
        for name, dimension in self.dimensions.items():
            for table_names in [
                dimension.tables,
                *([table] for table in dimension.also_in),
            ]:
                _validate_expressions(name, tables, table_names, [dimension.value])
        for name, measure in self.measures.items():
            table_names = (measure.table, *measure.borrows)
            _validate_expressions(
                name, tables, table_names, measure.parts or [measure.distinct]
            )

    def check_links(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Check referential integrity and return a ``verdict`` for each relationship.

        Duplicate parent keys are an error; orphaned child rows are a warning.
        """
        self._check_keys(tables)
        verdict = (
            when(col("n_repeated_keys") > 0, "error")
            .when(col("n_orphan_rows") > 0, "warning")
            .otherwise("ok")
        )
        return union_by_name(
            referential_integrity_report(
                tables[link.child], tables[link.parent], link.key
            ).select(
                lit(link.child).alias("child_table"),
                lit(link.parent).alias("parent_table"),
                "n_repeated_keys",
                col("n_orphan_rows").alias("n_unresolved"),
                "n_extra_rows",
                verdict.alias("verdict"),
            )
            for link in self.links
        )

    def _aggregate(
        self, tables: Mapping[str, DataFrame], base_table: str, request: Request
    ) -> DataFrame:
        """Aggregate the components of the requested measures that belong to ``base_table``."""
        measure_names = [
            name for name in request.measures if self.measures[name].table == base_table
        ]
        parts = self._parts(measure_names)
        distinct_cols = {
            self.part_names(name)[0]: self.measures[name].distinct
            for name in measure_names
            if self.measures[name].distinct
        }
        used_dims = request.used
        tables_by_dim = {
            name: self.dimensions[name].tables_for(base_table) for name in used_dims
        }
        local_dims = [name for name in used_dims if tables_by_dim[name] == {base_table}]
        lookup_tables = {
            table for name in measure_names for table in self.measures[name].borrows
        }
        needed_tables = lookup_tables.union(*tables_by_dim.values())
        links = self._links_from(base_table, needed_tables)

        if len(links) == 1 and not lookup_tables:
            # Pre-aggregate to one row per join key and group so that hot keys cannot skew the join.
            (link,) = links
            group_cols = [
                _dimension_column_name(name)
                for name in local_dims
                if name in request.dimensions
            ]
            df = self._select(tables[base_table], local_dims, request).withColumns(
                parts
            )
            df = _pre_aggregate(
                df, [link.key, *distinct_cols.values(), *group_cols], parts
            )
            parent_df = broadcast_if_small(
                self._with_parents(tables, link.parent, needed_tables)
            )
            df = df.join(parent_df, link.key, _join_type(link))
        else:
            df = self._select(
                self._with_parents(tables, base_table, needed_tables),
                local_dims,
                request,
            )
            df = df.withColumns(parts)
        df = self._select(
            df, [name for name in used_dims if name not in local_dims], request
        )
        if len(request.subtotals) > 1 and not distinct_cols:
            # Each grouping set replicates every row, so pre-aggregate to the finest grain first.
            df = _pre_aggregate(
                df, map(_dimension_column_name, request.dimensions), parts
            )
        aggregates = [F.sum(part).alias(part) for part in parts]
        aggregates += [
            count_distinct(column).alias(part) for part, column in distinct_cols.items()
        ]
        return _aggregate_by_dimensions(df, request, aggregates)

    def _parts(self, measures: Sequence[str]) -> dict[str, Column]:
        return {
            part: value
            for name in measures
            for part, value in zip(self.part_names(name), self.measures[name].parts)
        }

    def _select(
        self, df: DataFrame, dimensions: Sequence[str], request: Request
    ) -> DataFrame:
        """Add the given dimension columns and apply the request's filters on them."""
        df = df.withColumns(
            {
                _dimension_column_name(name): self.dimensions[name].value
                for name in dimensions
            }
        )
        for name in dimensions:
            column = col(_dimension_column_name(name))
            if name in request.filters:
                df = df.filter(_filter_condition(column, request.filters[name]))
            if name in request.excluded:
                df = df.filter(
                    column.isNull() | ~_filter_condition(column, request.excluded[name])
                )
        return df

    def _with_parents(
        self,
        tables: Mapping[str, DataFrame],
        table: str,
        needed_tables: set,
        hashed: bool = False,
    ) -> DataFrame:
        df = tables[table]
        for link in self._links_from(table, needed_tables):
            parent_df = self._with_parents(tables, link.parent, needed_tables)
            if link.one_to_one:
                df = df.join(parent_df, link.key, _join_type(link))
            else:
                df = lookup_join(
                    df, parent_df, link.key, _join_type(link), hashed=hashed
                )
        return df

    def _links_from(self, table: str, needed_tables: set[str]) -> list[Relationship]:
        return [
            link
            for link in self.links
            if link.child == table
            and (link.required or needed_tables & self._reached_from(link.parent))
        ]

    def _reached_from(self, table: str) -> set[str]:
        parents = (link.parent for link in self.links if link.child == table)
        return {table}.union(*map(self._reached_from, parents))

    def _check_request(self, request: Request) -> None:
        if not request.measures:
            raise ModelError("a request needs at least one measure")
        used_dims = request.used
        _validate_names(request.measures, self.measures, "measure")
        _validate_names(used_dims, self.dimensions, "dimension")
        for subset in request.subtotals:
            _validate_names(subset, request.dimensions, "subtotal dimension")
        for measure in request.measures:
            unreachable = sorted(set(used_dims) - set(self.dimensions_of(measure)))
            if unreachable:
                raise ModelError(
                    f"{measure} cannot reach {', '.join(unreachable)} by many-to-one links"
                )

    def _check_keys(self, tables: Mapping[str, DataFrame]) -> None:
        for link in self.links:
            _validate_names([link.child, link.parent], tables, "table")
            for table in (link.child, link.parent):
                _validate_names([link.key], tables[table].columns, f"{table} column")


def request_json(
    measures: Column | list[str], filters: Mapping[str, Any], **extra_fields: Column
) -> Column:
    """Build a JSON column in the format that :meth:`Request.from_json` parses.

    Any value may be a column. Filters and fields with a null value are omitted.
    """

    def to_column(spec: Any) -> Column:
        if not isinstance(spec, Between):
            return lit(spec)
        bounds = {
            bound: value for bound, value in vars(spec).items() if value is not None
        }
        return struct(*(lit(value).alias(bound) for bound, value in bounds.items()))

    conditions = struct(
        *(to_column(spec).alias(name) for name, spec in filters.items())
    )
    fields = {"measures": lit(measures), **extra_fields, "filters": conditions}
    request = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(request, {"ignoreNullFields": "true"})


def _grouping_columns(request: Request) -> list[str]:
    return [*(["level"] if request.subtotals else []), *request.dimensions]


def _pre_aggregate(
    df: DataFrame, keys: Iterable[str], parts: Iterable[str]
) -> DataFrame:
    sums = [F.sum(part).alias(part) for part in parts]
    return df.groupBy(*dict.fromkeys(keys)).agg(count("*"), *sums)


def _aggregate_by_dimensions(
    df: DataFrame, request: Request, aggregates: Sequence[Column]
) -> DataFrame:
    dim_by_col = {_dimension_column_name(name): name for name in request.dimensions}
    if not request.subtotals:
        return df.groupBy(*dim_by_col).agg(*aggregates).withColumnsRenamed(dim_by_col)
    if not dim_by_col:
        return df.agg(lit(0).alias("level"), *aggregates)
    # A grouping id has one bit per dimension, set when the dimension is not in the grouping set.
    grouping_ids = [
        sum(
            1 << bit
            for bit, name in enumerate(reversed(request.dimensions))
            if name not in subset
        )
        for subset in request.subtotals
    ]
    level = (
        (array_position(lit(grouping_ids), grouping_id()) - 1)
        .cast("int")
        .alias("level")
    )
    grouping_sets = [
        [_dimension_column_name(name) for name in subset]
        for subset in request.subtotals
    ]
    return (
        df.groupingSets(grouping_sets, *dim_by_col)
        .agg(level, *aggregates)
        .withColumnsRenamed(dim_by_col)
    )


def _filter_condition(column: Column, spec: Any) -> Column:
    if isinstance(spec, Between):
        meets_lower_bound = (
            column.isNotNull() if spec.low is None else column >= spec.low
        )
        return (
            meets_lower_bound
            if spec.high is None
            else meets_lower_bound & (column <= spec.high)
        )
    values = list(spec) if isinstance(spec, (list, tuple, set)) else [spec]
    return (
        column.isin(values) | column.isNull() if None in values else column.isin(values)
    )


def _validate_names(names: Iterable[str], known: Iterable[str], kind: str) -> None:
    unknown = sorted(set(names) - set(known))
    if unknown:
        raise ModelError(
            f"unknown {kind} {', '.join(unknown)}; known: {', '.join(sorted(known))}"
        )


def _validate_expressions(
    name: str,
    tables: Mapping[str, DataFrame],
    table_names: Sequence[str],
    expressions: Iterable,
) -> None:
    _validate_names(table_names, tables, "table")
    try:
        union_by_name(tables[table] for table in table_names).select(*expressions)
    except AnalysisException as error:
        raise ModelError(
            f"{name} does not fit its table: {error.getMessage()}"
        ) from error


def _join_type(link: Relationship) -> str:
    return "inner" if link.required else "left"


def _dimension_column_name(dimension: str) -> str:
    return f"_by_{dimension}"
