"""Batch evaluation of a table of metric requests in a few passes over the fact tables.

Requests vary widely in their filter values and dates, but share a few grouping sets (``shape``):
the dimensions they group or filter on. Facts are joined to their dimensions once and aggregated
into cells for each grouping set, with cumulative sums by day. Each distinct request then selects
its cells with an equi-join on its filter values and subtracts two cumulative sums. The ranked
dimension has too high a cardinality for this, so only frequently requested values and top-k
candidates are pre-aggregated. The few requests for other values are aggregated directly from facts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    date_from_unix_date,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    isnull,
    lit,
    md5,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    unhex,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from fieldlens.functions.arrays import nested_literal, count_at_most
from fieldlens.functions.measures import or_zero
from fieldlens.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
    union_by_name,
)
from fieldlens.operators.leaders import period_leaders
from fieldlens.operators.ranking import top_k
from fieldlens.operators.semantic import Between, SemanticModel, Request, request_json
from fieldlens.operators.sizing import (
    fits_broadcast,
    with_reliable_size,
    get_shuffle_partitions,
    estimate_partitions,
)
from fieldlens.session import run_concurrently
from fieldlens.sources.scratch import materialize

_JOIN_KEYS = ["shape", "filtered", "filter"]
_USAGE_SCHEMA = "array<array<struct<shape:array<string>,filtered:array<string>>>>"
_NAME_LISTS_SCHEMA = "array<array<string>>"
_DATE, _DAY = "date", "day"
# Up to this many requests per value, joining directly to the facts is cheaper than cumulative sums.
_SMALL_REQUEST_COUNT = 32
# Minimum number of seed candidates per rank used to compute the top-k pruning threshold.
_CANDIDATES_PER_RANK = 2


@dataclass(frozen=True)
class BulkRequests:
    """Evaluates request rows with ``measure``, ``dimensions``, ``date_from`` and ``date_to``.

    For each name in ``filters``, the array column of that name lists the values to include (empty
    means no filter) and ``not_<name>`` lists the values to exclude. A null ``date_from`` means no
    lower bound. Requests grouped by the ``ranked`` dimension return only their ``top`` rows.
    """

    model: SemanticModel
    filters: Sequence[str]
    ranked: str
    top: int = 10

    def describe(self, requests_df: DataFrame) -> DataFrame:
        """Add the JSON-serialized ``request`` and an ``answerable`` flag to each row.

        Undated measures cannot be filtered by period, and distinct counts are not additive, so
        such requests are not answerable.
        """
        additive_measures = (
            name
            for name, measure in self.model.measures.items()
            if not measure.distinct
        )
        dims_by_measure = {
            name: self.model.dimensions_of(name) for name in additive_measures
        }
        supported_dims = try_element_at(
            nested_literal(dims_by_measure, "map<string,array<string>>"), col("measure")
        )
        has_date_dim = array_contains(supported_dims, _DATE)
        date_range = struct(col("date_from").alias("low"), col("date_to").alias("high"))
        excluded = struct(
            *(_null_if_empty(f"not_{name}").alias(name) for name in self.filters)
        )
        request = request_json(
            array("measure"),
            {
                **{name: _null_if_empty(name) for name in self.filters},
                _DATE: when(has_date_dim, date_range),
            },
            dimensions=col("dimensions"),
            excluded=when(size(self._filters_set("not_")) > 0, excluded),
            top=when(array_contains("dimensions", self.ranked), self.top),
        )
        grouping_set = array_distinct(
            concat("dimensions", "filtered", self._filters_set("not_"))
        )
        is_supported = array_size(array_except("shape", supported_dims)).eqNullSafe(0)
        return (
            requests_df.withColumn("filtered", self._filters_set(""))
            .withColumn("dimensions", sort_array(array_distinct("dimensions")))
            .withColumn("shape", sort_array(grouping_set))
            .withColumn(
                "answerable", is_supported & (has_date_dim | isnull("date_from"))
            )
            .withColumn("request", when(col("measure").isNotNull(), request))
        )

    def answer(
        self, tables: Mapping[str, DataFrame], described_df: DataFrame
    ) -> DataFrame:
        """Return ``measure``, ``cell`` and ``value`` rows per distinct answerable ``request``."""
        # Process grouping sets that include the ranked dimension separately, so the rest can be
        # rolled up from a small table.
        strategy = when(array_contains("dimensions", self.ranked), "ranking")
        strategy = strategy.when(
            array_contains("filtered", self.ranked), "single"
        ).otherwise("coarse")
        kind_cols = ["measure", "shape", "filtered", "use"]
        filter_cols = [
            "date_from",
            "date_to",
            *self.filters,
            *(f"not_{f}" for f in self.filters),
        ]
        requests_df = described_df.filter("answerable").withColumn("use", strategy)
        requests_df = requests_df.select(
            "request", "dimensions", *kind_cols, *filter_cols
        )
        requests_df = materialize(
            self._with_rare_use(materialize(requests_df.distinct()))
        )

        kinds_by_table = defaultdict(list)
        max_kinds = len(self.model.measures) * 2 ** (
            len(self.model.dimensions) + len(self.filters)
        )
        boundaries_df = requests_df.withColumn("edge", explode(array(*_edges())))
        kinds_df = boundaries_df.groupBy(kind_cols).agg(
            collect_set("edge").alias("edges")
        )
        for kind in kinds_df.filter(size("edges") > 0).take(max_kinds):
            kinds_by_table[self.model.measures[kind.measure].table].append(kind)
        jobs = [
            partial(self._answer_table, tables, requests_df, group)
            for group in kinds_by_table.values()
        ]
        empty_df = requests_df.limit(0).select(
            "request", "measure", lit("").alias("cell"), lit(0.0).alias("value")
        )
        return union_by_name(
            [empty_df, *run_concurrently(requests_df.sparkSession, *jobs)]
        )

    def _with_rare_use(self, requests_df: DataFrame) -> DataFrame:
        """Set ``use`` to ``rare`` for requests that filter on a single, rarely requested value."""
        is_single_value = (col("use") == "single") & (size(self.ranked) == 1)
        requests_df = requests_df.withColumn(
            "owner", when(is_single_value, get(self.ranked, 0))
        )
        counts_df = requests_df.groupBy("owner").count()
        frequent_df = materialize(counts_df.filter(col("count") > _SMALL_REQUEST_COUNT))
        strategy = when(col("owner").isNotNull() & isnull("count"), "rare").otherwise(
            col("use")
        )
        flagged_df = lookup_join(
            requests_df, frequent_df, "owner", row_id="request"
        ).withColumn("use", strategy)
        return flagged_df.drop("owner", "count")

    def _answer_table(
        self,
        tables: Mapping[str, DataFrame],
        requests_df: DataFrame,
        kinds: Sequence[Row],
    ) -> DataFrame:
        facts_df = self._facts(tables, kinds)
        # Scale decimals to longs, which sum just as exactly and much faster.
        scale_factors = _decimal_scale_factors(facts_df.select(self._parts(kinds)))
        scaled_cols = {
            part: (col(part) * factor).cast("long")
            for part, factor in scale_factors.items()
        }
        facts_df = materialize(facts_df.withColumns(scaled_cols))
        kinds_by_strategy = defaultdict(list)
        for kind in kinds:
            kinds_by_strategy[kind.use, self._ranks_a_sum(kind)].append(kind)
        answer_group = partial(
            self._answer_family, facts_df, scale_factors, requests_df
        )
        jobs = [partial(answer_group, group) for group in kinds_by_strategy.values()]
        return union_by_name(run_concurrently(requests_df.sparkSession, *jobs))

    def _facts(
        self, tables: Mapping[str, DataFrame], kinds: Sequence[Row]
    ) -> DataFrame:
        """Return one fact table's rows with dimensions, measure parts and an integer ``day``."""
        measures = _distinct_measures(kinds)
        boundaries = _distinct_date_boundaries(kinds)
        group_cols = _distinct_dimensions(kind.shape for kind in kinds)
        if _DATE not in self.model.dimensions_of(measures[0]):
            facts_df = self.model.part_rows(tables, Request(measures, group_cols))
            return facts_df.withColumn(_DAY, lit(boundaries[0]))
        date_dim = self.model.dimensions[_DATE]
        day_dim = replace(date_dim, value=unix_date(date_dim.value))
        model = replace(self.model, dimensions={**self.model.dimensions, _DAY: day_dim})
        date_filter = {_DATE: Between(high=date_from_unix_date(lit(boundaries[-1])))}
        return model.part_rows(
            tables, Request(measures, [*group_cols, _DAY], date_filter)
        )

    def _answer_family(
        self,
        facts_df: DataFrame,
        scale_factors: Mapping[str, int],
        requests_df: DataFrame,
        kinds: Sequence[Row],
    ) -> DataFrame:
        measures = _distinct_measures(kinds)
        strategy = kinds[0].use
        requests_df = requests_df.filter(
            col("measure").isin(measures) & (col("use") == strategy)
        )
        joined_df = (self._own_facts if strategy == "rare" else self._own_cells)(
            facts_df, requests_df, kinds
        )
        sums = [
            (F.sum(part) / scale_factors.get(part, 1)).alias(part)
            for part in self._parts(kinds)
        ]
        cell = _project_dimension_values("dimensions", self.model.dimensions).alias(
            "cell"
        )
        value = coalesce(
            *(
                when(col("measure") == m, self.model.figure(m).cast("double"))
                for m in measures
            )
        )
        result_df = (
            self._without_excluded(joined_df)
            .groupBy("request", "measure", "owner", cell)
            .agg(*sums)
            .select("request", "measure", "cell", value.alias("value"))
        )
        if strategy == "ranking":
            tiebreakers = [col("cell")[name] for name in sorted(self.model.dimensions)]
            result_df = top_k(
                result_df, ["request"], [desc("value"), *tiebreakers], self.top, "place"
            )
        return materialize(result_df.drop("place").withColumn("cell", to_json("cell")))

    def _own_facts(
        self, facts_df: DataFrame, requests_df: DataFrame, kinds: Sequence[Row]
    ) -> DataFrame:
        """Join single-``owner`` requests directly to the facts matching their period and filters."""
        other_dims = [
            name
            for name in _distinct_dimensions(k.shape for k in kinds)
            if name != self.ranked
        ]
        aliases = {
            self.ranked: "owner",
            **{name: f"_own_{name}" for name in other_dims},
        }
        keyed_requests_df = requests_df.withColumn("owner", get(self.ranked, 0))
        facts_df = facts_df.select(
            _DAY, *self._parts(kinds), *aliases
        ).withColumnsRenamed(aliases)
        facts_df = facts_df.withColumns(
            {alias: col(alias).cast("string") for alias in aliases.values()}
        )
        filtered_df = prefilter_by_keys(
            facts_df,
            with_reliable_size(keyed_requests_df.select("owner").distinct()),
            "owner",
        )
        lower, upper = _edges()
        joined_df = lookup_join(
            filtered_df,
            keyed_requests_df,
            "owner",
            "inner",
            skewed_like=facts_df,
            hashed=True,
        )
        joined_df = joined_df.filter(
            (lower.isNull() | (col(_DAY) > lower)) & (col(_DAY) <= upper)
        )
        for name in _distinct_dimensions(kind.filtered for kind in kinds):
            matches_filter = array_contains(name, col(aliases[name]))
            joined_df = joined_df.filter(_null_if_empty(name).isNull() | matches_filter)
        joined_df = joined_df.withColumns(
            {name: col(alias) for name, alias in aliases.items()}
        )
        return joined_df.withColumn("values", self._values(list(aliases)))

    def _own_cells(
        self, facts_df: DataFrame, requests_df: DataFrame, kinds: Sequence[Row]
    ) -> DataFrame:
        """Join requests to matching cells that have facts in their period, and add period totals."""
        exploded_requests_df = with_reliable_size(self._by_filter_value(requests_df))
        if self._ranks_a_sum(kinds[0]):
            facts_df = self._of_leaders(facts_df, requests_df, kinds)
        cells_df = self._cells(facts_df, exploded_requests_df, kinds)
        if kinds[0].use == "ranking":
            joined_df = lookup_join(
                cells_df, exploded_requests_df, _JOIN_KEYS, "inner", "values"
            )
        else:
            joined_df = cells_df.join(
                broadcast_if_small(exploded_requests_df), _JOIN_KEYS
            )
        totals = (
            _total_between_boundaries(part).alias(part) for part in self._parts(kinds)
        )
        # Drop empty periods with a generator, since a filter would make Spark recompute the counts.
        non_empty_totals = when(
            col("n_before") < col("n_through"), array(struct(*totals))
        )
        return _with_day_counts(
            joined_df, len(_distinct_date_boundaries(kinds))
        ).select("*", inline(non_empty_totals))

    def _of_leaders(
        self, facts_df: DataFrame, requests_df: DataFrame, kinds: Sequence[Row]
    ) -> DataFrame:
        """Filter facts to the ranked dimension values that are in the top k of any request.

        Requests that differ only in measure and period share a ranking group (``contest``).
        """
        key_cols = [
            "dimensions",
            "filtered",
            *self.filters,
            *(f"not_{f}" for f in self.filters),
        ]
        requests_df = requests_df.withColumn(
            "contest", unhex(md5(to_json(struct(*key_cols))))
        )
        ranking_groups_df = materialize(
            self._by_filter_value(requests_df.select("contest", *key_cols).distinct())
        )
        part_index = array_position(lit(_distinct_measures(kinds)), col("measure")) - 1
        periods = requests_df.withColumns(
            {"part": part_index, **dict(zip(("before", "through"), _edges()))}
        )
        if not fits_broadcast(facts_df):
            facts_df = self._facts_of(
                self._contenders(facts_df, ranking_groups_df, periods, kinds),
                facts_df,
                kinds,
            )
        return self._facts_of(
            self._places(facts_df, ranking_groups_df, periods, kinds), facts_df, kinds
        )

    def _contenders(
        self,
        facts_df: DataFrame,
        ranking_groups_df: DataFrame,
        periods: DataFrame,
        kinds: Sequence[Row],
    ) -> DataFrame:
        """Return the candidates that could reach the top k, pruning the rest by upper bound.

        The sum of a candidate's positive amounts is an upper bound on its total in any period.
        Seed candidates, those with the highest bounds, are ranked first. If they fill the top k of
        every period, their lowest top-k total is the threshold that an upper bound must reach.
        """
        parts = self._parts(kinds)
        group_cols = _distinct_dimensions(kind.shape for kind in kinds)
        non_negative_df = facts_df.withColumns(
            {part: greatest(part, lit(0)) for part in parts}
        )
        matched_df = self._entered(
            _sum_by_keys(non_negative_df, group_cols, parts), ranking_groups_df, kinds
        )
        upper_bounds_df = _sum_by_keys(matched_df, ["contest", *group_cols], parts)
        upper_bounds_df = materialize(
            upper_bounds_df.select("contest", self.ranked, *parts)
        )

        def filter_by_threshold(df: DataFrame, values: Iterable[Column]) -> DataFrame:
            min_exprs = (
                F.min(value).alias(f"bar{part}") for part, value in zip(parts, values)
            )
            thresholds_df = broadcast_if_small(
                materialize(df.groupBy("contest").agg(*min_exprs))
            )
            conditions = (col(part) >= col(f"bar{part}") for part in parts)
            return upper_bounds_df.join(thresholds_df, "contest").filter(
                reduce(or_, conditions)
            )

        # Use the maxima of a few hash buckets to estimate the highest upper bounds without a sort.
        bucket = pmod(
            xxhash64(self.ranked), lit(max(self.top, 1) * _CANDIDATES_PER_RANK)
        )
        bucket_max_df = upper_bounds_df.groupBy("contest", bucket).agg(
            *(F.max(part).alias(part) for part in parts)
        )
        seed_facts_df = self._facts_of(
            filter_by_threshold(bucket_max_df, map(col, parts)), facts_df, kinds
        )
        kth_rank_df = self._places(
            seed_facts_df, ranking_groups_df, periods, kinds
        ).filter(col("place") == self.top)
        threshold = coalesce("total", lit(float("-inf")))
        part_thresholds = (when(col("part") == i, threshold) for i in range(len(parts)))
        return filter_by_threshold(
            periods.join(kth_rank_df.select("request", "total"), "request", "left"),
            part_thresholds,
        )

    def _places(
        self,
        facts_df: DataFrame,
        ranking_groups_df: DataFrame,
        periods: DataFrame,
        kinds: Sequence[Row],
    ) -> DataFrame:
        """Return the top k candidates for each ranking request, based on the given facts."""
        parts = self._parts(kinds)
        group_cols = _distinct_dimensions(kind.shape for kind in kinds)
        daily_df = _sum_by_keys(
            _snap_to_boundaries(facts_df, _distinct_date_boundaries(kinds)),
            [*group_cols, _DAY],
            parts,
        )
        amounts_df = self._entered(daily_df, ranking_groups_df, kinds)
        n_partitions = estimate_partitions(facts_df.sparkSession, facts_df.count())
        return period_leaders(
            amounts_df, periods, group_cols, parts, self.top, n_partitions
        )

    def _entered(
        self, sums: DataFrame, ranking_groups_df: DataFrame, kinds: Sequence[Row]
    ) -> DataFrame:
        """Join sums to each matching ranking group, nulling the dimensions it does not group by."""
        group_cols = _distinct_dimensions(kind.shape for kind in kinds)
        filter_sets = nested_literal(
            sorted({tuple(kind.filtered) for kind in kinds}), _NAME_LISTS_SCHEMA
        )
        joined_df = (
            sums.withColumns(
                {"values": self._values(group_cols), "filtered": explode(filter_sets)}
            )
            .withColumn("filter", _project_dimension_values("filtered", self.filters))
            .join(broadcast_if_small(ranking_groups_df), ["filtered", "filter"])
        )
        return self._without_excluded(joined_df).withColumns(
            {name: _value_if_listed("dimensions", name) for name in group_cols}
        )

    def _facts_of(
        self, candidates_df: DataFrame, facts_df: DataFrame, kinds: Sequence[Row]
    ) -> DataFrame:
        """Filter facts to the candidates' ranked dimension values and sum between date boundaries."""
        keys_df = materialize(candidates_df.select(self.ranked).distinct())
        snapped_df = _snap_to_boundaries(
            prefilter_by_keys(facts_df, keys_df, self.ranked),
            _distinct_date_boundaries(kinds),
        )
        sums_df = _sum_by_keys(
            snapped_df,
            [*_distinct_dimensions(k.shape for k in kinds), _DAY],
            self._parts(kinds),
        )
        return with_reliable_size(
            sums_df.join(broadcast_if_small(keys_df), self.ranked)
        )

    def _cells(
        self, facts_df: DataFrame, requests_df: DataFrame, kinds: Sequence[Row]
    ) -> DataFrame:
        """Build each grouping set's cumulative-sum cells, once per set of filtered dimensions."""
        filter_sets_by_grouping_set = defaultdict(set)
        for kind in kinds:
            filter_sets_by_grouping_set[tuple(kind.shape)].add(tuple(kind.filtered))
        grouping_sets = sorted(filter_sets_by_grouping_set)
        usages = [
            [
                {"shape": dims, "filtered": filter_set}
                for filter_set in sorted(filter_sets_by_grouping_set[dims])
            ]
            for dims in grouping_sets
        ]
        parts = self._parts(kinds)
        if kinds[0].use == "single":
            daily_df = _sum_by_day(
                self._asked_about(facts_df, requests_df, grouping_sets, parts),
                grouping_sets,
                parts,
            )
        else:
            daily_df = _compute_subtotals(
                _snap_to_boundaries(facts_df, _distinct_date_boundaries(kinds)),
                grouping_sets,
                parts,
            )
        is_ranking = kinds[0].use == "ranking"
        partition_key = col(self.ranked).cast("string") if is_ranking else lit("")
        daily_df = daily_df.withColumns(
            {"owner": partition_key, "values": self._values(daily_df.columns)}
        )
        if is_ranking:
            # Colocate each owner's cells so totals are limited to the top k before the next shuffle.
            daily_df = daily_df.repartition(
                get_shuffle_partitions(daily_df.sparkSession), "owner"
            )
        # Sorting cells is much faster with a hash as the leading sort key.
        daily_df = daily_df.withColumn("hash", xxhash64("level", "values"))
        cell_keys = ["hash", "level", "owner", "values"]
        cumulative_window = (
            Window.partitionBy(cell_keys)
            .orderBy(_DAY)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cumulative_sums = (
            or_zero(F.sum(part).over(cumulative_window)).cast("double").alias(part)
            for part in parts
        )
        usage_cols = inline(get(nested_literal(usages, _USAGE_SCHEMA), "level"))
        return (
            daily_df.withColumn("totals", struct(_DAY, *cumulative_sums))
            .groupBy(cell_keys)
            .agg(sort_array(collect_list("totals")).alias("totals"))
            .select(
                "owner",
                "values",
                "totals",
                col("totals")[_DAY].alias("days"),
                usage_cols,
            )
            .withColumn("filter", _project_dimension_values("filtered", self.filters))
        )

    def _asked_about(
        self,
        facts_df: DataFrame,
        requests_df: DataFrame,
        grouping_sets: Sequence[tuple],
        parts: Sequence[str],
    ) -> DataFrame:
        """Return the facts for each requested ranked dimension value, once per requested ``level``.

        Each day is rounded up to the next date boundary among the requests for that value and level.
        """
        level = (
            array_position(
                nested_literal(grouping_sets, _NAME_LISTS_SCHEMA), col("shape")
            )
            - 1
        )
        ranked_value = col("filter")[self.ranked].alias(self.ranked)
        boundaries_df = materialize(
            requests_df.withColumn("edge", explode(array(*_edges())))
            .groupBy(ranked_value, level.cast("int").alias("level"))
            .agg(sort_array(collect_set("edge")).alias("edges"))
        )
        sums_df = _sum_by_keys(
            prefilter_by_keys(facts_df, boundaries_df, self.ranked),
            [*_distinct_dimensions(grouping_sets), _DAY],
            parts,
        )
        joined_df = sums_df.join(broadcast_if_small(boundaries_df), self.ranked)
        next_boundary = get("edges", count_at_most(col("edges"), col(_DAY) - 1))
        return joined_df.filter(col(_DAY) <= array_max("edges")).withColumn(
            _DAY, next_boundary
        )

    def _parts(self, kinds: Sequence[Row]) -> list[str]:
        return [
            part
            for measure in _distinct_measures(kinds)
            for part in self.model.part_names(measure)
        ]

    def _ranks_a_sum(self, kind: Row) -> bool:
        return kind.use == "ranking" and self.model.measures[kind.measure].is_sum

    def _by_filter_value(self, requests_df: DataFrame) -> DataFrame:
        """Explode requests to one row per combination of filter values, in a ``filter`` struct."""
        for name in self.filters:
            requests_df = requests_df.withColumn(name, explode_outer(name))
        return requests_df.withColumn("filter", struct(*self.filters)).drop(
            *self.filters
        )

    def _without_excluded(self, df: DataFrame) -> DataFrame:
        for name in self.filters:
            is_excluded = array_contains(f"not_{name}", col("values")[name])
            df = df.filter(~is_excluded.eqNullSafe(True))
        return df

    def _values(self, available_cols: Sequence[str]) -> Column:
        """Return a struct of all model dimensions as strings, null if not in ``available_cols``."""
        return struct(
            *(
                (col(name) if name in available_cols else lit(None))
                .cast("string")
                .alias(name)
                for name in self.model.dimensions
            )
        )

    def _filters_set(self, prefix: str) -> Column:
        """Return the names of the filters whose ``<prefix><name>`` array is non-empty."""
        active_names = (when(size(prefix + name) > 0, name) for name in self.filters)
        return array_compact(array(*active_names))


def _null_if_empty(values: str) -> Column:
    return when(size(values) > 0, col(values))


def _edges() -> tuple[Column, Column]:
    """Return a request period's exclusive lower and inclusive upper bounds as epoch days."""
    return unix_date("date_from") - 1, unix_date("date_to")


def _distinct_measures(kinds: Sequence[Row]) -> list[str]:
    return sorted({kind.measure for kind in kinds})


def _distinct_date_boundaries(kinds: Sequence[Row]) -> list[int]:
    return sorted({boundary for kind in kinds for boundary in kind.edges})


def _distinct_dimensions(grouping_sets: Iterable[Sequence[str]]) -> list[str]:
    return sorted({name for dims in grouping_sets for name in dims})


def _snap_to_boundaries(facts_df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Round each day up to the next boundary, bucketing days that no request distinguishes."""
    boundary_lookup = [
        boundaries[bisect_left(boundaries, day)]
        for day in range(boundaries[0], boundaries[-1] + 1)
    ]
    offset = greatest(col(_DAY) - boundaries[0], lit(0))
    next_boundary = get(nested_literal(boundary_lookup, "array<int>"), offset)
    return facts_df.filter(col(_DAY) <= boundaries[-1]).withColumn(_DAY, next_boundary)


def _compute_subtotals(
    facts_df: DataFrame, grouping_sets: Sequence[tuple], parts: Sequence[str]
) -> DataFrame:
    """Compute daily sums for all grouping sets, rolling up each one from its largest superset."""
    child_levels = [[] for _ in grouping_sets]
    for level, dims in enumerate(grouping_sets):
        superset = max(
            (other for other in grouping_sets if set(dims) <= set(other)), key=len
        )
        child_levels[grouping_sets.index(superset)].append(level)
    root_levels = lit(
        [level for level, children in enumerate(child_levels) if children]
    )
    sums_df = _sum_by_day(
        facts_df.withColumn("level", explode(root_levels)), grouping_sets, parts
    )
    children = get(nested_literal(child_levels, "array<array<int>>"), "level")
    return _sum_by_day(
        sums_df.withColumn("level", explode(children)), grouping_sets, parts
    )


def _sum_by_day(
    df: DataFrame, grouping_sets: Sequence[tuple], parts: Sequence[str]
) -> DataFrame:
    """Sum by day and by the grouping set at index ``level``, setting other dimensions to null."""

    def mask_dimension(name: str) -> Column:
        levels = [level for level, dims in enumerate(grouping_sets) if name in dims]
        return when(col("level").isin(levels), col(name)).alias(name)

    return _sum_by_keys(
        df,
        ["level", _DAY, *map(mask_dimension, _distinct_dimensions(grouping_sets))],
        parts,
    )


def _sum_by_keys(
    df: DataFrame, keys: Sequence[Column | str], parts: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(part).alias(part) for part in parts))


def _decimal_scale_factors(df: DataFrame) -> dict[str, int]:
    """Map each decimal column to ``10**scale``, the factor that converts its values to integers."""
    dtypes = {field.name: field.dataType for field in df.schema}
    return {
        name: 10**dtype.scale
        for name, dtype in dtypes.items()
        if isinstance(dtype, DecimalType)
    }


def _with_day_counts(df: DataFrame, max_days: int) -> DataFrame:
    """Add ``n_before`` and ``n_through``, the number of ``days`` at or before each period boundary.

    The binary search is unrolled because a lambda would make Spark copy the cell's arrays for
    every joined row.
    """
    boundaries = dict(zip(("n_before", "n_through"), _edges()))
    df = df.withColumns(dict.fromkeys(boundaries, lit(0)))

    def advance_count(count_col: str, step: int) -> Column:
        is_within = get("days", col(count_col) + (step - 1)) <= boundaries[count_col]
        return col(count_col) + when(is_within, step).otherwise(0)

    for power in reversed(range(max_days.bit_length())):
        df = df.withColumns(
            {count_col: advance_count(count_col, 2**power) for count_col in boundaries}
        )
    return df


def _total_between_boundaries(part: str) -> Column:
    start_total, end_total = (
        get("totals", col(n) - 1)[part] for n in ("n_before", "n_through")
    )
    return end_total - or_zero(start_total)


def _project_dimension_values(names_col: str, dimensions: Sequence[str]) -> Column:
    """Project ``values`` onto ``dimensions``, nulling those not in the ``names_col`` array."""
    return struct(
        *(_value_if_listed(names_col, name).alias(name) for name in dimensions)
    )


def _value_if_listed(names_col: str, name: str) -> Column:
    return when(array_contains(names_col, name), col("values")[name])
