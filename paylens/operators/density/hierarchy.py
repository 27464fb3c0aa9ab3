"""Extract the clusters with the greatest excess of mass from a point graph (Campello, Moulavi and Sander, 2013).

At most log2(points) Boruvka rounds merge components (``part``) along their shortest edges. Each component holds
*items*, each connected to it from some ``level`` (an edge length) upwards; initially it holds only its own point.
When a component merges, all items below its merge level (``exit``) are aggregated into a single item of its parent
component (``whole``).

Within a component, items that are themselves clusters are *branches*, and the *segment* of levels between two
branches is a candidate cluster. The last segment is still open, so the summary stores its ``stability`` so far and
the total stability of the best selection of descendants (``below``). The same steps run for any graph size, and no
task holds an entire component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paylens.operators.blocks import BlockBoundaries, with_running_aggregates
from paylens.session import run_concurrently, scratch_table

_INFINITY = float("inf")
_POINTER_JUMPS_PER_WRITE = 2
_COMPONENTS_PER_RUN = 8_192


def label_points(points: DataFrame, edges: DataFrame, min_size: int) -> DataFrame:
    """Cluster points ``(point, weight, core)`` over edges ``(a, b, length)`` and return ``(point, core, label)``.

    Noise has a null label, and an entire connected component is never selected as a cluster. Boruvka rounds
    need fewer joins if nearby points have nearby IDs.
    """
    point = col("point")
    initial_state = {"is_cluster": lit(False), "stability": lit(0.0), "below": lit(0.0)}
    items = (
        points.select(point, point, "core", "weight")
        .toDF("item", "part", "level", "size")
        .withColumns(initial_state)
    )
    labelled = points.select(
        point, "core", point.alias("item"), lit(None).cast("long").alias("label")
    )
    edges, merges = _sweep(edges)
    while merges is not None:
        jobs = (
            partial(_merge_components, items.join(merges, "part", "left"), min_size),
            partial(_sweep, _contract_edges(edges, merges)),
        )
        (items, assignments), (edges, merges) = run_concurrently(
            points.sparkSession, *jobs
        )
        labelled = _propagate_labels(labelled, assignments)
    _, assignments = _merge_components(
        items.withColumns({"exit": lit(_INFINITY), "whole": lit(None).cast("long")}),
        min_size,
    )
    return _propagate_labels(labelled, assignments).drop("item")


def _sweep(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Run one Boruvka round and return the materialised edges and the merges (``None`` if there are no edges).

    The merges map each component (``part``) to its merge level (``exit``) and root component (``whole``).
    """
    edges = scratch_table(edges)
    if edges.isEmpty():
        return edges, None
    component, parent = col("part"), col("whole")
    directed_edges = (
        struct(col(src).alias("part"), col(dst).alias("whole"))
        for src, dst in ("ab", "ba")
    )
    edges_by_component = edges.select(
        inline(array(*directed_edges)), col("length").alias("exit")
    ).groupBy(component)
    merges = edges_by_component.agg(
        F.min(struct("exit", "whole")).alias("link")
    ).select(component, "link.*")
    sorted_runs = merges.repartition(
        floor(component / _COMPONENTS_PER_RUN)
    ).sortWithinPartitions(component)
    merges = scratch_table(
        sorted_runs.mapInArrow(
            _compress_local_paths,
            "part long, exit double, whole long, is_settled boolean",
        )
    )
    while not merges.filter(~col("is_settled")).isEmpty():
        # Every pointer chain ends in a mutual pair; pointer jumping reaches it in logarithmic time.
        for _ in range(_POINTER_JUMPS_PER_WRITE):
            parent_pointers = merges.select(component, parent, "is_settled").toDF(
                "whole", "onward", "arrives"
            )
            is_mutual_pair = col("onward") == component
            next_parent = (
                when(is_mutual_pair, least(component, parent))
                .otherwise(col("onward"))
                .alias("whole")
            )
            is_resolved = (is_mutual_pair | col("arrives")).alias("is_settled")
            merges = merges.join(parent_pointers, "whole").select(
                component, "exit", next_parent, is_resolved
            )
        merges = scratch_table(merges)
    return edges, merges.drop("is_settled")


def _compress_local_paths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply path compression within each batch of sorted components, so that only cross-batch pointers need joins."""
    for batch in batches:
        components = batch["part"].to_numpy()
        parents = batch["whole"].to_numpy()
        row_indexes = np.arange(len(batch))
        match_indexes = np.minimum(np.searchsorted(components, parents), len(batch) - 1)
        pointers = np.where(
            components[match_indexes] == parents, match_indexes, row_indexes
        )
        is_root = (pointers[pointers] == row_indexes) & (row_indexes < pointers)
        pointers[is_root] = row_indexes[is_root]
        for _ in range(len(batch).bit_length()):
            pointers = pointers[pointers]
        parents = np.where(is_root, components, parents)[pointers]
        yield pa.record_batch(
            {
                "part": components,
                "exit": batch["exit"],
                "whole": parents,
                "is_settled": is_root[pointers],
            }
        )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the shortest edge between each pair of merged components."""
    for endpoint in ("a", "b"):
        parents = merges.select(col("part").alias(endpoint), "whole")
        edges = (
            edges.join(parents, endpoint)
            .withColumn(endpoint, col("whole"))
            .drop("whole")
        )
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return (
        edges.filter(col("a") != col("b"))
        .groupBy(*endpoints)
        .agg(F.min("length").alias("length"))
    )


def _merge_components(items: DataFrame, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Aggregate the merging components and return the remaining items and the absorbed items' assignments.

    An assignment holds the item's component (``part``) and cluster label (``claim``), if any. A component's best
    closed segment labels all items below its end level. A later branch is selected if its stability is at least
    that of its descendants (``below``). A later round may override either label.
    """
    items = scratch_table(items)
    level, component = col("level"), col("part")
    is_absorbed = (
        (level < col("exit")) & ~col("whole").eqNullSafe(component)
    ).eqNullSafe(True)
    summaries = scratch_table(
        _summarise_components(
            _compute_segment_stability(items.filter(is_absorbed), min_size)
        )
    )

    is_selected = (
        col("is_cluster") & ~col("carries_on") & (col("stability") >= col("below"))
    )
    label = (
        when(level < col("until"), component)
        .when(is_selected, col("item"))
        .alias("claim")
    )
    selections = summaries.select(col("item").alias("part"), "until", "carries_on")
    pending_items = (
        items.filter(~is_absorbed)
        .withColumn("part", coalesce("whole", component))
        .drop("exit", "whole")
    )
    remaining_items = pending_items.unionByName(summaries.drop("until", "carries_on"))
    return remaining_items, items.filter(is_absorbed).join(selections, "part").select(
        "item", component, label
    )


def _compute_segment_stability(absorbed_items: DataFrame, min_size: int) -> DataFrame:
    """Compute each segment's ``end`` level and stability (``gained``), keyed by component and running branch count.

    ``gained`` is null while there are fewer than ``min_size`` members. Over the branches so far, ``inherited`` sums
    the open stability, ``deeper`` the descendant stability, and ``given_up`` the greater of the two per branch.
    """
    level = col("level")
    exit_rows = absorbed_items.filter(col("item") == col("part")).select(
        "part", "exit", "whole", col("exit").alias("level")
    )
    stability = col("stability")
    descendant_stability = col("below")
    branch_metrics = {
        "given_up": greatest(stability, descendant_stability),
        "inherited": stability,
        "deeper": descendant_stability,
    }
    cumulative = with_running_aggregates(
        absorbed_items.unionByName(exit_rows, allowMissingColumns=True),
        BlockBoundaries.plan(absorbed_items, ["part"], ["level", "item"]),
        sums={
            "members": col("size"),
            "branches": col("is_cluster").cast("int"),
            **branch_metrics,
        },
        maxima={"previous": level},
    )

    def to_density(distance_column: str) -> Column:
        return coalesce(try_divide(lit(1.0), distance_column), lit(_INFINITY))

    mass = when(
        col("members") >= min_size,
        col("members") * (to_density("previous") - to_density("level")),
    )
    totals = [F.max(name).alias(name) for name in ("members", *branch_metrics)]
    # Items at the same level join simultaneously, so keep only the first row per level.
    steps_by_segment = cumulative.filter(col("previous") < level).groupBy(
        "part", "exit", "whole", "branches"
    )
    return steps_by_segment.agg(
        F.max(level).alias("end"), F.sum(mass).alias("gained"), *totals
    )


def _summarise_components(segments: DataFrame) -> DataFrame:
    """Aggregate each component into one item, with the end level of its best closed segment as ``until``.

    If a single branch joins a component that is not yet a cluster, the hierarchy does not split there: the
    component continues that branch (``carries_on``).
    """
    branch_count = col("branches")
    stability_gain = col("gained")

    def select_best_closed_segment(net_gain: Column) -> Column:
        return F.max(
            when(
                (col("end") < col("exit")) & (net_gain >= 0),
                struct(net_gain.alias("net"), "end"),
            )
        )

    has_own_cluster = bool_or((branch_count == 0) & stability_gain.isNotNull())
    continued_segment = select_best_closed_segment(
        when(
            branch_count == 1,
            stability_gain + least(col("inherited") - col("deeper"), lit(0.0)),
        )
    )
    best_segment = greatest(
        select_best_closed_segment(stability_gain - col("given_up")),
        when(~has_own_cluster, continued_segment),
    )
    last_segment = F.max(
        struct("branches", "members", "gained", "given_up", "inherited", "deeper")
    )
    continues_branch = ~has_own_cluster & (last_segment["branches"] == 1)
    summaries = segments.groupBy("part", "whole", "exit").agg(
        last_segment["members"].alias("size"),
        last_segment["gained"].isNotNull().alias("is_cluster"),
        (
            zeroifnull(last_segment["gained"])
            + when(continues_branch, last_segment["inherited"]).otherwise(0.0)
        ).alias("stability"),
        when(continues_branch, last_segment["deeper"])
        .otherwise(last_segment["given_up"] + zeroifnull(best_segment["net"]))
        .alias("below"),
        best_segment["end"].alias("until"),
        continues_branch.alias("carries_on"),
    )
    return summaries.toDF("item", "part", "level", *summaries.columns[3:])


def _propagate_labels(labelled: DataFrame, assignments: DataFrame) -> DataFrame:
    """Reassign each point to the item that absorbed its current item, and apply any new label."""
    updated_columns = (
        coalesce("part", "item").alias("item"),
        coalesce("claim", "label").alias("label"),
    )
    return labelled.join(assignments, "item", "left").select(
        "point", "core", *updated_columns
    )
