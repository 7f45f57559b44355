"""Connected components of graphs whose edges are too many to list, or to gather in one place."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmatch.llm import arrays
from riskmatch.llm.groups import GroupedRows, explode_range
from riskmatch.session import get_shuffle_partitions
from riskmatch.sources.files import stage

# Given the rows of a tile, a function that says which of the `others` are linked to row `one`.
EdgePredicate = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# The parts that a row can play in a tile, as bits.
ASKS, IS_ASKED = 1, 2
_BOTH_ROLES = ASKS | IS_ASKED

_EDGE_SCHEMA = "node long, label long"
_EDGES_PER_PARTITION = 1 << 20
_OUTER_TILE_THRESHOLD = 3
# The modulus and multiplier of Lehmer's generator, which scatter ids with a regular pattern.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48271


def components(edges: DataFrame) -> DataFrame:
    """(`node`, `label`): the smallest node that each node reaches, unless that is the node itself.

    The edges are two columns of longs. Small-star and large-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a logarithmic number of rounds. Nodes
    are dealt into parts, and within a part a component has one node that links outwards (Park,
    Myaeng and Kang, 2016). A hub thus keeps one edge per part, and no task sees a whole large
    component. Each round is written to the shared folder.
    """
    edges = edges.toDF("node", "label")
    return _merge_contracted_edges(
        edges.mapInArrow(lambda batches: map(_contract_to_stars, batches), _EDGE_SCHEMA)
    )


def _merge_contracted_edges(stars: DataFrame) -> DataFrame:
    """`components`, for edges that each task has already contracted."""
    forest = stage(stars)
    n_parts = math.ceil(forest.count() / _EDGES_PER_PARTITION)
    if not n_parts:
        return forest
    part_of = partial(
        _get_partition_id,
        n_parts=max(n_parts, get_shuffle_partitions(stars.sparkSession)),
    )
    higher = part_of(F.col("node"))
    lower = part_of(F.col("label"))
    while True:
        parts = forest.select("node", "label", higher.alias("part")).groupBy("part")
        forest = parts.applyInArrow(
            lambda rows: _small_star(rows, part_of), _EDGE_SCHEMA
        )
        # Many parts can find the same edge to a hub.
        forest = forest.distinct()
        parts = forest.withColumn(
            "part", F.explode(F.array_distinct(F.array(higher, lower)))
        )
        forest = stage(
            parts.groupBy("part").applyInArrow(
                lambda rows: _large_star(rows, part_of), f"{_EDGE_SCHEMA}, root long"
            )
        )
        if forest.where("node = label").isEmpty():
            return forest.select("node", F.col("root").alias("label"))


def min_reachable_nodes(
    first: np.ndarray, second: np.ndarray, n_nodes: int
) -> np.ndarray:
    """For the nodes from 0 on, the smallest one that these edges lead to."""
    labels = np.arange(n_nodes)
    while len(first):
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        labels = _compress_paths(labels)
        apart = labels[first] != labels[second]
        first = labels[first[apart]]
        second = labels[second[apart]]
    return labels


def _compress_paths(pointers: np.ndarray) -> np.ndarray:
    while not np.array_equal(further := pointers[pointers], pointers):
        pointers = further
    return pointers


def _get_partition_id(nodes, n_parts: int):
    """The same for a column as for an array, although their remainders differ in sign."""
    return (nodes % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % n_parts


def _index_edges(
    edges: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes in ascending order, and both ends of the distinct edges as places among them."""
    ends = np.concatenate([edges[name].to_numpy() for name in ("node", "label")])
    nodes, places = np.unique(ends, return_inverse=True)
    pairs = np.sort(places[: len(edges)] << 32 | places[len(edges) :])
    pairs = pairs[arrays.run_start_mask(pairs)]
    return nodes, pairs >> 32, pairs & 0xFFFFFFFF


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, first, second = _index_edges(edges)
    roots = nodes[min_reachable_nodes(first, second, len(nodes))]
    return pa.record_batch({"node": nodes, "label": roots}).filter(nodes != roots)


def _small_star(edges: pa.Table, part_of) -> pa.Table:
    """Link each node to the least of its part and component, and that one to the very least."""
    nodes, higher, lower = _index_edges(edges)
    roots = min_reachable_nodes(higher, lower, len(nodes))
    parts = part_of(nodes)
    _, firsts, cell = np.unique(
        roots << 32 | parts, return_index=True, return_inverse=True
    )
    labels = nodes[firsts[cell]]
    labels[firsts] = nodes[roots[firsts]]
    return pa.table({"node": nodes, "label": labels}).filter(nodes != labels)


def _large_star(edges: pa.Table, part_of) -> pa.Table:
    """Of all edges of a part, return those that end in it, with the `root` that they lead down to.

    Those from other parts are moved to that root. A loop is added if the part has not settled.
    """
    nodes, higher, lower = _index_edges(edges)
    is_own = part_of(nodes) == edges["part"][0].as_py()
    leaves, arrives = is_own[higher], is_own[lower]
    pointers = np.arange(len(nodes))
    np.minimum.at(pointers, higher[leaves], lower[leaves])
    forks = not arrays.run_start_mask(higher[leaves]).all()

    higher, lower = higher[arrives], lower[arrives]
    roots = _compress_paths(pointers)[lower]
    labels = np.where(is_own[higher], lower, roots)
    loop = np.zeros(int(forks or (labels != lower).any()), np.int64)
    columns = [nodes[np.append(column, loop)] for column in (higher, labels, roots)]
    return pa.table(columns, ["node", "label", "root"])


def components_within_groups(
    members: DataFrame,
    nodes: DataFrame,
    test: EdgePredicate,
    tile_weight: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """`components` of the graph that links two members of one group if they pass `test`.

    `members` has (`group`, `node`, `weight`, `rank`), and `nodes` has `node` and what the test
    needs. No pairs are listed: a task takes a tile of a group, skips the pairs that it already
    knows to be connected, and returns a spanning forest.

    A group that outweighs a tile is cut into several, each with the member of the highest rank.
    That usually connects it. Whatever stays outside the group's main component is then compared
    with the whole group, tile by tile, so no link is lost. That copies the group once for each tile
    of outsiders. Where they fill many, `regroup` may first turn the members into smaller groups.
    """
    members = GroupedRows(members, "group", "node").with_aggregates(
        F.ceil(F.sum("weight") / tile_weight).alias("tiles"),
        F.max_by("node", F.struct("rank", "node")).alias("pivot"),
    )
    members = stage(members.withColumn("own_tile", F.pmod(F.xxhash64("node"), "tiles")))
    everywhere = F.sequence(F.lit(0), F.col("tiles") - 1)
    tiles = F.when(F.col("node") == F.col("pivot"), everywhere).otherwise(
        F.array("own_tile")
    )
    seats = members.withColumn("tile", F.explode(tiles)).select(
        F.xxhash64("group", "tile").alias("tile"),
        "node",
        "rank",
        F.col("node").alias("label"),
        F.lit(_BOTH_ROLES).alias("role"),
    )
    labels = _merge_contracted_edges(_links(seats.join(nodes, "node"), test))

    split = members.where("tiles > 1")
    if split.isEmpty():
        return labels
    rest = stage(_get_unconnected_group_members(split, labels, tile_weight))
    most_outer = rest.agg(F.max("outer")).first()[0]
    edges = labels
    if most_outer is None:
        return labels
    if regroup is not None and most_outer > _OUTER_TILE_THRESHOLD:
        is_loose = F.col("outer") > _OUTER_TILE_THRESHOLD
        smaller = regroup(rest.where(is_loose))
        rest = rest.where(~is_loose)
        edges = edges.union(components_within_groups(smaller, nodes, test, tile_weight))
    return _merge_contracted_edges(
        _links(_assign_outer_tiles(rest).join(nodes, "node"), test).union(edges)
    )


def get_component_members(labels: DataFrame) -> DataFrame:
    """The result of `components` as (`group`, `node`), with the smallest node of each included."""
    ends = F.explode(F.array("node", "label")).alias("node")
    return labels.select(F.col("label").alias("group"), ends).distinct()


def get_tile_and_role(
    group: str, chunk: Column, partner: Column
) -> tuple[Column, Column]:
    """The `tile` in which two chunks of a group meet, and the `role` of the first one's rows."""
    tile = F.xxhash64(group, F.least(chunk, partner), F.greatest(chunk, partner))
    role = (
        F.when(chunk < partner, ASKS)
        .when(chunk > partner, IS_ASKED)
        .otherwise(_BOTH_ROLES)
    )
    return tile.alias("tile"), role.alias("role")


def iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rows that are sorted by `tile`, in batches that never split one, and where each one lies."""

    def with_spans(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, list[slice]]:
        cuts = [
            *np.flatnonzero(arrays.run_start_mask(rows["tile"].to_numpy())).tolist(),
            len(rows),
        ]
        return rows, list(map(slice, cuts, cuts[1:]))

    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        tiles = rows["tile"].to_numpy()
        last = np.searchsorted(tiles, tiles[-1])
        rest = rows.slice(last)
        yield with_spans(rows.slice(0, last))
    if rest is not None:
        yield with_spans(rest)


def _get_unconnected_group_members(
    members: DataFrame, labels: DataFrame, tile_weight: int
) -> DataFrame:
    """The members of unconnected groups, with the tiles inside and outside the `main` component."""
    members = members.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    parts = members.groupBy("group", "tiles", "label").agg(
        F.sum("weight").alias("weight")
    )
    groups = parts.groupBy("group", "tiles").agg(
        F.max_by("label", F.struct("weight", "label")).alias("main"),
        F.ceil(F.max("weight") / tile_weight).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("outer"),
    )
    groups = groups.where("outer > 0").withColumn(
        "own_tile", explode_range(F.col("tiles"))
    )
    return members.join(groups.drop("tiles"), ["group", "own_tile"])


def _assign_outer_tiles(members: DataFrame) -> DataFrame:
    """Tiles that bring each chunk outside a group's main component together with every chunk."""
    inner = F.col("inner")
    outer = F.col("outer")
    draw = F.xxhash64("node")
    is_main = F.col("label") == F.col("main")
    chunk = F.when(is_main, outer + F.pmod(draw, inner)).otherwise(F.pmod(draw, outer))
    partners = explode_range(F.when(is_main, outer).otherwise(outer + inner))
    seats = members.withColumn("partner", partners)
    return seats.select(
        "node", "rank", "label", *get_tile_and_role("group", chunk, F.col("partner"))
    )


def _links(seats: DataFrame, test: EdgePredicate) -> DataFrame:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tiles in iter_tile_batches(batches):
            roles = rows["role"].to_numpy()
            before = rows["label"].to_numpy()
            after = before.copy()
            for tile in tiles:
                _merge_linked_labels(after[tile], roles[tile], test(rows[tile]))
            yield _contract_to_stars(pa.record_batch({"node": before, "label": after}))

    seats = seats.repartition("tile").sortWithinPartitions(
        "tile", "role", F.desc("rank"), "node"
    )
    return seats.mapInArrow(link, _EDGE_SCHEMA)


def _merge_linked_labels(labels: np.ndarray, roles: np.ndarray, linked) -> None:
    """Give linked rows the least of their labels, in place."""
    can_be_asked = roles & IS_ASKED > 0
    for one in np.flatnonzero(roles[:-1] & ASKS).tolist():
        differs = labels[one + 1 :] != labels[one]
        others = np.flatnonzero(differs & can_be_asked[one + 1 :]) + one + 1
        if not len(others):
            if differs.any():
                continue
            return
        joined = labels[others[linked(one, others)]]
        if len(joined):
            joined = np.append(joined, labels[one])
            labels[np.isin(labels, joined)] = joined.min()
