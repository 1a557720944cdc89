"""Size-balanced sharding that co-locates similar documents, with one shard per k-d tree leaf.

Each node is split at the weighted median of the metadata dimension with the greatest spread. All
medians of a level are computed together by iteratively refining one histogram per node. This does
not shuffle documents, and only one row per node is ever collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    floor,
    get,
    greatest,
    length,
    lit,
    shiftleft,
    shiftrightunsigned,
    stddev_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shopmill.llm.corpus import array_literal, unpack_doc, utf8_bytes, pack_doc
from shopmill.llm.prefix_sums import range_bucket, exclusive_prefix_sum, with_offsets
from shopmill.llm.steps import checkpoint, checkpoint_with_metrics
from shopmill.sources.scratch import discard

ROW_OVERHEAD_BYTES = 8
# A position on an axis packs a coordinate, a text hash and an ID hash. The hashes break ties, so a
# source or a group of duplicates that is too large for one shard can still be split.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 14, 24, 24
LAST_POSITION = 2 ** (COORDINATE_BITS + TEXT_BITS + ID_BITS) - 1
HISTOGRAM_BITS = 12
# Allowed deviation of a split from the median, as a fraction of the shard size.
BALANCE_TOLERANCE = 0.002


class Split(NamedTuple):
    """A node's split point. Documents at or above ``position`` on ``axis`` go to the right child."""

    axis: int
    position: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add ``size`` in bytes, ``shard`` and ``slot`` (a dense, 0-based index within the shard).

    Specify either ``target_bytes`` per shard or ``n_shards``. Numeric dimensions are ordered by
    value and others by hash; null and non-finite values sort first. Documents with identical text
    and metadata share a shard, unless their total size exceeds that of the largest document and a
    split has to separate them. Slots are assigned in pseudo-random order.

    Null text is treated as empty. Rows with the same ID, text and metadata share a shard but get
    distinct slots. Some shards stay empty if there are too few documents. Output columns overwrite
    any with the same name.
    """
    if (target_bytes is None) == (n_shards is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either target_bytes or n_shards."
        )
    value_columns = [f"value{axis}" for axis in range(len(dimensions))]
    doc_points = _to_points(docs, dict(zip(value_columns, dimensions)))
    points, metrics = checkpoint_with_metrics(
        doc_points.drop("doc", "lot"),
        total=F.sum("size"),
        largest=F.max("size"),
        **{f"min_{name}": F.min(name) for name in value_columns},
        **{f"max_{name}": F.max(name) for name in value_columns},
    )
    total_bytes = metrics["total"] or 0
    n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))
    axes = [
        _scale_coordinate(c, metrics[f"min_{c}"] or 0, metrics[f"max_{c}"] or 0)
        for c in value_columns
    ]
    tree = _PartitionTree(axes, n_shards)
    tree.grow(
        points,
        slack=BALANCE_TOLERANCE * total_bytes / n_shards,
        largest=metrics["largest"],
    )

    counts = (
        tree.with_shard(points)
        .groupBy("shard", "slice")
        .agg(F.count("*").alias("n_docs"))
    )
    offsets = checkpoint(with_offsets(counts, "shard", ["slice"], "n_docs"))
    discard(points)
    sharded_docs = tree.with_shard(doc_points).join(offsets, ["shard", "slice"])
    slot = col("offset") + exclusive_prefix_sum(lit(1), ["shard", "slice"], "lot")
    return unpack_doc(sharded_docs, size=col("size"), shard=col("shard"), slot=slot)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, one file per shard, sorted by slot."""
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _to_points(docs: DataFrame, dimensions: dict[str, Column | str]) -> DataFrame:
    """Compute each document's size, tie-breakers and numeric value for every dimension."""

    def to_numeric(dimension: Column | str) -> Column:
        column = col(dimension) if isinstance(dimension, str) else dimension
        if isinstance(docs.select(column).schema[0].dataType, NumericType):
            return when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
        return when(column.isNotNull(), xxhash64(column).cast("double"))

    text_hash = shiftrightunsigned(xxhash64("text"), 64 - TEXT_BITS)
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - ID_BITS)
    return docs.select(
        pack_doc(),
        (length(utf8_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        (shiftleft(text_hash, ID_BITS) + id_hash).alias("tie"),
        xxhash64("text", "doc_id").alias("lot"),
        *(to_numeric(dimension).alias(name) for name, dimension in dimensions.items()),
    ).withColumn("slice", range_bucket(docs.sparkSession, "lot"))


def _scale_coordinate(column_name: str, low: float, high: float) -> Column:
    """Min-max scale a dimension to integers starting at 1, reserving 0 for missing values."""
    normalized = (col(column_name) / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
    return coalesce(floor(normalized * (2**COORDINATE_BITS - 2)) + 1, lit(0))


class _PartitionTree:
    """A k-d tree stored by level. Node ``n`` has children ``2n`` and ``2n + 1`` one level down."""

    def __init__(self, axes: list[Column], n_shards: int) -> None:
        self._axes = axes
        self._levels: list[list[Split]] = []
        self._n_leaves = [n_shards]

    def grow(self, points: DataFrame, slack: float, largest: int | None) -> None:
        """Split until each node is one shard. Odd shard counts divide the bytes proportionally."""
        root_stddevs = None
        while max(self._n_leaves) > 1:
            stddevs_by_node = self._spreads(points)
            root_stddevs = root_stddevs or stddevs_by_node.get(0)
            split_axes = [0] * len(self._n_leaves)
            for node, stddevs in stddevs_by_node.items():
                ratios = [
                    round(std / (root_std or 1), 6)
                    for std, root_std in zip(stddevs, root_stddevs)
                ]
                split_axes[node] = ratios.index(max(ratios))
            nodes = [node for node in stddevs_by_node if self._n_leaves[node] > 1]
            medians = self._medians(points, nodes, split_axes, slack, largest)
            self._levels.append(
                [Split(axis, medians.get(n, 0)) for n, axis in enumerate(split_axes)]
            )
            self._n_leaves = [
                count for n in self._n_leaves for count in (n // 2, n - n // 2)
            ]

    def with_shard(self, points: DataFrame) -> DataFrame:
        shard_ids = iter(range(sum(self._n_leaves)))
        shard_by_node = [next(shard_ids) if n else 0 for n in self._n_leaves]
        return self._with_node(points).withColumn(
            "shard", _lookup_by_node(shard_by_node).cast("int")
        )

    def _with_node(self, points: DataFrame) -> DataFrame:
        points = points.withColumns({"coordinates": array(*self._axes), "node": lit(0)})
        for splits in self._levels:
            axes, positions = zip(*splits)
            is_right_child = _position(axes) >= _lookup_by_node(positions)
            points = points.withColumn(
                "node", 2 * col("node") + is_right_child.cast("int")
            )
        return points

    def _spreads(self, points: DataFrame) -> dict[int, list[float]]:
        stddevs = [
            stddev_pop(col("coordinates")[axis]) for axis in range(len(self._axes))
        ]
        return dict(
            self._with_node(points).groupBy("node").agg(array(*stddevs)).collect()
        )

    def _medians(
        self,
        points: DataFrame,
        nodes: list[int],
        axes: list[int],
        slack: float,
        largest: int,
    ) -> dict[int, int]:
        """Narrow each node's range until its median bin is within tolerance or cannot be split."""
        node_points = self._with_node(points).select(
            "node", "size", _position(axes).alias("position")
        )
        ranges = dict.fromkeys(nodes, (0, LAST_POSITION))
        medians = {}
        while ranges:
            for node, low, high, size, median_offset in self._median_bins(
                node_points, ranges
            ):
                is_single_text = low >> ID_BITS == high >> ID_BITS
                if low == high or size <= slack or (is_single_text and size <= largest):
                    medians[node] = high + 1 if 2 * median_offset > size else low
                    del ranges[node]
                else:
                    ranges[node] = low, high
        return medians

    def _median_bins(
        self, node_points: DataFrame, ranges: dict[int, tuple[int, int]]
    ) -> list[tuple]:
        """Return each median bin's bounds and size, and the median's byte offset within it."""
        bounds = [ranges.get(node, (0, 0)) for node in range(len(self._n_leaves))]
        lows, highs = zip(*bounds)
        position = col("position")
        shift = _lookup_by_node([_bin_bits(*pair) for pair in bounds])
        bin_number = (
            when(position < _lookup_by_node(lows), -1)
            .when(position > _lookup_by_node(highs), LAST_POSITION + 1)
            .otherwise(call_function("shiftright", position, shift.cast("int")))
        )
        histograms = node_points.groupBy("node", bin_number.alias("bin")).agg(
            F.min(position).alias("low"),
            F.max(position).alias("high"),
            F.sum("size").alias("size"),
        )
        n_leaves = greatest(_lookup_by_node(self._n_leaves), lit(1))
        target_left_bytes = (
            F.sum("size").over(Window.partitionBy("node"))
            / n_leaves
            * floor(n_leaves / 2)
        )
        median_offset = target_left_bytes - exclusive_prefix_sum(
            "size", ["node"], "bin"
        )
        bins = histograms.select(
            "node", "low", "high", "size", median_offset.alias("missing")
        )
        median_bins = bins.filter("missing >= 0 AND missing < size").collect()
        return [row for row in median_bins if row.node in ranges]


def _bin_bits(low: int, high: int) -> int:
    """Return log2 of a range's bin width. Bins split by ID only if the range has a single text."""
    bits = max(0, (high - low).bit_length() - HISTOGRAM_BITS)
    return bits if low >> ID_BITS == high >> ID_BITS else max(bits, ID_BITS)


def _lookup_by_node(values: Sequence[int]) -> Column:
    return coalesce(get(array_literal(values, "array<long>"), "node"), lit(0))


def _position(axes: Sequence[int]) -> Column:
    coordinate = get("coordinates", _lookup_by_node(axes).cast("int"))
    return shiftleft(coordinate, TEXT_BITS + ID_BITS) + col("tie")
