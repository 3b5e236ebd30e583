"""Cache large training tables as blocks of binned features, and compute the histograms used to grow trees.

Features are grouped into bundles, and a row's bin indices within a bundle are encoded as one integer code. A block
holds a code column per bundle, plus a hash and a label per row: 20 bytes per trip. Sampling is based on the row
hashes, and labels are quantized and summed as integers, so results do not depend on partitioning. Tasks process
one block at a time and return only aggregates.

Rows are routed to leaves as in QuickScorer (Lucchese et al., 2015): each of a row's codes maps to a bitmap of
reachable leaves, and the intersection of those bitmaps contains exactly one leaf. The top levels of a tree have
so few splits that evaluating each one on all rows is faster still.

A fit runs thousands of short jobs in sequence, and building an RDD takes longer than aggregating a level. All
levels therefore reuse the same RDD, whose tasks read the partial tree from a Spark local property.

Re-caching all blocks takes longer than subtracting a tree's predictions from the labels that a level needs. The
latest trees therefore stay *pending*: each aggregation subtracts them on the fly until re-caching pays off.
"""

import gc
import math
import pickle
import zlib
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, posexplode

from tripclock.batches import as_matrix
from tripclock.functions.numeric import feature_array
from tripclock.models.trees import LEAF, Tree
from tripclock.models.workers import send_promptly
from tripclock.operators.running import with_running_totals
from tripclock.sources.folders import join_path, escape_glob, temporary_folder

# Probabilities that a row appears at least once, twice, etc. in a bootstrap sample of a large table.
BOOTSTRAP = tuple(
    1 - sum(1 / math.e / math.factorial(k) for k in range(min_count))
    for min_count in range(1, 13)
)

_BLOCK_ROWS = 50_000
_MIN_PARTITION_ROWS = 200_000
_MAX_PARTITION_ROWS = 4_000_000
_MAX_LINEAGE = 50
_FAN_IN = 16
_LARGE_ARRAY_BYTES = 30 * 2**20
_LEVEL_PROPERTY = "tripclock.level"

# Up to this size, leaf bitmaps are faster than traversing the tree for each row.
_SMALL_TREE_NODES = 1_500
# Up to this size, comparing whole columns is faster than the bitmaps.
_TINY_TREE_NODES = 31

# A histogram cell's sample count and quantized label sum are accumulated as one complex number. The real part holds
# the sum's high bits; the imaginary part holds its low bits, with the count above them. Both are exact up to this count.
_LOW_BITS = 9
_DRAWS_SHIFT = 31
_MAX_PAIRED_DRAWS = 2**22 - 1

# Re-caching costs about as much as evaluating this many pending nodes, plus a fixed overhead expressed in rows.
_CACHING_NODES = 128
_CACHING_ROWS = 400_000
_MAX_PENDING_NODES = 640

_BUNDLE_CODES = 4_096
# Aggregate by bundle code up to this many histogram cells per row in a task. Wider levels are aggregated by bin.
_MAX_CELLS_PER_ROW = 3

# Per bundle, a mapping of feature index to bin count. The first feature is the least significant digit of a code.
BundleLayout = list[dict[int, int]]
# Codes per bundle, row hashes and labels.
Block = tuple[list[np.ndarray], np.ndarray, np.ndarray]
# Histogram cell indices, with the row count and quantized label sum to add to each.
SparseHistogram = tuple[np.ndarray, np.ndarray, np.ndarray]
# A group of leaves and, per feature and bin, a bitmask of the ones reachable from that bin.
Bitmaps = tuple[np.ndarray, list[np.ndarray]]
# Traversal arrays (each node's split feature, last bin that goes left and children), followed by the tree depth.
LabelQuantization = tuple[np.ndarray, np.ndarray, np.ndarray, int]
# A tree encoded for tasks: bitmaps for a small tree, traversal arrays for a large one.
Tests = tuple[BundleLayout, list[Bitmaps] | None, LabelQuantization | None]
# Either a leaf's histogram slot, or a split: feature, last bin that goes left and both subtrees.
Branch = int | tuple[int, int, "Branch", "Branch"]
# An encoded tree and its node values.
ValuedTree = tuple[Tests, np.ndarray]


@dataclass(frozen=True)
class Bins:
    """Ascending bin thresholds for each feature, and the scale factor used to quantize labels."""

    features: tuple[str, ...]
    thresholds: tuple[np.ndarray, ...]
    label_steps: float

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], label: Column, max_bins: int
    ) -> "Bins":
        """Fit one bin per distinct value, or exact quantile bins if a feature has over ``max_bins`` values."""
        counts = train.select(
            posexplode(feature_array(features)).alias("feature", "x")
        ).groupBy("feature", "x")
        counts = counts.agg(F.count("*").alias("n"), lit(1).alias("kinds"))
        bin_index = expr(
            f"IF(kinds_total <= {max_bins}, kinds_through, (n_through - n) * {max_bins} DIV n_total)"
        )
        ranked_df = with_running_totals(counts, ["feature"], "x", ["n", "kinds"])
        bin_ranges = sorted(
            ranked_df.groupBy("feature", bin_index)
            .agg(F.min("x"), F.max("x"))
            .collect()
        )

        def compute_thresholds(feature: int) -> np.ndarray:
            low, high = np.array(
                [row[2:] for row in bin_ranges if row[0] == feature], dtype=float
            ).T
            midpoints = high[:-1] / 2 + low[1:] / 2
            return np.where(midpoints < low[1:], midpoints, high[:-1])

        # Use the largest scale at which four times the sum of all labels still fits in 62 bits.
        count, max_abs_label = train.select(F.count("*"), F.max(F.abs(label))).first()
        label_scale = 2.0 ** (60 - math.ceil(math.log2(count * max(max_abs_label, 1))))
        return cls(
            tuple(features),
            tuple(map(compute_thresholds, range(len(features)))),
            label_scale,
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each feature's bins in a histogram, followed by the total bin count."""
        return np.cumsum([0, *(len(thresholds) + 1 for thresholds in self.thresholds)])

    @cached_property
    def layout(self) -> BundleLayout:
        """The feature bundles, packed first-fit in decreasing order of bin count."""
        bundles = []
        for feature, size in sorted(
            enumerate(np.diff(self.starts).tolist()), key=lambda item: -item[1]
        ):
            candidates = [
                bundle
                for bundle in bundles
                if _code_count(bundle) * size <= _BUNDLE_CODES
            ]
            if candidates:
                candidates[0][feature] = size
            else:
                bundles.append({feature: size})
        return sorted(bundles, key=min)

    def tests_of(self, tree: Tree, leaves: np.ndarray | None = None) -> Tests:
        """Encode a tree grown on these bins. If ``leaves`` is given, the result may cover only those leaves."""
        split_bins = self._last_left(tree)
        if len(tree.feature) <= _SMALL_TREE_NODES:
            leaves = np.flatnonzero(tree.feature == LEAF) if leaves is None else leaves
            return self.layout, self._bitmaps(tree, split_bins, leaves), None
        children = np.where(
            tree.feature == LEAF, np.arange(len(tree.feature)), [tree.left, tree.right]
        )
        depth = sum(1 for _ in tree.inner_levels())
        return (
            self.layout,
            None,
            (tree.feature, split_bins, children.T.astype(np.int32), depth),
        )

    def branches_of(self, tree: Tree, slots: np.ndarray) -> Branch:
        """Encode a tiny tree as nested splits, collapsing subtrees whose leaves all share a slot."""
        split_bins = self._last_left(tree)

        def build_branch(node: int) -> Branch:
            if tree.feature[node] == LEAF:
                return int(slots[node])
            left = build_branch(tree.left[node])
            right = build_branch(tree.right[node])
            return (
                left
                if left == right
                else (int(tree.feature[node]), int(split_bins[node]), left, right)
            )

        return build_branch(0)

    def _last_left(self, tree: Tree) -> np.ndarray:
        split_bins = np.zeros(len(tree.feature), np.uint16)
        for feature, thresholds in enumerate(self.thresholds):
            uses_feature = tree.feature == feature
            split_bins[uses_feature] = thresholds.searchsorted(
                tree.threshold[uses_feature]
            )
        return split_bins

    def _bitmaps(
        self, tree: Tree, split_bins: np.ndarray, leaves: np.ndarray
    ) -> list[Bitmaps]:
        starts = self.starts
        cells = np.arange(starts[-1])
        reachable = np.ones((len(tree.feature), starts[-1]), np.bool_)
        for level in tree.inner_levels():
            start = starts[tree.feature[level], None]
            end = starts[tree.feature[level] + 1, None]
            split_cell = start + split_bins[level, None]
            reachable[tree.left[level]] = reachable[level] & (
                (cells <= split_cell) | (cells >= end)
            )
            reachable[tree.right[level]] = reachable[level] & (
                (cells > split_cell) | (cells < start)
            )
        bitmaps = []
        for chunk in np.split(leaves, range(64, len(leaves), 64)):
            bits = (1 << np.arange(len(chunk), dtype=np.uint64)).astype(
                np.min_scalar_type(2 ** len(chunk) - 1)
            )
            bitmaps.append((chunk, np.split(bits @ reachable[chunk], starts[1:-1])))
        return bitmaps


class BinnedRows:
    """Context manager that caches a table as binned blocks. Lost blocks are recovered from a checkpoint."""

    def __init__(self, rows: DataFrame, bins: Bins, label: Column) -> None:
        self.bins, self._spark = bins, rows.sparkSession
        self._rows = rows.select(
            *bins.features, F.hash("trip_id").alias("ticket"), label.alias("label")
        )
        self._files = ExitStack()
        self._cached = []
        self._lineage = 0
        self._level_totals: RDD | None = None
        self._count, self._tasks, self._pending = 0, 0, []

    def __enter__(self) -> "BinnedRows":
        self._count, cores = (
            self._rows.count(),
            self._spark.sparkContext.defaultParallelism,
        )
        min_partitions = min(math.ceil(self._count / _MIN_PARTITION_ROWS), cores)
        packed = self._rows.mapInArrow(
            partial(_pack_batches, self.bins.thresholds, self.bins.layout),
            "arrays array<binary>",
        )
        self._tasks = max(
            math.ceil(self._count / _MAX_PARTITION_ROWS), min_partitions, 2
        )
        self._store(
            packed.repartition(self._tasks).rdd.mapPartitions(
                partial(_unpack_blocks, self.bins.layout)
            )
        )
        return self

    def __exit__(self, *_: object) -> None:
        with self._files:
            self._release(keep=0)

    def histograms(
        self, tree: Tree, nodes: np.ndarray, sample_probs: Sequence[float], seed: int
    ) -> np.ndarray:
        """Return sample counts and quantized label sums for the given leaves, with shape (2, nodes, bins).

        ``sample_probs`` holds the probabilities that a row is sampled at least once, twice, etc.
        """
        slots = np.zeros(len(tree.feature), np.min_scalar_type(len(nodes)))
        slots[nodes] = np.arange(len(nodes)) + 1
        rows_per_task = (
            tree.cover[nodes].sum() if len(slots) > 1 else self._count
        ) / self._tasks
        by_code = (
            len(nodes) * sum(map(_code_count, self.bins.layout))
            <= _MAX_CELLS_PER_ROW * rows_per_task
        )
        hash_limits = [round(prob * 2**32) for prob in sample_probs]
        is_tiny = len(slots) <= _TINY_TREE_NODES
        routing = (
            self.bins.branches_of(tree, slots)
            if is_tiny
            else (self.bins.tests_of(tree, nodes), slots)
        )
        level = (
            self.bins.layout,
            len(nodes),
            bool(by_code),
            self.bins.label_steps,
            (is_tiny, routing, hash_limits, seed),
        )
        with _level_context(self._spark.sparkContext, level):
            return self._add_up(
                self._level_totals, len(nodes) * self.bins.starts[-1]
            ).reshape(2, len(nodes), -1)

    def leaf_totals(self, trees: Sequence[Tree]) -> list[np.ndarray]:
        """Return each tree's leaf row counts and label sums, without sampling, as a (2, nodes) array."""
        starts = np.cumsum([0, *(len(tree.feature) for tree in trees)])
        label_scale = self.bins.label_steps
        aggregate = partial(
            _get_pickled_function(_aggregate_leaves),
            list(map(self.bins.tests_of, trees)),
            starts,
            label_scale,
        )
        totals = self._add_up(self._blocks().mapPartitions(aggregate), starts[-1])
        return np.split(totals / [[1], [label_scale]], starts[1:-1], axis=1)

    def loss_curve(
        self, trees: Sequence[Tree], measure: Callable[[np.ndarray], np.ndarray]
    ) -> list[float]:
        """Return the mean loss on the residuals after each tree, or an empty list if there are no rows."""
        losses = self._blocks().map(
            partial(_sum_losses, self._with_values(trees), measure)
        )
        count, *sums = losses.fold(np.zeros(len(trees) + 1), np.add)
        self._release(keep=1)
        return [float(total / count) for total in sums] if count else []

    def subtract(self, trees: Sequence[Tree]) -> None:
        """Subtract each tree's predictions from the labels in order. Evaluated lazily by the next aggregation."""
        self._pending, self._lineage = (
            self._pending + self._with_values(trees),
            self._lineage + 1,
        )
        pending_nodes = sum(
            max(len(values), _CACHING_NODES) for _, values in self._pending
        )
        rows_per_task = max(self._count / self._tasks, 1)
        if self._lineage >= _MAX_LINEAGE:
            self._store(self._blocks())
        elif pending_nodes > min(
            _CACHING_NODES * (1 + _CACHING_ROWS / rows_per_task), _MAX_PENDING_NODES
        ):
            self._cache(self._blocks())
        else:
            self._plan_levels()

    def _blocks(self) -> RDD:
        """Return the blocks with the pending trees' predictions subtracted from their labels."""
        cached = self._cached[-1]
        return (
            cached.map(
                partial(
                    _get_pickled_function(_subtract_tree_predictions), self._pending
                )
            )
            if self._pending
            else cached
        )

    def _with_values(self, trees: Sequence[Tree]) -> list[ValuedTree]:
        return [(self.bins.tests_of(tree), tree.value) for tree in trees]

    def _cache(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._pending = []
        self._plan_levels()

    def _plan_levels(self) -> None:
        self._level_totals = self._cached[-1].mapPartitions(
            partial(_get_pickled_function(_aggregate_level), self._pending)
        )

    def _add_up(self, partials: RDD, size: int) -> np.ndarray:
        """Sum the partial histograms, using a tree reduction to limit how many are collected to the driver."""
        while (num_groups := math.ceil(partials.getNumPartitions() / _FAN_IN)) > 1:
            keyed = partials.mapPartitionsWithIndex(
                lambda index, partition: (
                    (index // _FAN_IN, hist) for hist in partition
                )
            )
            partials = (
                keyed.partitionBy(num_groups, int)
                .values()
                .mapPartitions(partial(_merge_histograms, size))
            )
        totals = _totals(size, partials.collect())
        self._release(keep=1)
        return totals

    def _store(self, blocks: RDD) -> None:
        """Truncate the lineage by checkpointing to a new temporary folder, and delete the previous checkpoint."""
        with ExitStack() as stack:
            path = join_path(
                stack.enter_context(temporary_folder(self._spark)), "blocks"
            )
            blocks.saveAsPickleFile(path, batchSize=1)
            checkpointed = self._spark.sparkContext.pickleFile(
                escape_glob(path), 1
            ).coalesce(blocks.getNumPartitions())
            self.__exit__()
            self._cache(checkpointed)
            self._files, self._lineage = stack.pop_all(), 0

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


class _PickledFunction:
    """A task function that caches its pickled form, since functions are serialized by value, which is slow."""

    def __init__(self, function: Callable) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


_get_pickled_function = cache(_PickledFunction)


@contextmanager
def _level_context(context: SparkContext, level: tuple) -> Iterator[None]:
    """Pass ``level`` to :func:`_aggregate_level` in this thread's jobs. Retried tasks see the same value."""
    context.setLocalProperty(
        _LEVEL_PROPERTY, b64encode(zlib.compress(pickle.dumps(level), 1)).decode()
    )
    try:
        yield
    finally:
        context.setLocalProperty(_LEVEL_PROPERTY, None)


def _aggregate_level(
    pending: Sequence[ValuedTree], blocks: Iterable[Block]
) -> Iterator[SparseHistogram]:
    send_promptly()
    _retain_freed_memory()
    level = pickle.loads(
        zlib.decompress(b64decode(TaskContext.get().getLocalProperty(_LEVEL_PROPERTY)))
    )
    layout, num_nodes, by_code, label_scale, sampling_args = level
    widths = _get_histogram_widths(layout, by_code)
    pairs = np.zeros(num_nodes * sum(widths), np.complex128)
    num_samples = 0

    def build_histogram() -> SparseHistogram:
        return _unpack_counts_and_labels(
            _unbundle_histograms(layout, pairs.reshape(1, num_nodes, -1)).ravel()
            if by_code
            else pairs
        )

    for block in blocks:
        (codes, _, labels), slots, sample_counts = _sample_level_rows(
            layout, *sampling_args, block
        )
        if (
            num_samples + (block_samples := int(sample_counts.sum()))
            > _MAX_PAIRED_DRAWS
        ):
            yield build_histogram()
            pairs[:], num_samples = 0, 0
        num_samples += block_samples
        columns = (
            [code.astype(np.intp) for code in codes] if by_code or pending else codes
        )
        row_stats = _pack_counts_and_labels(
            sample_counts,
            _subtract_tree_predictions(pending, (columns, None, labels))[-1],
            label_scale,
        )
        node_offsets = (
            (slots - 1).astype(np.intp) * sum(widths) if num_nodes > 1 else None
        )
        start = 0
        for width, column in zip(
            widths, columns if by_code else _decode_bundles(layout, codes)
        ):
            np.add.at(
                pairs[start:],
                column if node_offsets is None else node_offsets + column,
                row_stats,
            )
            start += width
    yield build_histogram()


def _aggregate_leaves(
    trees: Sequence[Tests], starts: np.ndarray, steps: float, blocks: Iterable[Block]
) -> Iterator[SparseHistogram]:
    send_promptly()
    return _merge_histograms(
        starts[-1],
        (
            hist
            for block in blocks
            for hist in _aggregate_block_by_leaf(trees, starts, steps, block)
        ),
    )


def _code_count(bundle: dict[int, int]) -> int:
    return math.prod(bundle.values())


def _get_histogram_widths(layout: BundleLayout, by_code: bool) -> list[int]:
    """Return the code count of each bundle if ``by_code`` is set, otherwise the bin count of each feature."""
    if by_code:
        return list(map(_code_count, layout))
    return [
        size for _, size in sorted(item for bundle in layout for item in bundle.items())
    ]


def _get_column_dtypes(layout: BundleLayout) -> list:
    return [
        *(np.min_scalar_type(_code_count(bundle)) for bundle in layout),
        np.int32,
        np.float64,
    ]


def _pack_batches(
    thresholds: Sequence[np.ndarray],
    layout: BundleLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(offset, _BLOCK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BLOCK_ROWS)
    ):
        matrix = as_matrix(chunk.columns)
        if np.isnan(matrix).any():
            raise ValueError(
                "trees cannot be fitted on a feature or label that is null or NaN"
            )
        columns = [
            *_encode_bundles(layout, list(map(np.searchsorted, thresholds, matrix))),
            *matrix[-2:],
        ]
        packed = [
            column.astype(dtype).tobytes()
            for column, dtype in zip(columns, _get_column_dtypes(layout))
        ]
        yield pa.record_batch({"arrays": [packed]})


def _unpack_blocks(layout: BundleLayout, packed: Iterator[tuple]) -> Iterator[Block]:
    def build_block(chunks: list) -> Block:
        *codes, row_hashes, labels = map(np.concatenate, zip(*chunks))
        return codes, row_hashes.view(np.uint32), labels

    chunks, num_rows = [], 0
    for (arrays,) in packed:
        chunks.append(list(map(np.frombuffer, arrays, _get_column_dtypes(layout))))
        if (num_rows := num_rows + len(chunks[-1][0])) >= _BLOCK_ROWS:
            yield build_block(chunks)
            chunks, num_rows = [], 0
    if chunks:
        yield build_block(chunks)


def _encode_bundles(
    layout: BundleLayout, bins: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Encode per-feature bin indices as per-bundle codes."""
    return [
        np.ravel_multi_index(
            [bins[f] for f in bundle], list(bundle.values()), order="F"
        )
        for bundle in layout
    ]


def _decode_bundles(
    layout: BundleLayout, codes: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Decode per-bundle codes into per-feature bin indices."""
    bins = {}
    for bundle, code in zip(layout, codes):
        for feature, size in bundle.items():
            quotient = code // size
            bins[feature], code = code - quotient * size, quotient
    return [bins[feature] for feature in range(len(bins))]


def _unbundle_histograms(layout: BundleLayout, by_code: np.ndarray) -> np.ndarray:
    """Convert per-code histograms to per-bin histograms. Both have shape (statistics, nodes, cells)."""
    by_bin = {}
    for bundle, cells in zip(
        layout,
        np.split(by_code, np.cumsum(_get_histogram_widths(layout, True)), axis=2),
    ):
        for feature, size in bundle.items():
            cells = cells.reshape(*by_code.shape[:2], -1, size)
            by_bin[feature], cells = cells.sum(axis=2), cells.sum(axis=3)
    return np.concatenate([by_bin[feature] for feature in range(len(by_bin))], axis=2)


def _compute_sample_counts(
    hash_limits: Sequence[int], seed: int, row_hashes: np.ndarray
) -> np.ndarray:
    """Return how many times each row is sampled. Row hash and seed are mixed with MurmurHash3 finalizer steps."""
    mixed = row_hashes ^ np.uint32(seed)
    sample_counts = np.zeros(len(row_hashes), np.uint8)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        mixed ^= mixed >> shift
        mixed *= np.uint32(factor)
    for limit in hash_limits:
        sample_counts += (mixed < limit).view(np.uint8)
    return sample_counts


def _route_to_leaves(
    encoded_tree: Tests, marks: np.ndarray, codes: list[np.ndarray]
) -> np.ndarray:
    """Return the ``marks`` entry for each row's leaf. Entries for leaves omitted from the encoding must be 0."""
    layout, bitmaps, traversal = encoded_tree
    if bitmaps:
        return _select(layout, bitmaps, marks, codes)
    (feature, split_bins, children, depth), num_rows = traversal, len(codes[0])
    flat_bins = np.concatenate(_decode_bundles(layout, codes))
    rows = np.arange(num_rows)
    node = np.zeros(num_rows, np.intp)
    column_offsets = np.maximum(feature, 0).astype(np.intp) * num_rows
    children = children.astype(np.intp).ravel()
    for _ in range(depth):
        goes_right = flat_bins.take(column_offsets.take(node) + rows) > split_bins.take(
            node
        )
        node = children.take(node + node + goes_right)
    return marks.take(node)


def _select(
    layout: BundleLayout,
    bitmaps: list[Bitmaps],
    marks: np.ndarray,
    codes: list[np.ndarray],
) -> np.ndarray:
    """Look up ``marks`` by bitmap intersection. At most one bit per word stays set; trailing zeros give its leaf."""
    codes, matches = [code.astype(np.intp, copy=False) for code in codes], []
    for leaves, by_bin in bitmaps:
        by_code = (
            reduce(np.bitwise_and.outer, [by_bin[f] for f in reversed(bundle)])
            for bundle in layout
        )
        leaf_mask = reduce(np.bitwise_and, map(np.take, by_code, codes))
        by_bit = np.zeros(65, marks.dtype)
        by_bit[: len(leaves)] = marks[leaves]
        matches.append(by_bit.take(np.bitwise_count(leaf_mask - 1)))
    return reduce(np.add, matches)


def _evaluate_branch(
    layout: BundleLayout,
    branch: Branch,
    codes: list[np.ndarray],
    bins: dict[int, np.ndarray],
) -> np.ndarray:
    """Evaluate every split on all rows and select each row's slot bytewise. ``bins`` caches decoded columns."""
    if isinstance(branch, int):
        return np.uint8(branch)
    feature, split_bin, *children = branch
    if feature not in bins:
        ((bundle, code),) = [
            (bundle, code) for bundle, code in zip(layout, codes) if feature in bundle
        ]
        digits = code // math.prod(list(bundle.values())[: list(bundle).index(feature)])
        bins[feature] = digits - digits // bundle[feature] * bundle[feature]
    left, right = (_evaluate_branch(layout, child, codes, bins) for child in children)
    return left ^ ((bins[feature] > split_bin).view(np.uint8) * (left ^ right))


def _sample_level_rows(
    layout: BundleLayout,
    is_tiny: bool,
    routing: Branch | tuple[Tests, np.ndarray],
    hash_limits: list[int],
    seed: int,
    block: Block,
) -> tuple[Block, np.ndarray | None, np.ndarray]:
    """Return the sampled rows in a level's leaves, their slots (``None`` at the root) and their sample counts."""
    codes, row_hashes, labels = block
    rows = slots = sample_counts = None

    def take_rows(
        column: np.ndarray | None, indices: np.ndarray | None
    ) -> np.ndarray | None:
        return column if column is None or indices is None else column.take(indices)

    def filter_rows(mask: np.ndarray) -> tuple:
        indices = np.flatnonzero(mask)
        return (
            indices if rows is None else rows.take(indices),
            take_rows(slots, indices),
            take_rows(sample_counts, indices),
        )

    # Apply the cheaper filter first: sampling costs less than traversing a large tree, but more than other routing.
    needs_traversal = not is_tiny and not routing[0][1]
    needs_sampling = hash_limits != [2**32]
    if needs_traversal and needs_sampling:
        sample_counts = _compute_sample_counts(hash_limits, seed, row_hashes)
        rows, slots, sample_counts = filter_rows(sample_counts > 0)
    if not isinstance(routing, int):
        slots = (
            _evaluate_branch(layout, routing, codes, {})
            if is_tiny
            else _route_to_leaves(*routing, [take_rows(code, rows) for code in codes])
        )
        rows, slots, sample_counts = filter_rows(slots > 0)
    if needs_sampling and not needs_traversal:
        sample_counts = _compute_sample_counts(
            hash_limits, seed, take_rows(row_hashes, rows)
        )
        rows, slots, sample_counts = filter_rows(sample_counts > 0)
    labels = take_rows(labels, rows)
    sample_counts = (
        np.ones(len(labels), np.uint8) if sample_counts is None else sample_counts
    )
    return (
        ([take_rows(code, rows) for code in codes], None, labels),
        slots,
        sample_counts,
    )


def _pack_counts_and_labels(
    sample_counts: np.ndarray, labels: np.ndarray, steps: float
) -> np.ndarray:
    """Pack each row's sample count and weighted, quantized label into one complex number."""
    pairs = np.empty(len(labels), np.complex128)
    sums = np.rint(labels * steps).astype(np.int64)
    weights = np.int64(1)
    if sample_counts.max(initial=1) > 1:
        weights = sample_counts.astype(np.int64)
        sums *= weights
    low_bits = sums & (2**_LOW_BITS - 1)
    pairs.real, pairs.imag = sums - low_bits, low_bits + (weights << _DRAWS_SHIFT)
    return pairs


def _unpack_counts_and_labels(pairs: np.ndarray) -> SparseHistogram:
    """Unpack the sample counts and quantized label sums of the non-empty cells."""
    cells = np.flatnonzero(pairs.imag > 0)
    nonempty = pairs.take(cells)
    real = nonempty.real.astype(np.int64)
    imag = nonempty.imag.astype(np.int64)
    return _narrowed(
        len(pairs), cells, imag >> _DRAWS_SHIFT, real + (imag & (2**_DRAWS_SHIFT - 1))
    )


def _aggregate_block_by_leaf(
    trees: Sequence[Tests], starts: np.ndarray, steps: float, block: Block
) -> Iterator[SparseHistogram]:
    codes, _, labels = block
    indices = [code.astype(np.intp) for code in codes]
    counts = np.ones(len(labels), np.int64)
    sums = np.rint(labels * steps).astype(np.int64)
    for start, end, encoded_tree in zip(starts, starts[1:], trees):
        yield _route_to_leaves(
            encoded_tree, np.arange(start, end), indices if encoded_tree[1] else codes
        ), counts, sums


def _subtract_tree_predictions(trees: Sequence[ValuedTree], block: Block) -> Block:
    _retain_freed_memory()
    codes, row_hashes, labels = block
    indices = (
        [code.astype(np.intp, copy=False) for code in codes]
        if len(trees) > 1
        else codes
    )
    for encoded_tree, values in trees:
        labels = labels - _route_to_leaves(
            encoded_tree, values, indices if encoded_tree[1] else codes
        )
    return codes, row_hashes, labels


def _sum_losses(
    trees: Sequence[ValuedTree], measure: Callable, block: Block
) -> np.ndarray:
    block, sums = ([code.astype(np.intp) for code in block[0]], *block[1:]), [
        len(block[-1])
    ]
    for tree in trees:
        block = _subtract_tree_predictions([tree], block)
        sums.append(measure(block[-1]).sum())
    return np.array(sums)


def _retain_freed_memory() -> None:
    """Make the allocator retain freed memory, avoiding page faults when each block's arrays are allocated.

    The faults cost more than the arithmetic. Once glibc has freed one large array, it keeps twice that much for reuse.
    """
    np.empty(_LARGE_ARRAY_BYTES, np.uint8)


def _totals(size: int, tallies: Iterable[SparseHistogram]) -> np.ndarray:
    _retain_freed_memory()
    totals = np.zeros((2, size), np.int64)
    for cells, *stats in tallies:
        for total, stat in zip(totals, stats):
            # An unpickled array has its own dtype instance, which would trigger NumPy's slow path.
            np.add.at(total, cells, stat.astype(np.int64, copy=False).view(np.int64))
    return totals


def _merge_histograms(
    size: int, tallies: Iterable[SparseHistogram]
) -> Iterator[SparseHistogram]:
    totals = _totals(size, tallies)
    cells = np.flatnonzero(totals[0] > 0)
    yield _narrowed(size, cells, *totals.take(cells, axis=1))


def _narrowed(
    size: int, cells: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> SparseHistogram:
    """Downcast the cell indices and counts of a task's result to the smallest dtypes that fit."""
    # Workers run garbage collection after every task, and scanning all loaded modules costs more than a level does.
    if len(gc.get_objects()) > 20_000:
        gc.freeze()
    return (
        cells.astype(np.min_scalar_type(size)),
        counts.astype(np.min_scalar_type(counts.max(initial=0))),
        sums,
    )
