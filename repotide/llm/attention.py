"""A small causal self-attention model over token ids: one layer, one head, hierarchical softmax.

With a single head, the key projection merges into the query projection and the value projection
into the feed-forward layer, so keys and values are the embeddings themselves. Position is encoded
as a learnt relative position bias. A full softmax would cost a hundred times as much as the rest
of the model, so a token's probability is the product of a few small softmaxes along its path in a
Huffman tree.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from repotide.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_TOKENS_PER_STEP = 8_192
# Scoring does not update weights, so it uses larger batches and visits each tree node less often.
_TOKENS_PER_SCORING = 32_768
# Attention runs on blocks small enough for its arrays to stay in the CPU cache.
_TOKENS_PER_ATTENTION = 2_048
_LEARNING_RATE = 0.15
# BLAS multiplies narrow matrices several times faster in blocks that need no repacking.
_ROWS_PER_PRODUCT = 512
# Node softmaxes are computed in chunks of about this size, while their logits are still in cache.
_CHOICES_PER_STRETCH = 2_560
# BLAS sums rows in groups of at most this size, and rounds the remaining rows differently.
_ROWS_PER_SUM = 16
_LONGEST_STRETCH = _CHOICES_PER_STRETCH + _ROWS_PER_PRODUCT + _ROWS_PER_SUM
_CACHE_LINE = 64

# Maps each parameter name to the row indices to update and the gradient for those rows.
Gradients = dict[str, tuple[np.ndarray, np.ndarray]]
# Returns an array for a name and shape. Arrays with the same name and block share a buffer.
Workspace = Callable[..., np.ndarray]

_least = partial(np.minimum.reduce, axis=None)
_greatest = partial(np.maximum.reduce, axis=None)


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Scoring windows hold ``context`` tokens and overlap by ``overlap``."""

    context: int = 32
    overlap: int = 8
    width: int = 16
    hidden: int = 32
    branches: int = 32


class HuffmanTree:
    """A Huffman tree with leaves numbered left to right, so each node covers a contiguous range."""

    def __init__(self, counts: np.ndarray, branches: int):
        weights = (
            np.pad(counts, (0, -(len(counts) - 1) % (branches - 1))) + 0.01
        ).tolist()
        num_leaves, heap, children = (
            len(weights),
            sorted(zip(weights, range(len(weights)))),
            [],
        )
        sizes = [1] * num_leaves
        while len(heap) > 1:
            children.append([heapq.heappop(heap)[1] for _ in range(branches)])
            weights.append(sum(weights[child] for child in children[-1]))
            sizes.append(sum(sizes[child] for child in children[-1]))
            heapq.heappush(heap, (weights[-1], len(weights) - 1))

        sizes, children = np.array(sizes), np.array(children)
        starts = np.zeros(len(sizes), np.int64)
        depths = np.zeros(len(sizes), np.int64)
        for node, child_ids in reversed(list(enumerate(children, num_leaves))):
            starts[child_ids] = starts[node] + lengths_to_offsets(sizes[child_ids])[:-1]
            depths[child_ids] = depths[node] + 1
        self.leaf_of_id = starts[:num_leaves].astype(np.min_scalar_type(num_leaves))
        self.firsts = starts[num_leaves:]
        self.ends = (starts + sizes)[num_leaves:]
        self.depths = depths[num_leaves:]
        self.is_lowest = sizes[num_leaves:] == branches
        self.edges, self.edges_of_node = np.unique(
            [self.firsts, self.ends], return_inverse=True
        )
        self.branch = np.zeros((depths.max(), num_leaves), np.uint8)
        for start, end, depth, child_ids in zip(
            self.firsts, self.ends, self.depths, children
        ):
            self.branch[depth, start:end] = offsets_to_segment_ids(
                lengths_to_offsets(sizes[child_ids])
            )
        child_weights = np.array(weights)[children]
        self.log_shares = np.log2(
            child_weights / child_weights.sum(axis=1, keepdims=True)
        )


class AttentionModel:
    """The language model. ``state`` is a flat vector of all parameters and Adagrad accumulators.

    Before training it predicts the unigram distribution given by ``counts``. The last id is the
    end-of-document token.
    """

    def __init__(self, counts: np.ndarray, architecture: Architecture = Architecture()):
        self.architecture = architecture
        self.end_id = len(counts) - 1
        self.tree = HuffmanTree(counts, architecture.branches)
        width = architecture.width
        hidden = architecture.hidden
        self._shapes = {
            "embedding": (len(self.tree.leaf_of_id), width),
            "distance": (architecture.context,),
            "query": (width, width),
            "feed_forward": (2 * width, hidden),
            "output": (len(self.tree.firsts), hidden, architecture.branches),
        }
        self._bounds = lengths_to_offsets(
            [np.prod(shape) for shape in self._shapes.values()]
        )
        self.state = np.repeat(np.float32([0, 1]), self._bounds[-1])
        rng = np.random.default_rng(0)
        weights = self.weights
        for name in ("embedding", "query", "feed_forward"):
            weights[name][:] = rng.normal(0, width**-0.5, self._shapes[name])
        weights["distance"][:] = -np.log2(1 + np.arange(architecture.context))
        # The first hidden unit is always 1, so its weights are the biases.
        weights["output"][:, 0] = self.tree.log_shares

    @property
    def weights(self) -> dict[str, np.ndarray]:
        """The parameters, as views of ``state``."""
        return self._views(self.state[: self._bounds[-1]])

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's log10 probability. Windows overlap, but each token counts once."""
        windows, target_mask, doc_ids = self.windows(
            ids, offsets, self.architecture.overlap
        )
        log_probs = np.zeros(len(windows))
        batch_size = _TOKENS_PER_SCORING // self.architecture.context
        workspace = _create_workspace(self.state.dtype)
        for start in range(0, len(windows), batch_size):
            batch = slice(start, start + batch_size)
            log_probs[batch] = self.forward(
                windows[batch], target_mask[batch], room=workspace
            )[0]().sum(axis=1)
        return np.bincount(doc_ids, log_probs) * math.log10(2)

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch with Adagrad, using each token once, in shuffled windows.

        Every step trains all layers.
        """
        windows, target_mask, _ = self.windows(ids, offsets, overlap=0)
        weights = self.weights
        accumulators = self._views(self.state[self._bounds[-1] :])
        order = np.random.default_rng(len(ids)).permutation(len(windows))
        batch_size = _TOKENS_PER_STEP // self.architecture.context
        workspace = _create_workspace(self.state.dtype)
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            _, backward = self.forward(
                windows[batch], target_mask[batch], deep=True, room=workspace
            )
            for name, (rows, gradient) in backward().items():
                sum_squares = np.square(gradient)
                sum_squares += accumulators[name].take(rows, axis=0)
                _put_rows(accumulators[name], rows, sum_squares)
                gradient /= np.sqrt(sum_squares, out=sum_squares)
                gradient *= _LEARNING_RATE
                updated = np.subtract(
                    weights[name].take(rows, axis=0), gradient, out=gradient
                )
                _put_rows(weights[name], rows, updated)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, overlap: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return windows of ``context + 1`` leaf ids, their target mask and their document ids.

        The mask marks which trailing positions are scored. Documents are left-padded with
        end-of-document tokens, so no prediction uses context from another document.
        """
        context = self.architecture.context
        lengths = np.diff(offsets)
        stride = context - overlap
        pad_positions = np.append(
            np.repeat(offsets[:-1], overlap + 1), np.full(stride, len(ids))
        )
        leaf_ids = self.tree.leaf_of_id.take(np.insert(ids, pad_positions, self.end_id))
        window_counts = -(-lengths // stride)
        doc_ids = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        starts_in_doc = concat_ranges(0, window_counts) * stride
        starts = offsets[doc_ids] + doc_ids * (overlap + 1) + starts_in_doc
        target_mask = np.arange(stride) < (lengths[doc_ids] - starts_in_doc)[:, None]
        return sliding_window_view(leaf_ids, context + 1)[starts], target_mask, doc_ids

    def forward(
        self,
        windows: np.ndarray,
        target_mask: np.ndarray,
        deep: bool = False,
        room: Workspace | None = None,
    ) -> tuple[Callable[[], np.ndarray], Callable[[], Gradients]]:
        """Run a forward pass and return callables for target log2 probabilities and gradients.

        Gradients cover the output layer, and with ``deep`` all other layers too. The backward
        callable may be called only once. Passes may share the ``room`` workspace if each finishes
        before the next starts.
        """
        room = room or _create_workspace(self.state.dtype)
        weights = self.weights
        num_targets = target_mask.shape[1]
        context = self.architecture.context
        inputs = windows[:, :-1]
        targets = windows[:, -num_targets:]
        distance = np.arange(context - num_targets, context)[:, None] - np.arange(
            context
        )
        mask = np.exp2(weights["distance"])[distance] * (distance >= 0)

        traversal = _TreeTraversal(
            self.tree, weights["output"], targets.ravel(), target_mask.ravel(), room
        )
        # Without backpropagation through attention, half as many arrays need to fit in cache.
        block_size, blocks = (
            max(_TOKENS_PER_ATTENTION * (1 if deep else 2) // context, 1),
            [],
        )
        for start in range(0, len(inputs), block_size):
            block, rows = slice(start, start + block_size), slice(
                start * num_targets, (start + block_size) * num_targets
            )
            saved = partial(room, block=start) if deep else None
            hidden, attention_backward = _attention_forward(
                weights, inputs[block], mask, room, saved
            )
            traversal.start_from(rows, hidden)
            blocks += [(block, rows, attention_backward)] if deep else []

        def backward() -> Gradients:
            d_output = traversal.descend(deep)
            if not deep:
                return {"output": d_output}
            d_embedding = _KeyedRowAccumulator(inputs, *weights["embedding"].shape)
            block_grads = []
            for block, rows, attention_backward in blocks:
                d_keys, *other_grads = attention_backward(traversal.d_hidden(rows))
                d_embedding.add(block, d_keys)
                block_grads.append(other_grads)
            d_logits, d_query, d_feed_forward = map(sum, zip(*block_grads))
            d_distance = np.bincount(distance.clip(0).ravel(), d_logits.ravel())
            return {
                "embedding": (
                    d_embedding.keys,
                    d_embedding.sums.astype(self.state.dtype),
                ),
                "distance": (np.arange(len(d_distance)), d_distance),
                "query": (np.arange(len(d_query)), d_query),
                "feed_forward": (np.arange(len(d_feed_forward)), d_feed_forward),
                "output": d_output,
            }

        return (
            lambda: traversal.log_probabilities().reshape(target_mask.shape),
            backward,
        )

    def _views(self, values: np.ndarray) -> dict[str, np.ndarray]:
        layout = zip(self._shapes.items(), self._bounds, self._bounds[1:])
        return {
            name: values[start:end].reshape(shape)
            for (name, shape), start, end in layout
        }


def _create_workspace(dtype: np.dtype) -> Workspace:
    """Create a pool of reusable arrays, aligned to cache lines to avoid split vector loads."""

    buffers = {}

    @cache
    def get_array(name: str, *shape: int, block: int | None = None) -> np.ndarray:
        size = math.prod(shape)
        if len(buffers.get((name, block), ())) < size + _CACHE_LINE:
            buffers[name, block] = np.empty(size + _CACHE_LINE, dtype)
            get_array.cache_clear()
        buffer = buffers[name, block]
        start = -buffer.ctypes.data % _CACHE_LINE // buffer.itemsize
        return buffer[start : start + size].reshape(shape)

    return get_array


class _TreeTraversal:
    """Hierarchical softmax over a batch. Sorting by leaf makes each node's targets contiguous.

    A choice is a (target, node) pair. Choices are indexed in node order.
    """

    def __init__(
        self,
        tree: HuffmanTree,
        output: np.ndarray,
        targets: np.ndarray,
        target_mask: np.ndarray,
        room: Workspace,
    ):
        order = np.flatnonzero(target_mask)
        order = order.take(targets.take(order).argsort(kind="stable"))
        leaves = targets.take(order).astype(np.intp)
        starts, ends = leaves.searchsorted(tree.edges).take(tree.edges_of_node)
        self._nodes = nodes = np.flatnonzero(ends > starts)
        starts = starts.take(nodes)
        ends = ends.take(nodes)
        self._below = list(map(slice, starts.tolist(), ends.tolist()))
        branch_indices = np.concatenate([leaves[rows] for rows in self._below])
        branch_indices += (tree.depths.take(nodes) * tree.branch.shape[1]).repeat(
            ends - starts
        )
        self._branch = tree.branch.take(branch_indices)
        self._is_lowest = tree.is_lowest.take(nodes).tolist()
        self._weights = output.take(
            nodes, 0, room("output", *output.shape)[: len(nodes)], "clip"
        )
        # Unscored positions all map to one padding row at the end.
        self._row_of_place = np.full(len(targets), len(order))
        self._row_of_place[order] = np.arange(len(order))
        states = room("states", 2, len(targets) + 1, output.shape[1])
        self._states, self._d_states = states[:, : len(order) + 1]
        self._room = room

    def start_from(self, positions: slice, hidden: np.ndarray) -> None:
        """Store the hidden states for the given positions."""
        _put_rows(self._states, self._row_of_place[positions], hidden)

    def log_probabilities(self) -> np.ndarray:
        """Return the target's log2 probability at each position, or 0 if it is not scored."""
        chunk_probs = [
            odds.take(target_indices) / totals[valid_rows]
            for odds, totals, valid_rows, target_indices, _ in self._odds()
        ]
        probs = np.concatenate(chunk_probs).clip(
            np.finfo(self._states.dtype).tiny, np.inf
        )
        log_probs = np.log2(probs).astype(float)
        sums = np.zeros(len(self._states))
        offset = 0
        for rows in self._below:
            node_sums = sums[rows]
            node_sums += log_probs[offset : offset + len(node_sums)]
            offset += len(node_sums)
        return sums.take(self._row_of_place)

    def descend(self, deep: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the visited nodes and their gradients. ``deep`` also enables :meth:`d_hidden`."""
        weights = self._weights
        d_states = self._d_states
        workspace = self._room
        d_weights = np.empty_like(weights)
        by_node = list(
            zip(d_weights, np.ascontiguousarray(weights.mT), self._is_lowest)
        )
        products = workspace("second", _ROWS_PER_PRODUCT, weights.shape[1])
        d_states.view(np.uint8).fill(0)
        previous_index = None
        for d_logits, totals, _, target_indices, blocks in self._odds():
            d_logits *= 1 / totals[:, None]
            np.subtract.at(d_logits.ravel(), target_indices, d_logits.dtype.type(1))
            for node_index, rows, states, errors in blocks:
                d_node, transposed, is_lowest = by_node[node_index]
                if node_index == previous_index:
                    d_node += states.T.dot(errors)
                else:
                    states.T.dot(errors, d_node)
                previous_index = node_index
                d_block_states = d_states[rows]
                if deep and is_lowest:
                    np.matmul(errors, transposed, d_block_states)
                elif deep:
                    d_block_states += np.matmul(
                        errors, transposed, products[: len(errors)]
                    )
        return self._nodes, d_weights

    def d_hidden(self, positions: slice) -> np.ndarray:
        """Return the gradient with respect to the hidden states at the given positions."""
        rows = self._row_of_place[positions]
        out = self._room("first", len(rows), self._states.shape[1])
        return self._d_states.take(rows, 0, out, "clip")

    def _odds(self) -> Iterator[tuple[np.ndarray, np.ndarray, slice, np.ndarray, list]]:
        """Yield (odds, row sums, valid rows, target indices, blocks) for each chunk of choices.

        Odds are unnormalised probabilities. A block holds a visited node's index, a slice of its
        rows, and their states and odds. Chunks are padded to ``_ROWS_PER_SUM`` boundaries, so
        results do not depend on where they are split.
        """
        buffer = self._room("first", _LONGEST_STRETCH, self._weights.shape[2])
        weights = list(self._weights)
        row_starts = np.arange(0, buffer.size, buffer.shape[1])
        blocks, offset, first, end, num_choices = [], 0, 0, 0, len(self._branch)

        def compute_logits() -> np.ndarray:
            logits = buffer[: min(end + -end % _ROWS_PER_SUM, num_choices - offset)]
            logits[:first] = logits[end:] = 0
            for node_index, _, states, block_logits in blocks:
                np.matmul(states, weights[node_index], block_logits)
            return logits

        for node_index, node_rows in enumerate(self._below):
            for start in range(node_rows.start, node_rows.stop, _ROWS_PER_PRODUCT):
                rows = slice(start, min(start + _ROWS_PER_PRODUCT, node_rows.stop))
                states = self._states[rows]
                blocks.append(
                    (node_index, rows, states, buffer[end : end + len(states)])
                )
                end += len(states)
                if end >= _CHOICES_PER_STRETCH or offset + end == num_choices:
                    target_indices = (
                        row_starts[first:end]
                        + self._branch[offset + first : offset + end]
                    )
                    yield *_odds(compute_logits), slice(
                        first, end
                    ), target_indices, blocks
                    first = end % _ROWS_PER_SUM
                    blocks, offset, end = [], offset + end - first, first


class _KeyedRowAccumulator:
    """Sums rows by key, for keys below ``limit``. A complex view adds two values at a time."""

    def __init__(self, keys: np.ndarray, limit: int, width: int):
        keys = keys.astype(np.intp)
        is_present = np.zeros(limit, bool)
        slots = np.empty(limit, np.intp)
        is_present[keys] = True
        self.keys = np.flatnonzero(is_present)
        slots[self.keys] = np.arange(len(self.keys))
        self.sums = np.zeros((len(self.keys), width))
        self._slots, self._units = slots.take(keys), self.sums.view(
            float if width % 2 else complex
        )
        self._cells = np.arange(self._units.size).reshape(self._units.shape)

    def add(self, key_slice: slice, rows: np.ndarray) -> None:
        """Accumulate the rows for a slice of the input keys."""
        indices = self._cells.take(self._slots[key_slice], axis=0).ravel()
        np.add.at(
            self._units.ravel(),
            indices,
            rows.astype(float).view(self._units.dtype).ravel(),
        )


def _attention_forward(
    weights: dict,
    inputs: np.ndarray,
    mask: np.ndarray,
    scratch: Workspace,
    saved: Workspace | None,
) -> tuple[np.ndarray, Callable | None]:
    """Return the trailing positions' hidden states and, given ``saved``, a backward function.

    Arrays in ``saved`` must stay unchanged until the backward pass; ``scratch`` may be reused.
    """
    (num_windows, context), width, num_targets = (
        inputs.shape,
        len(weights["query"]),
        len(mask),
    )
    workspace = saved or scratch
    keys = weights["embedding"].take(
        inputs, 0, workspace("keys", num_windows, context, width), "clip"
    )
    keys_t = workspace("across", num_windows, width, context)
    keys_t[:] = keys.mT
    tokens = np.ascontiguousarray(keys[:, -num_targets:])
    queries = _blocked_matmul(
        tokens, weights["query"], workspace("queries", *tokens.shape)
    )
    compute_logits = partial(
        np.matmul,
        queries,
        keys_t,
        workspace("attention", num_windows, num_targets, context),
    )
    attention, totals = _odds(compute_logits, mask)
    norm = 1 / totals.reshape(num_windows, num_targets, 1)
    attn_output = np.matmul(
        attention, keys, workspace("seen", *tokens.shape) if saved else queries
    )
    attn_output *= norm
    token_proj, attn_proj = weights["feed_forward"].reshape(2, width, -1)
    hidden = _blocked_matmul(
        tokens,
        token_proj,
        scratch("first", num_windows * num_targets, token_proj.shape[1]),
    )
    hidden += _blocked_matmul(attn_output, attn_proj, scratch("second", *hidden.shape))
    # ReLU: numpy vectorises the maximum of two arrays, but not that of an array and a scalar.
    by_window = hidden.reshape(num_windows, -1)
    np.maximum(by_window, np.zeros(by_window.shape[1], hidden.dtype), out=by_window)
    hidden[:, 0] = 1
    if not saved:
        return hidden, None
    relu_mask = hidden > 0
    relu_mask[:, 0] = False

    def backward(d_hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        d_hidden *= relu_mask.view(np.uint8)
        d_feed_forward = [
            _transposed_matmul(tokens, d_hidden),
            _transposed_matmul(attn_output, d_hidden),
        ]
        d_tokens, d_attn_output = scratch("second", 2, *tokens.shape)
        _blocked_matmul(d_hidden, token_proj.T, d_tokens)
        _blocked_matmul(d_hidden, attn_proj.T, d_attn_output)
        d_attn_output *= norm
        d_keys = np.matmul(attention.mT, d_attn_output, scratch("d_keys", *keys.shape))
        d_attn_output *= math.log(2)
        means = _row_sums(
            np.multiply(
                d_attn_output, attn_output, out=scratch("first", *attn_output.shape)
            )
        )
        d_logits = np.matmul(d_attn_output, keys_t, scratch("first", *attention.shape))
        d_logits -= means.reshape(norm.shape)
        d_logits *= attention
        d_position_bias = d_logits.sum(axis=0)
        d_keys += np.matmul(d_logits.mT, queries, keys_t.reshape(keys.shape))
        d_queries = np.matmul(d_logits, keys, d_attn_output)
        d_tokens += _blocked_matmul(
            d_queries, weights["query"].T, scratch("first", *tokens.shape)
        )
        d_keys[:, -num_targets:] += d_tokens
        return (
            d_keys,
            d_position_bias,
            _transposed_matmul(tokens, d_queries),
            np.concatenate(d_feed_forward),
        )

    return hidden, backward


def _odds(
    compute_logits: Callable[[], np.ndarray], mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalised softmax ``2 ** logits * mask`` and its sums along the last axis.

    Subtracting each row's maximum costs more than all the other steps, so it is done only if the
    sums risk overflow or underflow. It is rounded up to an integer, which preserves the ratios.
    """
    odds = _powers_of_two(compute_logits())
    if mask is not None:
        odds *= mask
    totals = _row_sums(odds)
    if 2.0**-50 < _least(totals) and _greatest(totals) < 2.0**50:
        return odds, totals
    logits = compute_logits()
    if mask is not None:
        np.copyto(logits, -np.inf, where=~(mask > 0))
    logits -= np.ceil(logits.max(axis=-1, keepdims=True))
    odds = _powers_of_two(logits)
    if mask is not None:
        odds *= mask
    return odds, _row_sums(odds)


def _powers_of_two(exponents: np.ndarray) -> np.ndarray:
    """Compute ``2 ** exponents`` in place, interpolating linearly between integers for float32.

    Adding 512 and the bias 127 leaves the exponent in the low bits, in fixed point, and a shift
    turns those into a float (Schraudolph, "A Fast, Compact Approximation of the Exponential
    Function", 1999). This is several times faster than ``np.exp2``, which needs AVX-512 to be
    vectorised. Results are up to 6% too high, but normalised probabilities still sum to 1.
    """
    if not (-100 <= _least(exponents) and _greatest(exponents) <= 100):
        exponents.clip(-100, 100, out=exponents)
    if exponents.dtype != np.float32:
        return np.exp2(exponents, out=exponents)
    exponents += 512 + 127
    bits = exponents.view(np.uint32)
    bits <<= 9
    return exponents


def _split_row_blocks(rows: np.ndarray) -> np.ndarray:
    width = rows.shape[-1]
    return rows.reshape(-1, math.gcd(rows.size // width, _ROWS_PER_PRODUCT), width)


def _blocked_matmul(
    rows: np.ndarray, weights: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Compute ``out[:] = rows @ weights`` in row blocks."""
    np.matmul(
        _split_row_blocks(rows), np.ascontiguousarray(weights), _split_row_blocks(out)
    )
    return out


def _transposed_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row blocks."""
    return (_split_row_blocks(left).mT @ _split_row_blocks(right)).sum(axis=0)


@cache
def _ones(dtype: np.dtype, *shape: int) -> np.ndarray:
    return np.ones(shape, dtype)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1]) @ _ones(values.dtype, values.shape[-1])


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values``, copying each row as a single item."""
    row_dtype = f"V{table.strides[0]}"
    table.ravel().view(row_dtype).put(
        rows, values.astype(table.dtype, copy=False).ravel().view(row_dtype)
    )
