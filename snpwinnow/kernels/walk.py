"""Per-block message passing for one step of a batch of random walks.

A state's *outflow* is the mass it sends along a unit-weight directed edge of a given type. Blocks exchange each
required outflow once, in a predefined order, so messages contain values but no keys. Mass arrays have shape
(walks, states).

Each edge is bidirectional, and a single block can process both directions: it receives the remote endpoint's outflow
for its local state, and sends back the sum over all its edges into that endpoint. The edges of a high-degree state
(a *hub*) can therefore be distributed across its neighbours' blocks without an extra step.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of mantissa bits in a double, excluding the implicit leading bit.
MANTISSA_BITS = 52

# An *address* packs a state's block id into the high bits, followed by its 32-bit checksum. The lowest bits optionally
# hold the edge type and a flag indicating that a sum is sent back.
_KIND_BITS = 2
_SUMMED_FLAG = 1 << _KIND_BITS
_CHECK_SHIFT = _KIND_BITS + 1
_BLOCK_SHIFT = 32 + _CHECK_SHIFT


def round_mantissa(values: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    """Round doubles to ``bits`` mantissa bits. The relative error is at most ``2 ** -(bits + 1)``."""
    dropped_bits = MANTISSA_BITS - bits
    return (
        (values.view(np.uint64) + (1 << dropped_bits >> 1))
        >> dropped_bits
        << dropped_bits
    ).view(float)


class RoundingTolerance(NamedTuple):
    """Upper bounds on the absolute (``error``) and relative (``share``) rounding error."""

    error: float
    share: float

    def round(self, values: np.ndarray) -> np.ndarray:
        """Round to the precision the tolerance requires. Small values, the majority, need the fewest bits."""
        if not self.error or not self.share:
            return values
        bits = np.maximum(
            np.frexp(values)[1] - np.frexp(2 * self.error)[1], -np.frexp(self.share)[1]
        )
        return round_mantissa(values, bits.clip(0, MANTISSA_BITS).astype(np.uint64))


def compress_doubles(values: np.ndarray) -> bytes:
    """Losslessly compress a 2D array of doubles. Bytes are grouped by significance so rounded values compress well."""
    byte_planes = (
        np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, 8).T.ravel()
    )
    return np.array(values.shape, np.int64).tobytes() + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_doubles(data: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_doubles`."""
    shape = np.frombuffer(data, np.int64, 2)
    byte_planes = np.frombuffer(
        pa.decompress(data[shape.nbytes :], 8 * int(shape.prod()), "zstd"), np.uint8
    )
    return (
        np.stack(list(byte_planes.reshape(8, -1)), axis=1)
        .reshape(-1)
        .view(float)
        .reshape(shape)
    )


def deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique columns of a (2, n) key array, and the index of each input column among them."""
    order = np.lexsort(keys[::-1])
    sorted_keys = keys[:, order]
    is_new = np.ones(len(order), bool)
    inverse = np.empty(len(order), np.int32)
    is_new[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
    inverse[order] = is_new.cumsum() - 1
    return sorted_keys[:, is_new], inverse


def build_state_keys(
    block_ids: np.ndarray, checksums: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return a (2, n) array with the address and hash of each state."""
    addresses = (
        block_ids.astype(np.int64) << _BLOCK_SHIFT
        | checksums.astype(np.uint32).astype(np.int64) << _CHECK_SHIFT
    )
    return np.stack([addresses, hashes])


def _find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index in ``keys`` of each lookup key, or -1 if it is not found."""
    unique_keys, inverse = deduplicate_keys(np.hstack([keys, lookup_keys]))
    state_indices = np.full(unique_keys.shape[1], -1, np.int32)
    state_indices[inverse[: keys.shape[1]]] = np.arange(keys.shape[1])
    return state_indices[inverse[keys.shape[1] :]]


def group_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct block ids, each paired with the indices at which it occurs."""
    order = block_ids.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(block_ids[order], prepend=-1))
    return zip(block_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def get_block_ids(keys: np.ndarray) -> np.ndarray:
    """Extract the block id from each key."""
    return (keys[0] >> _BLOCK_SHIFT).astype(np.int32)


class BlockEdges(NamedTuple):
    """The edges stored in a block, sorted by *contact*: a (remote state, edge type) pair.

    ``counts`` is the number of edges per contact, and ``summed`` flags the contacts that are sent their edges' sum.
    ``ports`` holds each edge's local endpoint as a flat (state, edge type) index. ``weighted`` lists the edges whose
    weight is not 1, and ``weights`` holds those weights.
    """

    counts: np.ndarray
    summed: np.ndarray
    ports: np.ndarray
    weighted: np.ndarray
    weights: np.ndarray

    def outward(self, outflows: np.ndarray) -> np.ndarray:
        """Return the mass arriving at each contact, given one walk's outflow at each port."""
        return np.add.reduceat(
            self._weigh(outflows.take(self.ports)), self.counts.cumsum() - self.counts
        )

    def inward(self, outflows: np.ndarray, n_ports: int) -> np.ndarray:
        """Return the mass arriving at each port, given one walk's outflow at each contact."""
        return np.bincount(
            self.ports, self._weigh(outflows.repeat(self.counts)), n_ports
        )

    def _weigh(self, values: np.ndarray) -> np.ndarray:
        values[self.weighted] *= self.weights
        return values


def build_block_edges(
    keys: np.ndarray, edges: Sequence[np.ndarray], n_edge_types: int
) -> tuple[np.ndarray, BlockEdges]:
    """Return the contacts and deduplicated edges of the states identified by ``keys``.

    ``edges`` holds five arrays: local endpoint keys, remote endpoint keys, edge types, weights and summed flags.
    """
    local_keys, remote_keys, edge_types, weights, summed = edges
    ports = _find_key_indices(keys, local_keys) * n_edge_types + edge_types
    contacts, inverse = deduplicate_keys(
        np.stack([remote_keys[0] | summed * _SUMMED_FLAG | edge_types, remote_keys[1]])
    )
    _, unique_indices = np.unique(
        inverse.astype(np.int64) << 32 | ports, return_index=True
    )
    counts = np.bincount(inverse[unique_indices])
    weighted = np.flatnonzero(weights[unique_indices] != 1)
    fields = (
        counts.astype(np.int32),
        (contacts[0] & _SUMMED_FLAG) > 0,
        ports[unique_indices],
        weighted.astype(np.int32),
    )
    return contacts, BlockEdges(*fields, weights[unique_indices[weighted]])


class Routes(NamedTuple):
    """A block's routing table. Consecutive ``*_ends`` offsets delimit the entries for each block in ``partners``.

    ``asked`` lists the ports whose outflows the partners request, and ``answered`` flags those they send sums back for.
    """

    partners: np.ndarray
    contact_ends: np.ndarray
    asked_ends: np.ndarray
    asked: np.ndarray
    answered: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        owners: np.ndarray,
        requests: np.ndarray,
        requesters: np.ndarray,
        n_edge_types: int,
    ) -> "Routes":
        """Build routes from the owner block of each contact, and the incoming requests with their source blocks."""
        partners = np.union1d(owners, requesters)
        flags = requests[0] % (1 << _CHECK_SHIFT)
        offsets = (
            np.r_[0, block_ids.searchsorted(partners, "right")]
            for block_ids in (owners, requesters)
        )
        ports = (
            _find_key_indices(keys, np.stack([requests[0] - flags, requests[1]]))
            * n_edge_types
            + flags % _SUMMED_FLAG
        )
        return cls(partners, *offsets, ports.astype(np.int32), flags >= _SUMMED_FLAG)

    def collect(self, sums: np.ndarray, n_ports: int) -> np.ndarray:
        """Aggregate the partial sums received for one walk by port."""
        return np.bincount(self.asked[self.answered], sums, n_ports)


def build_messages(
    routes: Routes, edges: BlockEdges, outflows: np.ndarray
) -> dict[int, bytes]:
    """Build a compressed message for each partner block. ``outflows`` has shape (walks, states, edge types).

    Sums are not rounded, so equivalent states get the same mass regardless of how they are partitioned into blocks.
    """
    outflows, messages = outflows.reshape(len(outflows), -1), {}
    sums = np.stack([edges.outward(walk_outflows) for walk_outflows in outflows])
    for i, partner in enumerate(routes.partners.tolist()):
        requests, contacts = (
            slice(*offsets[i : i + 2])
            for offsets in (routes.asked_ends, routes.contact_ends)
        )
        values = outflows.take(routes.asked[requests], axis=1), sums[
            :, contacts
        ].compress(edges.summed[contacts], axis=1)
        messages[partner] = compress_doubles(np.hstack(values))
    return messages


def aggregate_messages(
    routes: Routes,
    edges: BlockEdges,
    messages: Sequence[bytes],
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Sum the partners' messages into incoming mass per walk and state. ``shape`` is that of the block's outflows."""
    empty = np.zeros((shape[0], 0))
    n_ports = shape[1] * shape[2]
    parts = (
        np.hsplit(decompress_doubles(data), [size])
        for data, size in zip(messages, np.diff(routes.contact_ends), strict=True)
    )
    per_walk = zip(*map(np.hstack, zip((empty, empty), *parts)))
    inflows = [
        edges.inward(outflows, n_ports) + routes.collect(sums, n_ports)
        for outflows, sums in per_walk
    ]
    return np.reshape(inflows, shape).sum(axis=2)
