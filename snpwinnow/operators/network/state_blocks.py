"""Random walk states partitioned into *blocks*: one cached row per task, with the arcs stored as arrays.

Each step joins a block to its *inbox*, the serialized messages addressed to it, and produces the next messages. The
blocks themselves are not reshuffled. Between rounds, the probability masses are stored as one row per state, keyed by
``block`` and ``place`` (the state's index within the block).

Setup takes two shuffles. The first delivers states and connections to their blocks as compressed Arrow tables. In the
second, blocks exchange *handshakes* that list the states they hold connections for, and how many. The transition rates
are derived from these.

The first step of a round computes the *residual*, the change in the masses after one step, at full precision. The
remaining steps only compute the resulting correction. Low precision is enough there, as the next round compensates for
the rounding error.

The more blocks there are, the more of them need each outflow. Outflows are therefore delta-encoded: a block keeps a
running sum of what it has received and is only sent the change in each rounded outflow, which takes a few bits.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from snpwinnow.kernels import walk
from snpwinnow.kernels.design import Row
from snpwinnow.kernels.walk import BlockEdges, RoundingTolerance, Routes
from snpwinnow.operators.blockwise import (
    flat_map_blocks,
    map_blocks,
    pack,
    pack_all,
    unpack,
    unpack_all,
)
from snpwinnow.operators.network.transitions import (
    ARC_KINDS,
    WalkParameters,
    step_rates,
)
from snpwinnow.scratch import store
from snpwinnow.session import build_loop_session

RecordBatches = Iterator[pa.RecordBatch]

_LOCAL_STATE_SCHEMA = "nodes array<string>, details binary, first_masses binary, restarts binary, held binary"
_HANDSHAKE_SCHEMA = f"block int, sender int, notice binary, keys binary, homes binary, {_LOCAL_STATE_SCHEMA}"
_BLOCK_SCHEMA = f"routes binary, rates binary, weight double, {_LOCAL_STATE_SCHEMA}"
_MESSAGE_SCHEMA = "block int, sender int, sent binary, kept binary"

# Each task buffers about this many bytes of rows before splitting and serializing them by block.
_MAX_BUFFER_BYTES = 32 << 20


def _stack_columns(
    table: pa.Table | pa.RecordBatch, names: Sequence[str]
) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in names])


def _list_column_to_matrix(states: pa.Table, name: str) -> np.ndarray:
    return (
        states[name]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(states), -1)
    )


def _buffer_batches(batches: RecordBatches) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _MAX_BUFFER_BYTES:
            yield pa.table(pa.concat_batches(buffer))
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.table(pa.concat_batches(buffer))


def _sort_states(states: pa.Table) -> pa.Table:
    return states.sort_by("check")


def _compact_connections(connections: pa.Table) -> pa.Table:
    """Deduplicate and sort connections before the shuffle, so that duplicate edges do not accumulate in a block."""
    return (
        connections.group_by(connections.column_names, use_threads=False)
        .aggregate([])
        .sort_by("near_check")
    )


def _serialize_batches(
    batches: RecordBatches, name: str, tidy: Callable[[pa.Table], pa.Table]
) -> RecordBatches:
    """Serialize rows to compressed Arrow tables by ``block``, first applying ``tidy`` to cluster repeated keys."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for table in _buffer_batches(batches):
        for block, indices in walk.group_by_block(table["block"].to_numpy()):
            block_table = tidy(table.take(indices))
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), block_table.schema, options=options
            ) as writer:
                writer.write_table(block_table)
            yield pa.record_batch(
                {
                    "block": pa.array([block], pa.int32()),
                    name: [sink.getvalue().to_pybytes()],
                }
            )


def _serialize_by_block(
    df: DataFrame, name: str, tidy: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return df.mapInArrow(
        partial(_serialize_batches, name=name, tidy=tidy), f"block int, {name} binary"
    )


def _partition_connections(connections: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each connection to a ``block``, with its local (near) and remote (far) endpoints and a ``summed`` flag.

    A hub's connections are assigned to its neighbours' blocks. All other connections between two blocks go to just one
    of them, chosen so that each block owns half of its block pairs. A weighted sum would need full precision, so
    weighted connections in this second group are replicated to both endpoints' blocks and not pre-aggregated.
    """
    src_block, dst_block = (
        f"pmod({endpoint}_check, {n_blocks})" for endpoint in ("src", "dst")
    )
    at_src = f"if(src_hub = dst_hub, ({src_block} <= {dst_block}) = (({src_block} + {dst_block}) % 2 = 0), dst_hub)"
    near_cols = [
        f"if(at_src, src_{field}, dst_{field}) AS near_{field}"
        for field in ("key", "check")
    ]
    far_cols = [
        f"if(at_src, dst_{field}, src_{field}) AS far_{field}"
        for field in ("key", "check")
    ]
    return (
        connections.selectExpr("*", "weight = 1 OR src_hub != dst_hub AS summed")
        .selectExpr(
            "*", f"explode(if(summed, array({at_src}), array(true, false))) AS at_src"
        )
        .selectExpr(
            f"int(if(at_src, {src_block}, {dst_block})) AS block",
            *near_cols,
            *far_cols,
            "kind_no",
            "weight",
            "summed",
        )
    )


def _deserialize_tables(row: Row, name: str) -> Iterator[pa.Table]:
    payloads = (message[name] for message in row["inbox"] if message[name].is_valid)
    return (pa.ipc.open_stream(payload.as_py()).read_all() for payload in payloads)


def _state_keys(table: pa.Table, n_blocks: int, prefix: str = "") -> np.ndarray:
    check_hashes, key_hashes = (
        table[f"{prefix}{name}"].to_numpy() for name in ("check", "key")
    )
    return walk.build_state_keys(check_hashes % n_blocks, check_hashes, key_hashes)


def _load_connections(row: Row, n_blocks: int) -> list[np.ndarray]:
    """Load a block's connections as arrays of local keys, remote keys, kinds, weights and ``summed`` flags."""
    empty_keys = np.zeros((2, 0), np.int64)
    chunks = [
        (empty_keys, empty_keys, np.zeros(0, np.int8), np.zeros(0), np.zeros(0, bool))
    ]
    for table in _deserialize_tables(row, "connections"):
        endpoint_keys = (
            _state_keys(table, n_blocks, prefix) for prefix in ("near_", "far_")
        )
        chunks.append(
            (
                *endpoint_keys,
                *(table[name].to_numpy() for name in ("kind_no", "weight", "summed")),
            )
        )
    return [np.hstack(column_chunks) for column_chunks in zip(*chunks)]


def _build_handshakes(row: Row, n_blocks: int) -> Iterator[dict]:
    """Index a block's states and yield a handshake for the block itself and each block it connects to."""
    if not (tables := list(_deserialize_tables(row, "states"))):
        return
    states = pa.concat_tables(tables).sort_by(
        [("check", "ascending"), ("key", "ascending")]
    )
    sender = row["block"].as_py()
    keys = _state_keys(states, n_blocks)
    remote_keys, edges = walk.build_block_edges(
        keys, _load_connections(row, n_blocks), len(ARC_KINDS)
    )
    remote_blocks = walk.get_block_ids(remote_keys)
    collisions = np.r_[False, (keys[:, 1:] == keys[:, :-1]).all(axis=0)]
    local_state = {
        "keys": pack(keys),
        "homes": pack(remote_blocks),
        "nodes": states["node"].to_pylist(),
        "details": pack_all(
            [
                states["layer"].to_numpy(),
                collisions,
                *_list_column_to_matrix(states, "started").T,
            ]
        ),
        "first_masses": pack(_list_column_to_matrix(states, "first_masses").T),
        "restarts": pack(_list_column_to_matrix(states, "restarts").T),
        "held": pack_all(edges),
    }
    edge_stats = np.stack(
        [edges.counts, edges.outward(np.ones(len(states) * len(ARC_KINDS)))]
    )
    splits = (
        np.hsplit(array, remote_blocks.searchsorted(np.arange(1, n_blocks)))
        for array in (remote_keys, edge_stats, edges.summed)
    )
    for block, (block_keys, block_stats, summed) in enumerate(zip(*splits)):
        if block == sender or block_keys.size:
            local_cols = {
                name: [value if block == sender else None]
                for name, value in local_state.items()
            }
            yield {
                "block": [block],
                "sender": [sender],
                "notice": [pack_all([block_keys, block_stats[:, summed]])],
                **local_cols,
            }


def _sorted_inbox(row: Row) -> list[pa.StructScalar]:
    return sorted(row["inbox"], key=lambda message: message["sender"].as_py())


def _assemble_block(row: Row, runs: Sequence[WalkParameters]) -> dict:
    inbox = _sorted_inbox(row)
    (local_state,) = (message for message in inbox if message["keys"].is_valid)
    requested_keys, edge_stats = zip(
        *(unpack_all(message["notice"]) for message in inbox)
    )
    requesters = np.repeat(
        [message["sender"].as_py() for message in inbox],
        [keys.shape[1] for keys in requested_keys],
    )
    routes = Routes.of(
        unpack(local_state["keys"]),
        unpack(local_state["homes"]),
        np.hstack(requested_keys),
        requesters,
        len(ARC_KINDS),
    )
    edges, (layers, *flags) = BlockEdges(*unpack_all(local_state["held"])), unpack_all(
        local_state["details"]
    )
    (remote_counts, remote_totals), n_ports = np.hstack(edge_stats), len(layers) * len(
        ARC_KINDS
    )
    counts = np.bincount(edges.ports, minlength=n_ports) + routes.collect(
        remote_counts, n_ports
    )
    totals = edges.inward(np.ones(len(edges.counts)), n_ports) + routes.collect(
        remote_totals, n_ports
    )
    degrees, totals = counts.reshape(len(layers), -1).sum(axis=1), totals.reshape(
        len(layers), -1
    )
    return {
        "routes": [pack_all(routes)],
        "rates": [
            pack(
                np.stack(
                    [(1 - run.r) * step_rates(totals, layers, run) for run in runs]
                )
            )
        ],
        "weight": [float(totals.sum())],
        "details": [pack_all([layers, degrees.clip(1).astype(np.int32), *flags])],
        **{
            name: pa.repeat(local_state[name], 1)
            for name in ("nodes", "first_masses", "restarts", "held")
        },
    }


def _unpack_routing_plan(row: Row) -> tuple[Routes, BlockEdges]:
    return Routes(*unpack_all(row["routes"])), BlockEdges(*unpack_all(row["held"]))


def _pack_columns(batches: RecordBatches) -> RecordBatches:
    """Pack rows of ``block``, ``place`` and other numeric columns into one compressed chunk per block and batch."""
    for batch in batches:
        values, indices_by_block = _stack_columns(batch, batch.schema.names[1:]), dict(
            walk.group_by_block(batch["block"].to_numpy())
        )
        chunks = pa.array(
            [
                walk.compress_doubles(values[:, indices])
                for indices in indices_by_block.values()
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {"block": pa.array(list(indices_by_block), pa.int32()), "stretch": chunks}
        )


def _columns(row: Row) -> np.ndarray:
    """Unpack a block's input columns for a round, from its initial masses or from :func:`_pack_columns` chunks."""
    if not pa.types.is_list(row["start"].type):
        return unpack(row["start"])
    values = np.hstack(
        [
            walk.decompress_doubles(message["stretch"].as_py())
            for message in row["start"]
        ]
    )
    return values[1:].take(values[0].argsort(), axis=1)


def _build_messages(
    row: Row, outgoing: dict[int, bytes], correction: np.ndarray
) -> dict:
    sender = row["block"].as_py()
    recipients = list({sender, *outgoing})
    return {
        "block": recipients,
        "sender": [sender] * len(recipients),
        "sent": [outgoing.get(block) for block in recipients],
        "kept": [
            walk.compress_doubles(correction) if block == sender else None
            for block in recipients
        ],
    }


def _read_messages(row: Row) -> tuple[list[bytes], np.ndarray]:
    """Return a block's incoming payloads and the correction it carried over from the previous step."""
    inbox = _sorted_inbox(row)
    incoming, (correction,) = (
        [message[field].as_py() for message in inbox if message[field].is_valid]
        for field in ("sent", "kept")
    )
    return incoming, walk.decompress_doubles(correction)


def _start_round(row: Row) -> dict:
    restarts = unpack(row["restarts"])
    masses = _columns(row)[: len(restarts)]
    outgoing = walk.build_messages(
        *_unpack_routing_plan(row), masses[..., None] * unpack(row["rates"])
    )
    return _build_messages(row, outgoing, restarts - masses)


def _advance_round(
    row: Row, steps: Sequence[int], precisions: Sequence[RoundingTolerance]
) -> dict:
    """Run one correction step of a round, or several if there is only one block."""
    (incoming, correction), rates, plan = (
        _read_messages(row),
        unpack(row["rates"]),
        _unpack_routing_plan(row),
    )
    for step in steps:
        previous_outflows = (
            precisions[step - 1].round(correction[..., None] * rates) if step > 1 else 0
        )
        correction = precisions[0].round(
            correction + walk.aggregate_messages(*plan, incoming, rates.shape)
        )
        outgoing = walk.build_messages(
            *plan,
            precisions[step].round(correction[..., None] * rates) - previous_outflows,
        )
        incoming = list(outgoing.values())
    return _build_messages(row, outgoing, correction)


def _finish_round(row: Row, names: Sequence[str]) -> dict:
    (incoming, correction), start = _read_messages(row), _columns(row)
    masses = start[: len(correction)] + (
        correction
        + walk.aggregate_messages(
            *_unpack_routing_plan(row), incoming, (*correction.shape, len(ARC_KINDS))
        )
    )
    metadata = [
        np.arange(correction.shape[1]),
        row["nodes"].values,
        *unpack_all(row["details"]),
    ]
    return dict(zip(names, [*metadata, *masses, *start], strict=True))


class StateBlocks:
    """Walk states and their arcs, partitioned into blocks. The caller must keep ``rows`` cached while running steps.

    Each state has ``key, check, node, layer`` and per-lane arrays ``started, first_masses, restarts``; ``check`` is the
    partition key. Each connection has ``kind_no, weight`` and ``key, check, hub`` prefixed with ``src_`` and ``dst_``.
    Duplicate connections are allowed, but reversed duplicates are not. The ``weight`` attribute is the total weight of
    the distinct arcs.
    """

    def __init__(
        self,
        states: DataFrame,
        connections: DataFrame,
        n_blocks: int,
        runs: Sequence[WalkParameters],
    ):
        self._n_blocks = n_blocks
        self._lanes = range(len(runs))
        states = _serialize_by_block(
            states.selectExpr("*", f"int(pmod(check, {n_blocks})) AS block"),
            "states",
            _sort_states,
        )
        connections = _serialize_by_block(
            _partition_connections(connections, n_blocks),
            "connections",
            _compact_connections,
        )
        self.session = build_loop_session(states.sparkSession, n_blocks)
        block_inputs = self._gathered(
            states.unionByName(connections, allowMissingColumns=True), "inbox"
        )
        handshakes = flat_map_blocks(
            block_inputs,
            [],
            partial(_build_handshakes, n_blocks=n_blocks),
            _HANDSHAKE_SCHEMA,
        )
        blocks = map_blocks(
            self._gathered(handshakes, "inbox"),
            ["block"],
            partial(_assemble_block, runs=runs),
            _BLOCK_SCHEMA,
        )
        stored = store(blocks, weight="coalesce(sum(weight), 0)")
        self.rows = self._dealt(stored.read(self.session))
        self.weight = stored.measured["weight"]

    def take_steps(
        self, start: DataFrame | None, precisions: Sequence[RoundingTolerance]
    ) -> DataFrame:
        """Run one round from ``start``, or from the initial masses if it is ``None``.

        ``start`` has ``block, place, mass_<lane>``; any other double columns are passed through. The round takes one
        step per entry of ``precisions``. The first entry applies to the correction, and the rest to each later step's
        outflows. Adds ``node, layer, degree``, the key collision flag ``clashes``, ``started_<lane>`` and
        ``before_<lane>``.
        """
        mass_cols, before_cols = (
            [f"{name}_{lane}" for lane in self._lanes] for name in ("mass", "before")
        )
        if start is None:
            initial_blocks = self.rows.withColumnRenamed("first_masses", "start")
            passthrough_cols = []
        else:
            passthrough_cols = start.drop("block", "place", *mass_cols).columns
            start_values = start.select("block", "place", *mass_cols, *passthrough_cols)
            initial_blocks = self._joined(
                self.rows,
                start_values.mapInArrow(_pack_columns, "block int, stretch binary"),
                "start",
            )
        plan_cols = ["block", "routes", "held"]
        messages = map_blocks(
            initial_blocks.select(*plan_cols, "start", "restarts", "rates"),
            [],
            _start_round,
            _MESSAGE_SCHEMA,
        )
        blocks = self.rows.select(*plan_cols, "rates")
        remaining_steps = range(1, len(precisions))
        for steps in [remaining_steps] if self._n_blocks == 1 else zip(remaining_steps):
            step_fn = partial(_advance_round, steps=steps, precisions=precisions)
            messages = map_blocks(
                self._joined(blocks, messages, "inbox"), [], step_fn, _MESSAGE_SCHEMA
            )
        column_types = {
            "place": "int",
            "node": "string",
            "layer": "int",
            "degree": "int",
            "clashes": "boolean",
        }
        column_types |= {f"started_{lane}": "boolean" for lane in self._lanes}
        column_types |= dict.fromkeys(
            [*mass_cols, *before_cols, *passthrough_cols], "double"
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        final_blocks = self._joined(
            initial_blocks.select(*plan_cols, "start", "nodes", "details"),
            messages,
            "inbox",
        )
        return map_blocks(
            final_blocks,
            ["block"],
            partial(_finish_round, names=list(column_types)),
            schema,
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")

    def _gathered(self, messages: DataFrame, name: str) -> DataFrame:
        fields = [column for column in messages.columns if column != "block"]
        return (
            self._dealt(messages)
            .groupBy("block")
            .agg(collect_list(struct(*fields)).alias(name))
        )

    def _joined(self, blocks: DataFrame, messages: DataFrame, name: str) -> DataFrame:
        return self._gathered(messages, name).hint("shuffle_hash").join(blocks, "block")
