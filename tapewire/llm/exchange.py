"""An all-to-all exchange that avoids creating one Spark row per sender-receiver pair.

With few peers, rows are shuffled directly. With many, the rows would be tiny and quadratic in the
number of peers, so they are packed into messages and routed through a butterfly network: each hop
replaces one digit of the sender ID with the matching digit of the receiver ID. Each node then
writes at most ``fan_out`` messages and handles about as much data as one sender. Both modes
deliver the same rows.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.types import BinaryType

from tapewire.llm.arrays import RaggedArray, lengths_to_offsets, run_offsets
from tapewire.llm.counters import decode_varints, encode_varints
from tapewire.llm.frames import OutputSchema


@dataclass(frozen=True)
class ShuffleTopology:
    """Routing for ``peers`` senders and as many receivers, numbered from 0, on ``tasks`` tasks."""

    peers: int
    fan_out: int
    tasks: int

    @property
    def hops(self) -> int:
        return next(
            num_hops
            for num_hops in count(1)
            if max(self.fan_out, 2) ** num_hops >= self.peers
        )

    def stations(
        self, senders: np.ndarray, receivers: np.ndarray, hop: int
    ) -> np.ndarray:
        """Return the node that holds each row after ``hop``. The last hop ends at the receiver."""
        num_hops = self.hops
        base = next(
            b
            for b in count(int(self.peers ** (1 / num_hops)))
            if b**num_hops >= self.peers
        )
        stride = base ** (num_hops - hop)
        return receivers - receivers % stride + senders % stride

    def grouped(self, df: DataFrame, peer_col: str) -> GroupedData:
        return df.repartition(self.tasks, peer_col).groupBy(peer_col)


class Exchange:
    """A single exchange of rows whose columns are non-null binary values or non-negative integers.

    A sender task encodes its rows with ``posted``, whose output matches ``schema``. ``delivered``
    shuffles them to the receivers, and a receiver task decodes its group with ``opened``.
    """

    def __init__(
        self,
        spark: SparkSession,
        topology: ShuffleTopology,
        row_schema: str,
        sender_col: str,
        receiver_col: str,
    ):
        self.rows = OutputSchema(spark, row_schema)
        self._network = topology
        self._sender = sender_col
        self._receiver = receiver_col
        self._bytes = [
            f.name for f in self.rows.schema if isinstance(f.dataType, BinaryType)
        ]
        payload_cols = [
            *self.rows.schema.names,
            *(f"{name}_bytes" for name in self._bytes),
        ]
        self._parcels = OutputSchema(
            spark, ", ".join(["station long", *(f"{n} binary" for n in payload_cols)])
        )
        self._is_direct = topology.hops == 1
        self.schema = (self.rows if self._is_direct else self._parcels).schema

    def posted(self, *batches: pa.RecordBatch) -> pa.Table:
        rows = pa.Table.from_batches(batches) if batches else self.rows.empty()
        return rows if self._is_direct else self._packed(rows, hop=1)

    def delivered(self, messages: DataFrame) -> GroupedData:
        """Route the senders' output and return one group for each receiver that has data."""
        for hop in range(2, self._network.hops + 1):
            messages = self._relayed(messages, hop)
        return self._network.grouped(
            messages, self._receiver if self._is_direct else "station"
        )

    def opened(self, messages: pa.Table) -> pa.Table:
        if self._is_direct:
            return messages
        columns = {
            name: decode_varints(messages[name]).values
            for name in self.rows.schema.names
        }
        for name in self._bytes:
            data = RaggedArray.of_bytes(messages[f"{name}_bytes"]).values
            columns[name] = RaggedArray(
                data, lengths_to_offsets(columns[name])
            ).to_binary()
        return self.rows.table(*columns.values())

    def _relayed(self, messages: DataFrame, hop: int) -> DataFrame:
        def forward(incoming: pa.Table) -> pa.Table:
            return self._packed(self.opened(incoming), hop)

        return self._network.grouped(messages, "station").applyInArrow(
            forward, self.schema
        )

    def _packed(self, rows: pa.Table, hop: int) -> pa.Table:
        """Pack rows into one message per next-hop node.

        A message holds each column's integer values or byte lengths, followed by the binary data.
        """
        endpoints = (rows[name].to_numpy() for name in (self._sender, self._receiver))
        next_nodes = self._network.stations(*endpoints, hop)
        order = np.argsort(next_nodes, kind="stable")
        rows, next_nodes = rows.take(order), next_nodes[order]
        message_offsets = run_offsets(next_nodes)
        binary_cols = {name: RaggedArray.of_bytes(rows[name]) for name in self._bytes}
        int_cols = (
            binary_cols[n].lengths if n in binary_cols else rows[n].to_numpy()
            for n in rows.column_names
        )
        return self._parcels.table(
            next_nodes[message_offsets[:-1]],
            *(
                encode_varints(RaggedArray(values, message_offsets))
                for values in int_cols
            ),
            *(
                RaggedArray(values, offsets[message_offsets]).to_binary()
                for values, offsets in binary_cols.values()
            ),
        )
