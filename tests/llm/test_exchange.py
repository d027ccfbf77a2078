"""Tests that the multi-hop shuffle delivers rows exactly once with a subquadratic message count."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tapewire.llm.exchange import Exchange, ShuffleTopology

NOTE_SCHEMA = "sender long, receiver long, note binary"


@pytest.mark.parametrize(("fan_out", "hops"), [(30, 1), (6, 2), (4, 3)])
def test_delivers_rows_to_each_receiver_exactly_once(spark, fan_out, hops):
    num_peers, idle_sender = 30, 7
    topology = ShuffleTopology(num_peers, fan_out, tasks=4)
    exchange = Exchange(spark, topology, NOTE_SCHEMA, "sender", "receiver")

    def make_payload(sender: int, receiver: int) -> bytes:
        return bytes([sender, 255 - receiver]) * ((sender + receiver) % 3 * 70)

    def send(group: pa.Table) -> pa.Table:
        sender = group["id"][0].as_py()
        if sender == idle_sender:
            return exchange.posted()
        payloads = [make_payload(sender, receiver) for receiver in range(num_peers)]
        return exchange.posted(
            exchange.rows([sender] * num_peers, np.arange(num_peers), payloads)
        )

    def receive(key: tuple, messages: pa.Table) -> pa.Table:
        rows = exchange.opened(messages)
        return rows.append_column("reader", pa.repeat(key[0], len(rows)))

    sent_df = topology.grouped(spark.range(num_peers), "id").applyInArrow(
        send, exchange.schema
    )
    received_df = exchange.delivered(sent_df).applyInArrow(
        receive, f"{NOTE_SCHEMA}, reader long"
    )
    pairs = product(sorted(set(range(num_peers)) - {idle_sender}), range(num_peers))
    assert sorted(received_df.collect()) == [
        (s, r, make_payload(s, r), r) for s, r in pairs
    ]
    assert topology.hops == hops and sent_df.count() <= num_peers * fan_out


@pytest.mark.parametrize("peers", [1, 32, 33, 500, 1024, 1025])
def test_routing_bounds_skew_and_fan_out(peers):
    topology = ShuffleTopology(peers, fan_out=32, tasks=1)
    senders, receivers = np.divmod(np.arange(peers**2), peers)
    current_nodes = senders
    for hop in range(1, topology.hops + 1):
        next_nodes = topology.stations(senders, receivers, hop)
        edges = np.unique(current_nodes << 32 | next_nodes)
        assert np.bincount(edges >> 32).max() <= topology.fan_out
        assert np.bincount(next_nodes).max() <= 1.25 * peers
        current_nodes = next_nodes
    assert (current_nodes == receivers).all()
