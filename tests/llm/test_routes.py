from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicmood.llm import routes
from topicmood.llm.packets import encode_rle, decode_rle
from topicmood.llm.routes import ShuffleRoute

FAN_OUT = 8


@pytest.fixture
def small_fan_out(monkeypatch):
    monkeypatch.setattr(routes, "FAN_OUT", FAN_OUT)


def make_packets_df(spark, route, sender_batches):
    packets = pa.concat_tables(
        pa.table(route.send(elements)) for elements in sender_batches
    )
    return spark.createDataFrame(packets, route.schema)


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from([0, 1, 2**62]), max_size=6), max_size=6))
def test_rle_round_trips_per_packet(lists):
    offsets = np.cumsum([0, *map(len, lists)])
    packets = encode_rle(np.array(sum(lists, []), np.int64), offsets)
    assert [
        decode_rle(packets.slice(i, 1)).tolist() for i in range(len(lists))
    ] == lists


@pytest.mark.parametrize("size, n_relays", [(8, 0), (64, 1), (256, 2)])
def test_row_count_is_linear_in_senders_and_element_order_is_preserved(
    spark, small_fan_out, size, n_relays
):
    route = ShuffleRoute.to(size, itemgetter("to"), ("to", "place"), ("sender",))
    positions = np.arange(2 * size)
    payload = {"to": positions % size, "place": positions}
    packets_df = make_packets_df(
        spark, route, [{**payload, "sender": np.full(2 * size, n)} for n in range(size)]
    )
    received = route.deliver(packets_df).toArrow()
    assert len(route.stops) == n_relays
    assert max(packets_df.count(), len(received)) <= FAN_OUT * size

    pair_counts = Counter()
    for i, shard in enumerate(received["shard"].to_pylist()):
        elements = route.read(received.slice(i, 1))
        assert (elements["place"].reshape(-1, 2) == [shard, shard + size]).all()
        assert (elements["sender"][::2] == elements["sender"][1::2]).all()
        pair_counts.update(
            (shard, sender) for sender in elements["sender"][::2].tolist()
        )
    assert len(pair_counts) == pair_counts.total() == size * size


def test_hot_key_is_partially_aggregated_across_relays(spark, small_fan_out, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    route = ShuffleRoute.to(64, itemgetter("key"), ("key", "counts"))
    sender_batches = [
        {"key": np.array([7, 7]), "counts": np.array([n, 1])} for n in range(200)
    ]
    received = route.read(
        route.deliver(
            make_packets_df(spark, route, sender_batches).repartition(4)
        ).toArrow()
    )
    assert received["key"].tolist() == [7] * 4
    assert received["counts"].sum() == sum(range(200)) + 200


def test_empty_input_returns_no_rows(spark, small_fan_out):
    route = ShuffleRoute.to(64, itemgetter("key"), ("key",), ("sender",))
    empty_batch = dict.fromkeys(["key", "sender"], np.zeros(0, np.int64))
    assert route.deliver(make_packets_df(spark, route, [empty_batch])).collect() == []
