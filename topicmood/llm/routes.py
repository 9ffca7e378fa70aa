"""Multi-hop shuffle of packed records to any number of shards, with bounded fan-out.

If every block of a corpus sent a packet to every shard, the shuffled row count would grow
quadratically with corpus size, and packets would shrink towards one element each. Instead, a sender
targets at most about `FAN_OUT` buckets of shards. Relay stages decode and merge a bucket's packets,
then repartition them into as many smaller buckets, until each bucket is a single shard. The rows
shuffled per hop are therefore linear in the data size, and the number of hops is logarithmic in the
number of shards.

Routing depends only on an element's values, so it is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicmood.llm.packets import (
    sum_by_key,
    encode_varints,
    encode_rle,
    argsort_by_shard,
    decode_varints,
    decode_rle,
)
from topicmood.llm.tasks import Batches, Columns, split_by_shard, map_batches
from topicmood.llm.words import GOLDEN_RATIO_64, slice_batches

FAN_OUT = 2**10
# A relay buffers packets until their first column reaches about this many bytes.
RELAY_BYTES = 2**21

# Equal-length arrays of non-negative integers, keyed by column name.
Elements = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle plan that routes each element to the `shard` returned by `address_of`.

    Elements from one `send` call with the same destination arrive together and in order, unless the
    last of `columns` is `counts`. In that case, relays sum the counts, grouped by all other columns.
    """

    address_of: Callable[[Elements], np.ndarray]
    columns: tuple[str, ...]
    # Additional run-length encoded columns, such as sender IDs.
    tags: tuple[str, ...]
    # Number of buckets at each relay stage.
    stops: tuple[int, ...]

    @classmethod
    def to(
        cls,
        n_addresses: int,
        address_of: Callable[[Elements], np.ndarray],
        columns: tuple[str, ...],
        tags: tuple[str, ...] = (),
    ) -> ShuffleRoute:
        """Build the route with the fewest hops, using the same fan-out at each hop."""
        n_hops = next(n for n in count(1) if FAN_OUT**n >= n_addresses)
        fan_out = ceil(n_addresses ** (1 / n_hops))
        return cls(
            address_of, columns, tags, tuple(fan_out**hop for hop in range(1, n_hops))
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            ["shard bigint", *(f"{name} binary" for name in self.columns + self.tags)]
        )

    def send(self, elements: Elements, hop: int = 0) -> Columns:
        """Encode the elements as one row of packets per next-hop destination."""
        targets = self.address_of(elements)
        if hop < len(self.stops):
            targets = hash_bucket([targets], self.stops[hop])
        order = argsort_by_shard(targets)
        targets = targets[order]
        starts = np.flatnonzero(np.diff(targets, prepend=-1))
        bounds = np.append(starts, len(targets))
        packets = {
            name: encode_varints(elements[name][order], bounds) for name in self.columns
        }
        packets |= {
            name: encode_rle(elements[name][order], bounds) for name in self.tags
        }
        return {"shard": targets[starts], **packets}

    def deliver(self, packets_df: DataFrame) -> DataFrame:
        """Shuffle `send` output through the relays, so that `shard` is the final destination."""
        for hop in range(1, len(self.stops) + 1):
            relay = partial(self._relay, hop=hop, max_bytes=RELAY_BYTES)
            packets_df = map_batches(rebalance_by_shard(packets_df), relay, self.schema)
        return packets_df

    def read(self, rows: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
        """Decode the packets in `rows` into one concatenated array per column."""
        elements = {name: decode_varints(rows[name]) for name in self.columns}
        return elements | {name: decode_rle(rows[name]) for name in self.tags}

    def _relay(self, batches: Batches, hop: int, max_bytes: int) -> Iterator[Columns]:
        for _, shard_batches in split_by_shard(batches):
            for batch in slice_batches(shard_batches, max_bytes, self.columns[0]):
                elements = self.read(batch)
                if self.columns[-1] == "counts":
                    counts = elements.pop("counts")
                    totals = sum_by_key([*elements.values()], counts)
                    elements = dict(zip([*elements, "counts"], totals))
                yield self.send(elements, hop)


def rebalance_by_shard(rows: DataFrame) -> DataFrame:
    """Partition and sort rows by `shard`, allowing Spark to split a skewed shard across tasks."""
    return rows.hint("rebalance", "shard").sortWithinPartitions("shard")


def hash_bucket(columns: list[np.ndarray], n_buckets: int) -> np.ndarray:
    """Bucket elements by multiplicative hash. A multiple of `n_buckets` subdivides each bucket."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for values in columns:
        np.bitwise_xor(hashes, values, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= GOLDEN_RATIO_64
    return (hashes >> np.uint64(33)).view(np.int64) * n_buckets >> 31
