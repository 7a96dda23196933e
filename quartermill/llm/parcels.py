"""Shuffle-join billions of integer keys using only a few bytes per key.

Each *block* of documents deduplicates its keys and sends them to *shards*, one packed message row
per shard. Shards reply in request order, so replies do not need to include the keys. Even a hot key
is sent only once per block, which avoids skew across shards.

With very many shards, each message would hold a single key and the message count would grow
quadratically with the data. A block's fan-out is therefore capped at a few hundred destinations.
Beyond that, as in a tree aggregation, *relays* merge many blocks' messages for a range of shards
and repartition them for the next hop.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quartermill.llm.arrays import mix64, pack, run_starts, unpack

MESSAGE_SCHEMA = "block bigint, shard bigint, data binary"
FAN_OUT = 256

_ARROW_SCHEMA = pa.schema(
    [("block", pa.int64()), ("shard", pa.int64()), ("data", pa.binary())]
)


class Route(NamedTuple):
    """A multi-hop routing plan from blocks to shards.

    Each destination covers `stride` shards, and each hop divides the stride by `divisor`.
    """

    stride: int
    divisor: int

    @classmethod
    def to(cls, n_shards: int, fan_out: int = FAN_OUT) -> "Route":
        """Build the route with the fewest hops and at most `fan_out` destinations per sender."""
        hops = max(math.ceil(math.log(n_shards, fan_out)), 1)
        divisor = math.ceil(n_shards ** (1 / hops))
        return cls(divisor ** (hops - 1), divisor)

    def send(
        self,
        block_id: int,
        shard_ids: np.ndarray,
        keys: np.ndarray,
        *values: np.ndarray,
    ) -> pa.Table:
        """Pack sorted keys and their values into one message per destination. Runs on executors."""
        destinations, order = self._sort(shard_ids)
        columns = (keys, *values, shard_ids) if self.stride > 1 else (keys, *values)
        group_starts = np.flatnonzero(run_starts(destinations))
        groups = (
            order[start:end] for start, end in pairwise([*group_starts, len(order)])
        )
        data = [pack_keyed(*(column[group] for column in columns)) for group in groups]
        return pa.table(
            [[block_id] * len(data), destinations[group_starts].tolist(), data],
            schema=_ARROW_SCHEMA,
        )

    def receive(
        self, replies: pa.Table, shard_ids: np.ndarray, dtype: type, n_rows: int = 1
    ) -> np.ndarray:
        """Unpack replies into one column per key, in the original key order. Runs on executors."""
        results = np.zeros((n_rows, len(shard_ids)), dtype)
        order = self._sort(shard_ids)[1]
        cursor = 0
        for data in replies.sort_by("shard")["data"]:
            part = unpack(data.as_py(), dtype, n_rows)
            results[:, order[cursor : (cursor := cursor + part.shape[1])]] = part
        if cursor != len(shard_ids):
            raise RuntimeError(
                f"Sent {len(shard_ids)} keys but got {cursor}: did the input change?"
            )
        return results

    def deliver(self, messages: DataFrame, n_values: int) -> GroupedData:
        """Route messages to their shards and group them by shard."""
        if self.stride == 1:
            return messages.groupBy("shard")
        return self._onward.deliver(
            self._forward(self._relays(messages), n_values), n_values
        )

    def ask(
        self,
        requests: DataFrame,
        n_values: int,
        handler: Callable[[GroupedData], DataFrame],
        dtype: type,
        n_rows: int = 1,
    ) -> GroupedData:
        """Apply `handler` to requests grouped by shard and return the replies grouped by block."""
        if self.stride == 1:
            return handler(requests.groupBy("shard")).groupBy("block")

        def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            if is_passthrough_message(received):
                return received.drop_columns("relay")
            keys, values, split_points = unpack_all(received, n_values + 1)
            order = np.argsort(keys, kind="stable")
            results = np.empty((n_rows, len(keys)), dtype)
            results[:, order] = self._onward.receive(
                replies, values[-1][order], dtype, n_rows
            )
            return reply(received, np.split(results, split_points, axis=1))

        relays = self._relays(requests)
        replies = self._onward.ask(
            self._forward(relays, n_values), n_values, handler, dtype, n_rows
        )
        relayed_replies = relays.cogroup(replies).applyInArrow(
            lambda received, replies: relay_replies(received.sort_by("block"), replies),
            MESSAGE_SCHEMA,
        )
        return relayed_replies.groupBy("block")

    @property
    def _onward(self) -> "Route":
        return self._replace(stride=self.stride // self.divisor)

    def _sort(self, shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' sorted destinations and the indices that sort them."""
        destinations = shard_ids.astype(np.int64) // self.stride
        min_dtype = np.min_scalar_type(destinations.max(initial=0))
        order = np.argsort(destinations.astype(min_dtype), kind="stable")
        return destinations[order], order

    def _relays(self, messages: DataFrame) -> GroupedData:
        """Group messages by relay, salting each destination with a hash of the block ID.

        A destination has as many relays as shards, so a relay handles as much data as a shard.
        """
        relay_id = F.col("shard") * self.stride + F.pmod(
            F.xxhash64("block"), F.lit(self.stride)
        )
        return (
            messages.withColumn("relay", relay_id).repartition("relay").groupBy("relay")
        )

    def _forward(self, relays: GroupedData, n_values: int) -> DataFrame:
        def forward_messages(received: pa.Table) -> pa.Table:
            if is_passthrough_message(received):
                return _ARROW_SCHEMA.empty_table()
            keys, values, _ = unpack_all(received.sort_by("block"), n_values + 1)
            order = np.argsort(keys, kind="stable")
            *values, shard_ids = values[:, order]
            return self._onward.send(
                received["relay"][0].as_py(), shard_ids, keys[order], *values
            )

        return relays.applyInArrow(forward_messages, MESSAGE_SCHEMA)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash-partition keys evenly across shards."""
    return (mix64(keys) % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def make_passthrough_message(block_id: int, data: bytes) -> pa.Table:
    """Build a message from a block to itself.

    It is marked by a negative shard ID, and the handler must return it unchanged.
    """
    return pa.table([[block_id], [-1 - block_id], [data]], schema=_ARROW_SCHEMA)


def is_passthrough_message(received: pa.Table) -> bool:
    """Return whether a shard received a passthrough message rather than keys."""
    return received["shard"][0].as_py() < 0


def pack_keyed(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode ascending keys and pack them with their integer values."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    return pack(np.stack([deltas, *values], dtype=np.uint64, casting="unsafe"))


def unpack_keyed(data: bytes, n_values: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Decode `pack_keyed` output into the keys and a value matrix with one column per key."""
    matrix = unpack(data, np.uint64, 1 + n_values)
    return np.cumsum(matrix[0]), matrix[1:].view(np.int64)


def unpack_each(
    messages: pa.Table, n_values: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the decoded keys and values of each message."""
    return (unpack_keyed(data.as_py(), n_values) for data in messages["data"])


def unpack_all(
    messages: pa.Table, n_values: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and values, and the split points between messages."""
    keys, values = zip(*unpack_each(messages, n_values))
    return (
        np.concatenate(keys),
        np.hstack(values),
        np.cumsum([len(part) for part in keys[:-1]]),
    )


def reply(messages: pa.Table, results: Iterable[np.ndarray]) -> pa.Table:
    """Build a reply to each message from a result array with one entry or column per key."""
    return pa.table(
        [messages["block"], messages["shard"], list(map(pack, results))],
        schema=_ARROW_SCHEMA,
    )
