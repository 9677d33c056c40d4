"""Count high-cardinality keys (about one per word in the corpus) without shuffling a row per key.

Documents are shuffled once into blocks of a few megabytes. Each block sends its distinct keys to hash buckets, packed
as one array per bucket, and a cogroup returns the responses to the block in the same order. This exchange shuffles
neither document IDs nor positions, and even a hot key found in a third of all documents costs one entry per block.

Each block's rows are sorted before processing, so a recomputed task emits the same requests in the same order.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from benchlake.llm.corpus import Columns, arrow_schema, text_or_empty
from benchlake.llm.texts import Texts
from benchlake.session import get_shuffle_partitions

BLOCK_BYTES = 4 * 1024**2

# Counts are serialized as single bytes and saturate at this value, which means "255 or more".
SATURATED_COUNT = 255

_MESSAGE_SCHEMA = "topic string, block int, bucket int, payload binary, detail binary"

# Computes the responses to all requests in one bucket, and the offsets that delimit each response.
Responder = Callable[[Texts, Texts], tuple[np.ndarray, np.ndarray]]


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column whose element i holds the rows `offsets[i]:offsets[i + 1]`."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_bucket_runs(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct IDs in a sorted bucket array, and the offsets that delimit each run."""
    run_starts = np.flatnonzero(np.diff(buckets.astype(np.int64), prepend=-1))
    return buckets[run_starts], np.append(run_starts, len(buckets))


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Codes must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


@dataclass(frozen=True)
class Block:
    """The input to one task: a block of documents and the responses to its previous requests."""

    number: int
    blocks: int
    doc_ids: pa.ChunkedArray
    texts: Texts
    answers: pa.Table | None

    def requests(
        self, topic: str, buckets: np.ndarray, payload: pa.Array, detail: pa.Array
    ) -> Columns:
        """Build one request message per bucket."""
        return {
            "topic": pa.repeat(topic, len(buckets)),
            "block": np.full(len(buckets), self.number, np.int32),
            "bucket": buckets.astype(np.int32),
            "payload": payload,
            "detail": detail,
        }

    def note(self, topic: str, values: np.ndarray) -> Columns:
        """Build a pass-through message that is returned unchanged with the next responses."""
        return self.requests(
            topic,
            np.array([self.number]),
            pa.array([values.tobytes()]),
            pa.nulls(1, pa.binary()),
        )

    def answer(self, topic: str, dtype: np.dtype | type = np.uint8) -> np.ndarray:
        """Return the response payloads for `topic`, concatenated in bucket order."""
        responses = self.answers.filter(pc.equal(self.answers["topic"], topic)).sort_by(
            "bucket"
        )
        return np.frombuffer(Texts.of(responses["payload"]).data, dtype)


class HashCountRequest:
    """A request for the corpus-wide count of each of a block's 64-bit hashes.

    Without `routing_hashes`, half of each hash selects the bucket and the other half is the key: collisions inflate
    about one count in 10,000, and nothing is undercounted. With `routing_hashes`, a second hash selects the bucket
    and all 64 bits are compared, so the collision probability is below 10^-13. The number of buckets scales with
    the corpus, so both figures hold at any size.
    """

    def __init__(
        self,
        block: Block,
        topic: str,
        hashes: np.ndarray,
        routing_hashes: np.ndarray | None = None,
    ):
        self.block, self.topic = block, topic
        self.codes, distinct_hashes = pd.factorize(hashes)
        self.keys = (
            distinct_hashes.astype(np.uint32)
            if routing_hashes is None
            else distinct_hashes
        )
        bucket_hashes = (
            distinct_hashes
            if routing_hashes is None
            else routing_hashes[first_occurrence_mask(self.codes)]
        )
        self.buckets = ((bucket_hashes >> 32) * np.uint64(block.blocks) >> 32).astype(
            np.min_scalar_type(block.blocks)
        )
        self.order = np.argsort(self.buckets, kind="stable")

    def requests(self) -> Columns:
        """Build request messages containing the distinct keys and their counts within this block."""
        buckets, offsets = find_bucket_runs(self.buckets[self.order])
        counts = np.minimum(np.bincount(self.codes), SATURATED_COUNT).astype(np.uint8)
        return self.block.requests(
            self.topic,
            buckets,
            pack_binary_column(self.keys[self.order], offsets),
            pack_binary_column(counts[self.order], offsets),
        )

    def answers(self) -> np.ndarray:
        """Return the response for each hash, in input order."""
        responses = np.empty(len(self.keys), np.uint8)
        responses[self.order] = self.block.answer(self.topic)
        return responses[self.codes]


def sum_counts_by_key(keys: Texts, counts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the factorized code and total count (capped at `SATURATED_COUNT`) for each key sent to one bucket."""
    codes, _ = pd.factorize(
        np.frombuffer(keys.data, f"<u{len(keys.data) // len(counts.data)}")
    )
    totals = np.bincount(codes, weights=np.frombuffer(counts.data, np.uint8))
    return codes, np.minimum(totals, SATURATED_COUNT).astype(np.uint8)[codes]


def total_counts(keys: Texts, counts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Respond to `HashCountRequest` messages with each key's total count."""
    return sum_counts_by_key(keys, counts)[1], counts.offsets


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents partitioned by block, with the latest responses. All steps form one plan that shuffles text once."""

    rows: DataFrame
    blocks: int
    answers: DataFrame | None = None

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "BlockedCorpus":
        """Hash-partition `docs_df` (doc_id, text) into blocks of about `block_bytes` or less."""
        texts_df = docs_df.select(
            col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
        )
        total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            get_shuffle_partitions(docs_df.sparkSession),
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
        return cls(
            texts_df.withColumn("block", block_id).repartition("block"), num_blocks
        )

    def map(self, func: Callable[[Block], list[Columns]], schema_ddl: str) -> DataFrame:
        """Apply `func` to each block and return its output as a DataFrame with the given schema."""
        schema = arrow_schema(schema_ddl)
        num_blocks = self.blocks

        def process_block(rows: pa.Table, responses: pa.Table | None) -> pa.Table:
            rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            block = Block(
                rows["block"][0].as_py(),
                num_blocks,
                rows["doc_id"],
                Texts.of(rows["text"]),
                responses,
            )
            return pa.concat_tables(
                pa.table(dict(batch), schema) for batch in func(block)
            )

        if self.answers is None:
            return self.rows.groupBy("block").applyInArrow(
                lambda rows: process_block(rows, None), schema_ddl
            )
        return (
            self.rows.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(process_block, schema_ddl)
        )

    def ask(
        self,
        build_requests: Callable[[Block], list[Columns]],
        responders: Mapping[str, Responder],
    ) -> "BlockedCorpus":
        """Dispatch each block's requests to the responder for their topic, and return a corpus with the responses."""

        def respond(requests: pa.Table) -> pa.Table:
            responder = responders.get(requests["topic"][0].as_py())
            if responder is None:
                return requests
            requests = requests.sort_by("block")
            responses = pack_binary_column(
                *responder(Texts.of(requests["payload"]), Texts.of(requests["detail"]))
            )
            routing_keys = requests.select(["topic", "block", "bucket"])
            return routing_keys.append_column("payload", responses).append_column(
                "detail", pa.nulls(len(responses), pa.binary())
            )

        responses_df = (
            self.map(build_requests, _MESSAGE_SCHEMA)
            .groupBy("topic", "bucket")
            .applyInArrow(respond, _MESSAGE_SCHEMA)
        )
        return BlockedCorpus(self.rows, self.blocks, responses_df)
