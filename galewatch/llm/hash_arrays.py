"""Sharded hash-to-count lookup tables, stored as sorted arrays that workers memory-map."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galewatch.llm.arrays import (
    lengths_to_offsets,
    argsort_groups,
    group_indices_by_label,
)
from galewatch.llm.batches import SLICE_BYTES, Columns, to_record_batch, map_slices
from galewatch.llm.corpus import count_text_bytes
from galewatch.llm.shards import PACKED_BLOCK_SCHEMA, Records, Sharding, pack, unpack
from galewatch.storage import files
from galewatch.storage.workspace import (
    Stager,
    as_schema,
    create_local_dataframe,
    scratch,
    stage_table,
)

# Returns a matrix with one column of values per hash. Missing hashes get zeros.
HashLookup = Callable[[np.ndarray], np.ndarray]

# Session config key and default for the maximum total size of the tables that each worker memory-maps in full.
MAX_MAPPED_BYTES_KEY = "spark.galewatch.llm.maxMappedBytes"
_DEFAULT_MAX_MAPPED_BYTES = 16 * 2**30

_HASHES_PER_SLOT = 16
_TEXT_BYTES_PER_HASH = 6
_PACKED_BLOCK_ARROW_SCHEMA = pa.schema([("shard", pa.int32()), ("parcel", pa.binary())])


class HashTableShard(NamedTuple):
    """A hash table shard. A hash's leading bits select a slot, which holds an offset into the sorted ``tails``.

    Distinct combinations of counts are few, so they are dictionary-encoded with one code per hash (Pauls and
    Klein, 2011). With 32-bit tails, the false positive rate is about 1 in 300 million.
    """

    slots: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    combinations: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        values: Sequence[np.ndarray],
        tail_type: type = np.uint64,
    ) -> HashTableShard:
        groups = argsort_groups(values)
        codes = np.empty(len(hashes), np.min_scalar_type(groups.n_rows))
        codes[groups.values] = groups.owners() + 1
        combinations = np.concatenate(
            [
                np.append(0, column[groups.values[groups.offsets[:-1]]])
                for column in values
            ]
        )
        order = np.argsort(hashes)
        n_slots = 2 << (len(hashes) // (2 * _HASHES_PER_SLOT)).bit_length()
        slots, tails = _split_hashes(hashes[order], n_slots, np.dtype(tail_type))
        offsets = lengths_to_offsets(np.bincount(slots, minlength=n_slots)).astype(
            np.int32
        )
        return cls(offsets, tails, codes[order], combinations)

    @classmethod
    def read(cls, source: pa.NativeFile | pa.Buffer) -> HashTableShard:
        """Read a shard as zero-copy views of the arrays in ``source``."""
        return cls(
            *(
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            )
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard in the Arrow IPC file format."""
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in self],
            self._fields,
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def find(self, hashes: np.ndarray, n_values: int) -> np.ndarray:
        """Look up hashes using a vectorized binary search within their slots."""
        if not len(self.tails):
            return np.zeros((n_values, len(hashes)), np.int64)
        slots, tails = _split_hashes(hashes, len(self.slots) - 1, self.tails.dtype)
        pos = self.slots[slots].astype(np.int64)
        end = self.slots[slots + 1]
        for bit in reversed(range(int((end - pos).max(initial=0)).bit_length())):
            probe = pos + (2**bit - 1)
            pos += (
                (probe < end) & (self.tails.take(probe, mode="clip") < tails)
            ) * 2**bit
        is_present = (pos < end) & (self.tails.take(pos, mode="clip") == tails)
        return self.combinations.reshape(n_values, -1).take(
            self.codes.take(pos, mode="clip") * is_present, axis=1
        )


class ShardResult(NamedTuple):
    """A built shard, statistics to sum across shards, and packed blocks used to build the next table."""

    arrays: HashTableShard
    figures: Sequence[int]
    onward: Columns = ((), ())


@dataclass(frozen=True)
class HashTable:
    """A sharded hash table, stored as one file per shard on a mounted file system, or else one Parquet row per shard."""

    folder: str
    sharding: Sharding
    n_values: int
    n_bytes: int = 0

    @property
    def is_mounted(self) -> bool:
        return urlparse(self.folder).scheme == "file"

    def fill(
        self,
        input_blocks: DataFrame,
        n_columns: int,
        build_shard: Callable[[int, Records], ShardResult],
        stage: Stager,
        n_passes: int = 1,
    ) -> tuple[HashTable, list[int], DataFrame]:
        """Build and write every shard, including empty ones, from records with ``n_columns`` columns.

        Returns the populated table, the summed statistics and the staged blocks for the next table. Staged
        input can be processed in several passes, so that only part of it is duplicated on disk as shuffle data.
        """
        spark = input_blocks.sparkSession
        table = replace(self, folder=files.qualify_path(spark, self.folder))
        empty_block = F.lit(pack([np.empty(0, np.int64)] * n_columns))
        blocks = input_blocks.union(
            spark.range(self.sharding.n_shards).select(
                F.col("id").cast("int"), empty_block
            )
        )

        def store_shard(shard: int, records: Records) -> Columns:
            arrays, stats, (target_shards, next_blocks) = build_shard(shard, records)
            payload = arrays.to_bytes()
            stats = [len(payload), *map(int, stats)]
            if table.is_mounted:
                _write_atomic(table._file(shard), payload)
            return [
                [shard, *target_shards],
                [None if table.is_mounted else payload, *next_blocks],
                [stats] + [None] * len(next_blocks),
            ]

        pass_inputs = (
            blocks.where(F.col("shard") % n_passes == i) for i in range(n_passes)
        )
        results = (
            self.sharding.reduce(
                df, store_shard, f"{PACKED_BLOCK_SCHEMA}, figures array<bigint>"
            )
            for df in pass_inputs
        )
        staged = reduce(DataFrame.union, map(stage, results))
        shards = staged.where("figures is not null")
        shards.select("shard", F.col("parcel").alias("image")).write.parquet(
            table._listing()
        )
        sums = (
            shards.select(F.posexplode("figures"))
            .groupBy("pos")
            .agg(F.sum("col"))
            .collect()
        )
        n_bytes, *stats = (total for _, total in sorted(sums))
        return (
            replace(table, n_bytes=n_bytes),
            stats,
            staged.where("figures is null").drop("figures"),
        )

    def finder(self) -> HashLookup:
        """Within a task, memory-map all shards of a mounted table and return a lookup function. Pages load on demand."""
        shards = [self._map(shard) for shard in range(self.sharding.n_shards)]

        def lookup(hashes: np.ndarray) -> np.ndarray:
            values = np.empty((self.n_values, len(hashes)), np.int64)
            for shard, indices in group_indices_by_label(
                self.sharding.shard_of(hashes)
            ).items():
                values[:, indices] = shards[shard].find(hashes[indices], self.n_values)
            return values

        return lookup

    def ask(self, hashes: np.ndarray, requester_id: int) -> Columns:
        """Within a task, build packed lookup requests for the distinct ``hashes``."""
        hashes = np.unique(hashes)
        return self.sharding.scatter(
            self.sharding.shard_of(hashes), [np.full(len(hashes), requester_id), hashes]
        )

    def answer(self, requests: DataFrame, requester_sharding: Sharding) -> DataFrame:
        """Resolve requests from ``ask`` into packed responses for ``answered``. Each task opens one shard at a time."""

        def resolve_requests(key, shard_requests, shard_rows):
            if not len(shard_requests):
                return _PACKED_BLOCK_ARROW_SCHEMA.empty_table()
            shard = (
                self._map(key[0].as_py())
                if self.is_mounted
                else HashTableShard.read(shard_rows["image"][0].as_buffer())
            )
            requester_ids, hashes = unpack(shard_requests["parcel"])
            responses = requester_sharding.scatter(
                requester_ids,
                [hashes, *shard.find(hashes.view(np.uint64), self.n_values)],
            )
            return pa.table(list(responses), schema=_PACKED_BLOCK_ARROW_SCHEMA)

        shards = self.sharding.by_shard(
            requests.sparkSession.read.parquet(self._listing())
        )
        return (
            self.sharding.by_shard(self.sharding.relayed(requests))
            .cogroup(shards)
            .applyInArrow(resolve_requests, PACKED_BLOCK_SCHEMA)
        )

    def answered(self, responses: pa.ChunkedArray) -> HashLookup:
        """Within a task, build a lookup function from the responses to its requests."""
        hashes, *values = unpack(responses)
        local_shard = HashTableShard.of(hashes.view(np.uint64), values)
        return lambda query_hashes: local_shard.find(query_hashes, self.n_values)

    def _listing(self) -> str:
        return f"{unquote(self.folder)}/shards"

    def _file(self, shard: int) -> Path:
        return Path(unquote(urlparse(self.folder).path), f"{shard}.arrow")

    def _map(self, shard: int) -> HashTableShard:
        with pa.memory_map(str(self._file(shard))) as mapped:
            return HashTableShard.read(mapped)


def map_with_lookups(
    df: DataFrame,
    tables: Sequence[HashTable],
    get_hashes: Callable[[pa.Array, Sequence[HashLookup]], np.ndarray],
    compute: Callable[[pa.RecordBatch, Sequence[HashLookup]], Columns],
    schema: StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to batches of rows with a ``text`` column, passing it one lookup function per table.

    Mounted tables within the size limit are memory-mapped in full, which avoids a shuffle. Otherwise rows are
    partitioned into blocks that send lookup requests to the shards, one table at a time. ``get_hashes`` returns
    the hashes (at least one) that a batch of texts needs from a table, given the lookups for the preceding tables.
    """
    max_mapped_bytes = int(
        df.sparkSession.conf.get(MAX_MAPPED_BYTES_KEY, str(_DEFAULT_MAX_MAPPED_BYTES))
    )
    if (
        not all(table.is_mounted for table in tables)
        or sum(table.n_bytes for table in tables) > max_mapped_bytes
    ):
        return _map_with_shuffle_lookups(df, tables, get_hashes, compute, schema)
    lookups = []

    def compute_with_mmap(batch: pa.RecordBatch) -> Columns:
        if not lookups:
            lookups.extend(table.finder() for table in tables)
        return compute(batch, lookups)

    return map_slices(df, compute_with_mmap, schema, n_bytes=slice_bytes)


def _map_with_shuffle_lookups(
    df: DataFrame,
    tables: Sequence[HashTable],
    get_hashes: Callable,
    compute: Callable,
    schema: StructType,
) -> DataFrame:
    spark = df.sparkSession
    sharding = Sharding.for_records(spark, count_text_bytes(df) // _TEXT_BYTES_PER_HASH)

    def map_blocks(
        responses: DataFrame, n_resolved: int, func: Callable, output_schema: StructType
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(output_schema)

        def process_block(key, block, block_responses):
            table_responses = (
                block_responses["parcel"].filter(pc.equal(block_responses["table"], i))
                for i in range(n_resolved)
            )
            lookups = list(map(HashTable.answered, tables, table_responses))
            (batch,) = block.combine_chunks().to_batches()
            return pa.table(
                to_record_batch(func(key[0].as_py(), batch, lookups), arrow_schema)
            )

        return (
            sharding.by_shard(sharded_df)
            .cogroup(sharding.by_shard(responses))
            .applyInArrow(process_block, output_schema)
        )

    def build_requests(
        block_id: int, batch: pa.RecordBatch, lookups: Sequence[HashLookup]
    ) -> Columns:
        return tables[len(lookups)].ask(get_hashes(batch["text"], lookups), block_id)

    with scratch(spark) as stage:
        shard_col = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(sharding.n_shards)
        )
        sharded_df = stage(df.withColumn("shard", shard_col.cast("int")))
        responses = create_local_dataframe(
            spark, [], f"{PACKED_BLOCK_SCHEMA}, table int"
        )
        for i, table in enumerate(tables):
            requests = map_blocks(
                responses, i, build_requests, as_schema(PACKED_BLOCK_SCHEMA)
            )
            responses = responses.union(
                stage(
                    sharding.relayed(table.answer(requests, sharding)).withColumn(
                        "table", F.lit(i)
                    )
                )
            )
        return stage_table(
            map_blocks(
                responses,
                len(tables),
                lambda _, batch, lookups: compute(batch, lookups),
                schema,
            )
        )


def _split_hashes(
    hashes: np.ndarray, n_slots: int, tail_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    slot_bits = n_slots.bit_length() - 1
    tails = (hashes << slot_bits) >> (64 - 8 * tail_type.itemsize)
    return (hashes >> (64 - slot_bits)).view(np.int64), tails.astype(tail_type)


def _write_atomic(path: Path, content: bytes) -> None:
    """Write via a temporary file so ``path`` is never partially written. All attempts of a task write the same bytes."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_draft-{uuid.uuid4().hex}")
    temp_path.write_bytes(content)
    temp_path.replace(path)
