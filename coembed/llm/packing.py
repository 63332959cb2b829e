"""Pack training examples into sequences under multiple capacity constraints.

Each sequence has a limit on tokens, segments and loss tokens, which makes this a vector bin packing
problem. The dot-product heuristic (Panigrahy et al., 2011) fills one sequence at a time, always
choosing the piece whose demand vector has the largest dot product with the remaining capacity.

Examples are hash-partitioned into pools of about a thousand, which mixes the sources and makes the
result independent of the input partitioning. This is the only shuffle. It moves raw text, which is
smaller than its token ids; each pool is then tokenized and packed independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from coembed.llm.frames import Columns, iter_chunks, map_partitions, sanitize_text
from coembed.llm.tokens import ID_TYPE, Encoder, shared_encoder
from coembed.plans.limits import shuffle_partitions
from coembed.plans.skew import HotKeys

PIECE_FIELDS = (
    "start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, ids binary"
)
# Maximum number of candidate pieces in memory per task. A pool of long texts spans several batches.
PIECE_BATCH_SIZE = 4096
SEQUENCES_PER_BATCH = 256


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """A slice of one example's token ids. The first ``n_prompt`` are excluded from the loss."""

    pool: int
    doc_id: Any
    doc_tokens: int
    start: int
    n_prompt: int
    ids: np.ndarray

    @property
    def demand(self) -> SequenceLimits:
        """The sequence capacity this piece consumes."""
        return SequenceLimits(len(self.ids), 1, len(self.ids) - self.n_prompt)

    def cut(self, capacity: SequenceLimits) -> tuple[Piece, Piece]:
        """Split into the longest prefix that fits ``capacity`` and the remainder."""
        length = min(
            len(self.ids), capacity.tokens, self.n_prompt + capacity.loss_tokens
        )
        n_prompt = min(self.n_prompt, length)
        remainder = self._replace(
            start=self.start + length,
            n_prompt=self.n_prompt - n_prompt,
            ids=self.ids[length:],
        )
        return self._replace(n_prompt=n_prompt, ids=self.ids[:length]), remainder


def pack_examples(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_gap: int | None = None,
    pool_examples: int = 1024,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and pack into sequences, returning one row per piece.

    Each piece has a ``doc_id``, its ``start`` within the example's ``doc_tokens`` tokens, its
    ``length`` and ``ids``, a ``sequence_id`` and its ``offset`` in that sequence. The last
    ``loss_tokens`` ids contribute to the loss. Sequence ids are unique but not consecutive. Ties
    between pieces are broken by hash order.

    Null or empty text yields only ``eos_id``, and examples that exceed a limit are split. Each row
    is a separate example, including duplicates and rows with a null id. Other columns are ignored.

    Args:
        prompt: Column whose tokens are prepended to those of ``text`` and excluded from the loss.
        max_gap: If a sequence would have more unused tokens than this, an example is split to fill
            the gap. By default, an example that fits in a sequence is never split.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pieces = _tokenize_into_pieces(batches, get_encoder(), eos_id, limits)
        for _, pool in groupby(pieces, attrgetter("pool")):
            piece_batches = batched(pool, PIECE_BATCH_SIZE)
            sequences = (
                seq
                for batch in piece_batches
                for seq in pack_sequences(batch, limits, max_gap)
            )
            yield from map(
                _sequences_to_columns,
                batched(enumerate(sequences), SEQUENCES_PER_BATCH),
            )

    examples = docs.select(
        "doc_id", sanitize_text(prompt) if prompt else lit(""), sanitize_text()
    )
    examples = examples.toDF("doc_id", "prompt", "text")
    schema = (
        f"doc_id {examples.schema['doc_id'].dataType.simpleString()}, {PIECE_FIELDS}"
    )
    return map_partitions(
        _partition_into_pools(examples, pool_examples), pack_partition, schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_to: int = 0, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and their ``segments``.

    The ids are padded to length ``pad_to`` unless their length is already a power of two.
    """
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, length, loss_tokens, ids))) AS pieces"
    )
    ids = "aggregate(pieces.ids, X'', (done, next) -> concat(done, next))"
    n_bytes = (
        f"{ID_TYPE.itemsize} * int(if(bit_count(n) = 1, n, greatest(n, {pad_to})))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(expr(sorted_pieces), F.sum("length").alias("n"))
        .selectExpr(
            "sequence_id",
            f"rpad({ids}, {n_bytes}, X'{np.array(pad_id, ID_TYPE).tobytes().hex()}') AS ids",
            "transform(pieces, p -> struct(p.offset, p.length, p.loss_tokens)) AS segments",
        )
    )


def pack_sequences(
    pieces: Sequence[Piece], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[Piece]]:
    """Pack pieces using the dot-product heuristic. Each piece must fit within ``limits``."""
    pieces, capacity = list(pieces), np.array(limits, float)
    demands = np.array([piece.demand for piece in pieces], float).T.copy()
    # Normalize demand and free capacity by each limit, and give scarcer resources more weight.
    weights = demands.sum(axis=1) / capacity**3
    is_pending = np.ones(len(pieces), bool)
    while is_pending.any():
        sequence, free_capacity = [], capacity.copy()
        while (
            fits := is_pending & (demands <= free_capacity[:, None]).all(axis=0)
        ).any():
            best = np.where(fits, (weights * free_capacity) @ demands, -1).argmax()
            sequence.append(pieces[best])
            is_pending[best] = False
            free_capacity -= demands[:, best]
        remaining = SequenceLimits(*map(int, free_capacity))
        if max_gap is not None and remaining.segments:
            tokens, _, loss_tokens = demands
            usable = (
                np.minimum(
                    remaining.tokens, tokens - loss_tokens + remaining.loss_tokens
                )
                * is_pending
            )
            if usable[best := usable.argmax()] > max_gap:
                head, pieces[best] = pieces[best].cut(remaining)
                sequence.append(head)
                demands[:, best] = pieces[best].demand
        yield sequence


def _partition_into_pools(examples: DataFrame, pool_examples: int) -> DataFrame:
    n_rows = examples.count()
    n_pools = max(1, math.ceil(n_rows / pool_examples))
    keyed = examples.selectExpr("*", "xxhash64(doc_id) AS id_hash")
    # Identical rows share a hash, so salt hot keys with the source partition id to reduce skew.
    marked = HotKeys.find(keyed, ["id_hash"], n_rows=n_rows).mark(
        keyed, "id_hash", "parts"
    )
    salted_hash = "xxhash64(id_hash, prompt, text, if(parts > 1, spark_partition_id(), 0)) AS draw"
    return (
        marked.selectExpr(*examples.columns, salted_hash)
        .selectExpr("*", f"int(pmod(draw, {n_pools})) AS pool")
        .repartitionById(min(n_pools, shuffle_partitions(examples)), "pool")
        .sortWithinPartitions("pool", "draw")
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    limits: SequenceLimits,
) -> Iterator[Piece]:
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    for chunk in iter_chunks(batches):
        prompts = encoder.encode(chunk["prompt"])
        texts = encoder.encode(chunk["text"])
        columns = chunk["pool"], chunk["doc_id"], prompts, texts
        for pool, doc_id, prompt, text in zip(
            *(column.to_pylist() for column in columns)
        ):
            ids = np.frombuffer(prompt + text + eos_bytes, ID_TYPE)
            remainder = Piece(
                pool, doc_id, len(ids), 0, len(prompt) // ID_TYPE.itemsize, ids
            )
            while len(remainder.ids):
                piece, remainder = remainder.cut(limits)
                yield piece


def _sequences_to_columns(sequences: Iterable[tuple[int, list[Piece]]]) -> Columns:
    rows = []
    for sequence_index, sequence in sequences:
        offset = 0
        for piece in sequence:
            length, _, loss_tokens = piece.demand
            rows.append(
                {
                    "doc_id": piece.doc_id,
                    "start": piece.start,
                    "length": length,
                    "loss_tokens": loss_tokens,
                    "doc_tokens": piece.doc_tokens,
                    "sequence_id": piece.pool << 32 | sequence_index,
                    "offset": offset,
                    "ids": piece.ids.tobytes(),
                }
            )
            offset += length
    return {name: [row[name] for row in rows] for name in rows[0]}
