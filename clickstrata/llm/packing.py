"""Packing examples into training sequences under token, segment and loss token limits.

This is vector bin packing using the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011). An example's demand vector is its token count, one segment and its loss token count. Each sequence is filled
greedily: of the examples that still fit, it takes the one whose demand has the largest weighted dot product with the
remaining capacity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, islice, starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from clickstrata.llm.batches import Columns, map_chunks, text_or_empty
from clickstrata.llm.tokens import ID_TYPE, TextEncoder
from clickstrata.sources.scratch import materialize

# Number of candidate pieces a task considers at a time, which bounds its memory and the cost of each selection.
POOL_PIECES = 2048

_ROWS_PER_BATCH = 1024
_SEQUENCE_NUMBER_BITS = 32


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    """A contiguous slice of an example's tokens, with its loss mask."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    @property
    def needs(self) -> tuple[int, int, int]:
        """The piece's demand vector: (tokens, segments, loss tokens)."""
        return len(self.ids), 1, np.count_nonzero(self.loss)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix within both limits and the remainder."""
        length = int(
            np.searchsorted(
                np.cumsum(self.loss[:max_tokens]), max_loss_tokens, side="right"
            )
        )
        head = self._replace(ids=self.ids[:length], loss=self.loss[:length])
        return head, self._replace(
            start=self.start + length, ids=self.ids[length:], loss=self.loss[length:]
        )


def _pack_pool(
    pool: list[Piece], limits: SequenceLimits, max_padding: int | None
) -> Iterator[list[Piece]]:
    """Pack all pieces into sequences, consuming `pool` in place."""
    capacity = np.array(astuple(limits), float)
    demands = np.array([piece.needs for piece in pool], float).T.copy()
    # Normalize demand and remaining capacity by each limit, and weight each dimension by the pool's mean demand.
    weights = demands.mean(axis=1) / capacity**3
    while pool:
        remaining, sequence = capacity.copy(), []
        while pool and remaining[0] and remaining[1]:
            pending_demands = demands[:, : len(pool)]
            fits = (pending_demands[0] <= remaining[0]) & (
                pending_demands[2] <= remaining[2]
            )
            scores = (weights * remaining) @ pending_demands
            if fits[best := (scores * fits).argmax()]:
                piece, pool[best], demands[:, best] = (
                    pool[best],
                    pool[-1],
                    pending_demands[:, -1],
                )
                pool.pop()
            elif (
                max_padding is not None and remaining[0] > max_padding and remaining[2]
            ):
                best = scores.argmax()
                piece, pool[best] = pool[best].cut(int(remaining[0]), int(remaining[2]))
                demands[:, best] = pool[best].needs
            else:
                break
            sequence.append(piece)
            remaining -= piece.needs
        yield sequence


def pack_sequences(
    examples: Iterable[Piece],
    limits: SequenceLimits,
    max_padding: int | None = None,
    pool_pieces: int = POOL_PIECES,
) -> Iterator[list[Piece]]:
    """Pack a stream of examples into sequences. Each pool's last, partial sequence is carried over to the next pool."""

    def split_oversized_examples() -> Iterator[Piece]:
        for remainder in examples:
            while (
                len(remainder.ids) > limits.tokens
                or remainder.needs[2] > limits.loss_tokens
            ):
                head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                yield head
            yield remainder

    pieces, carryover = split_oversized_examples(), []
    while new_pieces := list(islice(pieces, pool_pieces)):
        *completed, carryover = _pack_pool(carryover + new_pieces, limits, max_padding)
        yield from completed
    if carryover:
        yield carryover


def _split_by_loss_spans(
    text: str, loss_spans: list[dict] | None
) -> list[tuple[str, bool]]:
    """Split the text at loss span boundaries, and flag the fragments that count toward the loss."""
    fragments, offset = [], 0
    for start, end in sorted(
        (span["start"] or 0, span["end"] or 0) for span in loss_spans or () if span
    ):
        if end > (start := max(start, offset)):
            fragments += [(text[offset:start], False), (text[start:end], True)]
            offset = end
    return [*fragments, (text[offset:], loss_spans is None)]


def _tokenize(
    encoder: TextEncoder, end_id: int, texts: list[str], doc_ids: list, loss_spans: list
) -> Iterator[Piece]:
    """Tokenize each text, encoding its fragments separately so that no token crosses a loss span boundary."""
    fragments_by_text = list(map(_split_by_loss_spans, texts, loss_spans))
    encoded = iter(
        encoder.encode(
            [fragment for fragments in fragments_by_text for fragment, _ in fragments]
        )
    )
    for doc_id, fragments in zip(doc_ids, fragments_by_text):
        token_arrays = [*islice(encoded, len(fragments)), np.array([end_id], ID_TYPE)]
        loss_mask = np.repeat(
            [has_loss for _, has_loss in (*fragments, fragments[-1])],
            list(map(len, token_arrays)),
        )
        yield Piece(doc_id, len(loss_mask), 0, np.concatenate(token_arrays), loss_mask)


def _piece_rows(sequence_id: int, sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        length, _, loss_tokens = piece.needs
        metadata = (
            sequence_id,
            offset,
            piece.doc_id,
            piece.start,
            length,
            loss_tokens,
            piece.doc_tokens,
        )
        yield *metadata, piece.ids.tobytes(), piece.loss.tobytes()
        offset += length


def _training_rows(
    length: int, pad_id: int, sequence_id: int, sequence: list[Piece]
) -> Iterator[tuple]:
    ids = np.concatenate([piece.ids for piece in sequence])
    mask = np.concatenate([piece.loss for piece in sequence])
    padding = 0, 0 if len(ids).bit_count() == 1 else length - len(ids)
    padded = (
        np.pad(ids, padding, constant_values=pad_id).tobytes(),
        np.pad(mask, padding).tobytes(),
    )
    yield sequence_id, *padded, [len(piece.ids) for piece in sequence]


def _pack_partitions(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    loss_spans: str | None,
    max_padding: int | None,
    build_rows: Callable[[int, list[Piece]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Pack each partition independently, and convert each sequence and its id to rows with `build_rows`."""
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def pack_partition(chunks: Iterator[Columns]) -> Iterator[Columns]:
        if first_chunk := next(chunks, None):
            partition_id, chunks = first_chunk[3][0], chain([first_chunk], chunks)
            examples = chain.from_iterable(
                _tokenize(encoder.value, end_id, *chunk[:3]) for chunk in chunks
            )
            sequences = enumerate(
                pack_sequences(examples, limits, max_padding),
                partition_id << _SEQUENCE_NUMBER_BITS,
            )
            rows = chain.from_iterable(starmap(build_rows, sequences))
            while batch := list(islice(rows, _ROWS_PER_BATCH)):
                yield list(zip(*batch))

    spans = (
        col(loss_spans)
        if loss_spans
        else lit(None).cast("array<struct<start long, end long>>")
    )
    inputs = docs.select(text_or_empty(), "doc_id", spans, spark_partition_id()).toDF(
        "text", "id", "spans", "partition"
    )
    return map_chunks(inputs, pack_partition, schema)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_spans: str | None = None,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenize every `text`, append `end_id`, and assign each token to exactly one piece of one sequence.

    Returns one row per piece: `sequence_id` and the `offset` in that sequence; `doc_id` and the `start` in that
    document; `length`, `loss_tokens` and `doc_tokens`; `ids` as little-endian unsigned 32-bit integers; and `loss_mask`
    as one byte per token.

    `loss_spans` names a column of code-point spans, such as those from `chat.render_per_participant`. Only tokens in
    these spans count toward the loss; if the value is null or no column is given, all tokens do. An example is split if
    it exceeds a limit on its own. If `max_padding` is set, examples are also split to fill sequences that would
    otherwise have more than that many unused tokens.

    Each input partition is packed independently, so there is no shuffle and at most one sequence per partition is left
    incomplete. Null or empty text yields only `end_id`. Duplicate rows and rows with a null id are packed normally,
    ties go to the first piece in the pool, other columns are ignored, and empty input produces no pieces.
    """
    schema = (
        f"sequence_id long, offset long, doc_id {docs.select('doc_id').dtypes[0][1]}, start long,"
        " length long, loss_tokens long, doc_tokens long, ids binary, loss_mask binary"
    )
    return _pack_partitions(
        docs,
        tokenizer_path,
        end_id,
        limits,
        loss_spans,
        max_padding,
        _piece_rows,
        schema,
    )


def pack_training_rows(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_spans: str | None = None,
    max_padding: int | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Build the same rows as `pack` followed by `assemble_sequences`, inside the packing tasks to avoid a shuffle."""
    build_rows = partial(_training_rows, limits.tokens, pad_id)
    schema = (
        "sequence_id long, ids binary, loss_mask binary, segment_lengths array<long>"
    )
    return _pack_partitions(
        docs,
        tokenizer_path,
        end_id,
        limits,
        loss_spans,
        max_padding,
        build_rows,
        schema,
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SequenceLimits.tokens, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence from `pack`: `sequence_id`, `ids`, `loss_mask` and `segment_lengths`.

    A sequence is padded to `length` unless its own length is a power of two. Padding is masked out of the loss.

    The pieces are materialized before the shuffle. A task retried after executor loss may receive its rows in a
    different order and pack them differently, and sequences from the two attempts must not be mixed.
    """
    pieces = materialize(
        pieces.select("sequence_id", "offset", "length", "ids", "loss_mask")
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(length).cast("int")
    )

    def concat_and_pad(field: str, padding: bytes) -> Column:
        concatenated = aggregate(
            col("pieces")[field], lit(b""), lambda acc, piece: concat(acc, piece)
        )
        return rpad(concatenated, padded_length * len(padding), lit(padding)).alias(
            field
        )

    ids = concat_and_pad("ids", np.array(pad_id, ID_TYPE).tobytes())
    mask = concat_and_pad("loss_mask", b"\0")
    return sequences.select(
        "sequence_id", ids, mask, col("pieces")["length"].alias("segment_lengths")
    )
