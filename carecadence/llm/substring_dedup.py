"""Substring dedup: passages that already stand in an earlier document are cut out.

A window is a run of 13 words.  Its Rabin-Karp hash is counted over the whole corpus, and a
window that also starts in a document with a smaller id is repeated; overlapping repeated
windows merge into one interval of words to remove.

Documents are dealt into chunks, each an unbroken range of ids, so "earlier document" becomes
"earlier chunk", or an earlier document of the same chunk.  A chunk sends each of its hashes
once, however often the passage stands in it, sorted and packed by ranges of hashes.  What
meets in one task is therefore at most one hash per chunk, even for a passage that a third
of all documents share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from carecadence.llm import words as W
from carecadence.llm.ranges import free_name, text_bytes, with_range

WINDOW_WORDS = 13
#: Text per chunk of documents, and per range of hashes.
CHUNK_BYTES = 8 << 20

RESULTS = ["n_words", "n_removed", "removed_spans"]
_SPANS = ArrayType(StructType([StructField("first_word", IntegerType()), StructField("end_word", IntegerType())]))


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes, highest bytes first: equal high bytes stand together and compress well."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[W.Words]]:
    """Hash and text number of every window of many texts, and the words of each block."""
    hashes, texts, found = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
    for a, b in W.blocks(offsets):
        block = W.find_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        starts = block.windows(WINDOW_WORDS)
        hashes.append(W.rolling(block.hashes(), starts, starts + WINDOW_WORDS))
        texts.append(block.text_of_word[starts] + a)
        found.append(block)
    return np.concatenate(hashes), np.concatenate(texts), found


def _after_first(hashes: np.ndarray, rank: np.ndarray, earlier: np.ndarray | None = None) -> np.ndarray:
    """Which hashes also occur with a smaller rank, or are among the ``earlier`` ones of them."""
    order = np.argsort(hashes)
    ordered, ranks = hashes[order], rank[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    ordered = ordered[fresh]
    least = np.minimum.reduceat(ranks, np.flatnonzero(fresh)) if len(ranks) else ranks
    if earlier is not None:
        least[np.searchsorted(ordered, earlier)] = -1
    out = np.zeros(len(order), dtype=bool)
    out[order] = ranks > least[np.cumsum(fresh, dtype=np.int32) - 1]
    return out


def _cut(block: W.Words, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], pa.Array]:
    """Removes the words of repeated windows; returns the new texts, counts and intervals."""
    n = len(block.starts)
    gone = W.cover(block.windows(WINDOW_WORDS)[repeated], WINDOW_WORDS, n)
    steps = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
    # Intervals end with their text; a window never crosses from one text to the next.
    inner = block.first[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    inner = np.unique(inner[gone[inner] & gone[inner - 1]]) if n else inner[:0]
    firsts = np.sort(np.concatenate([np.flatnonzero(steps == 1), inner]))
    ends = np.sort(np.concatenate([np.flatnonzero(steps == -1), inner]))
    text = np.searchsorted(block.first, firsts, side="right") - 1
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(block.first))), pa.int32()),
        pa.StructArray.from_arrays(
            [pa.array(x - block.first[text], pa.int32()) for x in (firsts, ends)], ["first_word", "end_word"]
        ),
    )
    # A removed word goes with the white space up to the next word of its text.
    start, stop = block.starts[firsts], np.append(block.starts, len(block.data))[ends]
    stop = np.minimum(stop, block.offsets[text + 1])
    lengths = np.diff(np.column_stack([start, stop]).ravel(), prepend=0, append=len(block.data))
    keep = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    before = np.append(0, np.cumsum(stop - start))[np.searchsorted(stop, block.offsets, side="right")]
    return block.data[keep], block.offsets - before, [np.diff(block.first), W.sum_by(gone, block.first)], spans


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """``docs`` without the words that a document with a smaller id already says.

    Adds n_words (before), n_removed and removed_spans (half-open intervals of word numbers);
    input columns of these names are replaced.  A removed word takes the white space behind
    it along; all else stays byte for byte, so a text without repeats is unchanged.  Rows
    that share a doc_id don't count as earlier than each other, and rows without one come
    after all others.  Null texts stay null and have no words.

    Windows are compared by 64-bit hashes: among n windows, about n**2 / 2**65 pairs of
    different ones are taken for equal.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() in RESULTS))
    chunk = free_name(docs, "chunk")
    parts = 1 + text_bytes(docs, text) // chunk_bytes
    chunked = with_range(docs, doc_id, parts, chunk)
    # Rows without a doc_id are spread over chunks that all count as the last.
    last = parts + 1
    spread = F.lit(last) + F.pmod(F.xxhash64(text), F.lit(parts)).cast("int")
    chunked = chunked.withColumn(chunk, F.when(F.col(doc_id).isNull(), spread).otherwise(F.col(chunk)))
    width = (1 << 64) // parts + 1

    def send(rows: pa.Table) -> pa.Table:
        hashes = W.distinct(_windows(*W.utf8(rows[text]))[0])
        limits = np.array([min(i * width, (1 << 64) - 1) for i in range(1, parts)], dtype=np.uint64)
        groups = np.split(hashes, np.searchsorted(hashes, limits))
        filled = [i for i, group in enumerate(groups) if len(group)]
        return pa.table(
            {
                "range": pa.array(filled, pa.int32()),
                "chunk": pa.array([rows[chunk][0].as_py()] * len(filled), pa.int32()),
                "hashes": pa.array([_pack(groups[i]) for i in filled], pa.binary()),
            }
        )

    def answer(rows: pa.Table) -> pa.Table:
        """For each chunk, those of its hashes that an earlier chunk has too."""
        groups = [_unpack(x) for x in rows["hashes"].to_pylist()]
        chunks = rows["chunk"].to_numpy()
        owner = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        hashes = np.concatenate(groups)
        again = _after_first(hashes, np.minimum(chunks, last)[owner])
        counts = np.bincount(owner[again], minlength=len(groups))
        found = np.split(hashes[again], np.cumsum(counts)[:-1])
        filled = np.flatnonzero(counts)
        return pa.table(
            {
                "chunk": pa.array(chunks[filled], pa.int32()),
                "hashes": pa.array([_pack(found[i]) for i in filled], pa.binary()),
            }
        )

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = W.utf8(rows[text])
        hashes, texts, blocks = _windows(data, offsets)
        rank = pc.rank(rows[doc_id], sort_keys="ascending", null_placement="at_end", tiebreaker="min")
        earlier = np.concatenate([hashes[:0], *map(_unpack, answers["hashes"].to_pylist())])
        repeated = _after_first(hashes, rank.to_numpy().astype(np.int32)[texts], earlier)
        kept, words, removed, spans, done = [], [], [], [], 0
        for block in blocks:
            n = len(block.windows(WINDOW_WORDS))
            new, starts, (total, gone), intervals = _cut(block, repeated[done : done + n])
            done += n
            kept.append(W.strings(new, starts))
            words.append(total)
            removed.append(gone)
            spans.append(intervals)
        cut = pa.concat_arrays(kept)
        if rows[text].null_count:
            cut = pc.if_else(rows[text].combine_chunks().is_valid(), cut, pa.scalar(None, pa.string()))
        out = rows.set_column(rows.column_names.index(text), text, cut).drop_columns([chunk])
        return (
            out.append_column("n_words", pa.array(np.concatenate(words), pa.int64()))
            .append_column("n_removed", pa.array(np.concatenate(removed), pa.int64()))
            .append_column("removed_spans", pa.concat_arrays(spans))
        )

    answers = (
        chunked.groupBy(chunk)
        .applyInArrow(send, "range int, chunk int, hashes binary")
        .groupBy("range")
        .applyInArrow(answer, "chunk int, hashes binary")
    )
    schema = StructType(
        [*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("removed_spans", _SPANS)]
    )
    return chunked.groupBy(chunk).cogroup(answers.groupBy("chunk")).applyInArrow(remove, schema)
