"""A corpus as files of token ids, in compact blocks that can be decoded alone.

All ids of all documents form one line, in the order of the documents' keys. It is
cut between documents into ranges of about equal size, one per task, and these into
blocks of equal length wherever they end, so the same documents always give the same
blocks. The files are Parquet: a row holds a coded block and lists
the documents that lie in it. Spark's own writer commits them, so a lost or repeated
task leaves nothing behind, and any storage that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.llm.running import running_totals
from tremorlens.llm.scratch import stored
from tremorlens.llm.token_coder import BLOCK, SIDE_BY_SIDE, decode_blocks, encode_blocks
from tremorlens.llm.tokens import id_width, token_ids

END_ID = 1
# Ids that a task holds at a time (a range has at least so many), and the most tasks that write.
GROUP = BLOCK * SIDE_BY_SIDE
MOST_TASKS = 20_000

_DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]))
_FILES = ("first long, length long, documents array<struct<doc_id: bigint, start: bigint, n_tokens: bigint>>, "
          "block binary")


# A document's place in the order of all: has it a key, the key, and its row.
_PLACE = np.dtype([("keyed", "?"), ("key", "<i8"), ("row", "<i8")])


def _places(keys: pa.Array, rows: pa.Array) -> np.ndarray:
    found = np.empty(len(keys), _PLACE)
    found["keyed"] = keys.is_valid().to_numpy(zero_copy_only=False)
    found["key"] = keys.fill_null(0).to_numpy(zero_copy_only=False)
    found["row"] = rows.to_numpy(zero_copy_only=False)
    return found


def _range_of(begins: np.ndarray):
    """The number of the range that holds a document, given the first document of each."""
    def of(keys: pa.Array, rows: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(begins, _places(keys, rows), "right") - 1).astype(np.int32))
    return F.arrow_udf(of, "int")


def _coded(group: list[tuple], dtype: np.dtype, size: int) -> pa.RecordBatch:
    """The blocks of one group; ``group`` lists its documents (key, start, size, from, ids)."""
    line = np.frombuffer(b"".join(g[4] for g in group), dtype).astype("<u4")
    first = group[0][3]
    cuts = np.arange(0, len(line), size)
    blocks = [line[c:c + size] for c in cuts]
    begins = np.array([g[3] for g in group]) - first
    # A block's documents: from the one that its first id is in to the last that begins in it.
    lo = np.searchsorted(begins, cuts, "right") - 1
    hi = np.searchsorted(begins, np.minimum(cuts + size, len(line)), "left")
    listed = [[{"doc_id": k, "start": s, "n_tokens": n} for k, s, n, *_ in group[a:b]] for a, b in zip(lo, hi)]
    return pa.record_batch([pa.array(cuts + first), pa.array([len(b) for b in blocks], pa.int64()),
                            pa.array(listed, _DOCUMENTS), pa.array(encode_blocks(blocks), pa.binary())],
                           names=["first", "length", "documents", "block"])


def _writer(width: int, starts: np.ndarray, most: int, size: int):
    """Codes sorted documents, at most ``most`` ids at a time; ``starts`` lists the ids before each range."""
    dtype = np.dtype(f"<u{width}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, start, held, group = None, 0, 0, []
        for batch in batches:
            for part, key, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if part != number:
                    if group:
                        yield _coded(group, dtype, size)
                    number, start, held, group = part, int(starts[part]), 0, []
                at = 0
                while at < n:
                    end = min(n, at + most - held)
                    group.append((key, start, n, start + at, ids[at * width:end * width]))
                    at, held = end, held + end - at
                    if held == most:
                        yield _coded(group, dtype, size)
                        held, group = 0, []
                start += n
        if group:
            yield _coded(group, dtype, size)
    return write


def coded_blocks(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> DataFrame:
    """The rows of the files that :func:`write_tokens` writes."""
    width = id_width(tokenizer)
    tokens = stored(docs.select(F.col(key).cast("long").alias("key"), F.monotonically_increasing_id().alias("row"),
                                token_ids(F.col(text), tokenizer, end_id).alias("ids"))
                    .withColumn("n", F.expr(f"length(ids) div {width}").cast("long")), "tokens", compression="zstd")
    before = running_totals(tokens.select("key", "row", "n"), [F.col("key").asc_nulls_first(), F.col("row")],
                            {"start": "n"})
    size = max(GROUP, (tokens.agg(F.sum("n")).first()[0] or 0) // MOST_TASKS)
    # The first document of each range: three numbers per task. The ids themselves are sent once.
    ranges = before.groupBy(F.expr(f"start div {size}")).agg(
        F.min_by(F.struct("key", "row", "start"), "start").alias("first")).select("first.*").orderBy("start").collect()
    begins = _places(*(pa.array([r[c] for r in ranges], pa.int64()) for c in ("key", "row")))
    write = _writer(width, np.array([r["start"] for r in ranges], np.int64), GROUP, BLOCK)
    return (tokens.withColumn("range", _range_of(begins)("key", "row"))
            .repartitionById(max(1, len(ranges)), F.col("range"))
            .sortWithinPartitions("range", F.col("key").asc_nulls_first(), "row").select("range", "key", "n", "ids")
            .mapInArrow(write, _FILES))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID) -> None:
    """Write the token ids of all documents below ``folder``, which must be new.

    ``tokenizer`` is the JSON text of a tokenizer file. Documents are put in order of
    ``key`` (a whole number; null first) and end with ``end_id``, so an empty or null text has one
    id. Repeated rows and keys are written like any others; an empty table gives no blocks.
    """
    coded_blocks(docs, tokenizer, key, text, end_id).write.parquet(folder)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SIDE_BY_SIDE):
            some = batch.slice(at, SIDE_BY_SIDE)
            first, listed, coded = (some.column(c).to_pylist() for c in range(3))
            rows = []
            for begin, documents, ids in zip(first, listed, decode_blocks(coded)):
                for d in documents:
                    own = ids[max(0, d["start"] - begin):d["start"] + d["n_tokens"] - begin]
                    rows.append((*d.values(), max(begin, d["start"]), own.tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows), types)],
                                  names=["doc_id", "start", "n_tokens", "from", "ids"])


def read_tokens(spark: SparkSession, folder: str, value: Callable[[Column], Column] = lambda ids: ids) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Ids are little-endian unsigned 32-bit numbers. Pass ``value`` to get a function of
    them instead: then only documents that lie in several blocks are sent between
    tasks. A damaged block raises an error.
    """
    pieces = spark.read.schema(_FILES).parquet(folder).select("first", "documents", "block").mapInArrow(
        _reader, "doc_id long, start long, n_tokens long, from long, ids binary")
    whole = F.length("ids") == F.col("n_tokens") * 4
    found = pieces.groupBy("start", "n_tokens", "doc_id").agg(
        F.max(F.when(whole, value(F.col("ids")))).alias("whole"),
        F.sort_array(F.collect_list(F.when(~whole, F.struct("from", "ids")))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return found.select("doc_id", "start", "n_tokens",
                        F.when(F.size("parts") > 0, value(joined)).otherwise(F.col("whole")).alias("ids"))
