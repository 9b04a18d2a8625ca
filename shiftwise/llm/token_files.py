"""Token ids of a corpus in flat binary files, readable by memory mapping.

Each shard is three files of little-endian integers: `tokens` (unsigned, 16
bits if every id fits, else 32), `offsets` (64 bits: where each document
starts, and the end of the last one) and `documents` (64-bit document ids).
Shards follow ascending document ids; `base`, a running sum over the shards,
is the number of ids before a shard, so `base + offset` is a place in the
whole corpus.
"""

from __future__ import annotations

import json
import sys
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftwise.llm.text_arrays import mixed, slices, span_hasher
from shiftwise.session import scratch_dir

#: Pieces whose ids a worker remembers at most, in about 60 MB.
REMEMBERED = 2_000_000
#: Stands for a missing document id, which sorts first.
NO_ID = np.iinfo(np.int64).min

SHARD = "shard int, path string, n_documents long, n_tokens long"


@cache
def characters() -> tuple[np.ndarray, np.ndarray]:
    """Of each code point: its kind (0 white space, 1 letter, 2 number, 3 other) and a random number."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    kinds = np.full(len(codes), 3, np.uint8)
    for code in range(len(codes)):
        kinds[code] = {"L": 1, "N": 2}.get(unicodedata.category(chr(code))[0], 3)
    kinds[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 0
    return kinds, mixed(codes + np.uint64(1))


def cut(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start, within which byte-level BPE merges bytes.

    A piece is a run of letters, of numbers or of other characters, with the
    one space before it; or the white space left over. After an apostrophe
    that stands alone, the endings of English contractions are pieces with it.
    """
    kinds = characters()[0][codes]
    edge = np.zeros(len(codes) + 1, bool)
    edge[bounds] = True
    begins = edge.copy()
    begins[1:-1] |= kinds[1:] != kinds[:-1]
    runs = np.flatnonzero(begins[:-1])
    ends = np.append(runs[1:], len(codes))

    followed = ends[(kinds[runs] == 0) & ~edge[ends]]
    begins[followed - 1] = True
    attached = followed[codes[followed - 1] == 0x20]
    begins[attached] = False

    quotes = np.flatnonzero((codes[:-1] == 0x27) & begins[:-2] & begins[1:-1] & ~edge[1:-1] & (kinds[1:] == 1))
    after = codes[quotes + 1]
    more = np.where(quotes + 2 < len(codes), codes[np.minimum(quotes + 2, len(codes) - 1)], 0)
    two = ((after == ord("r")) & (more == ord("e"))) | ((after == ord("v")) & (more == ord("e"))) \
        | ((after == ord("l")) & (more == ord("l")))
    one = np.isin(after, [ord(x) for x in "stmd"])
    two &= ~edge[quotes + 2]
    begins[quotes[one | two] + 1] = False
    begins[quotes[one] + 2] = True
    begins[quotes[two] + 3] = True
    return np.flatnonzero(begins[:-1])


class Encoder:
    """Encodes texts with a tokenizer, remembering the ids of pieces that recur.

    Byte-level BPE merges only within a piece, so the ids of a text are those
    of its pieces. Other tokenizers, and texts that hold an added token, are
    encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(definition)
        self.added = [x["content"] for x in parts.get("added_tokens") or []]
        splitter = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space") and not parts.get("normalizer")
            and parts["model"]["type"] == "BPE" and not parts["model"].get("dropout"))
        self.forget()

    def forget(self) -> None:
        """Start without known pieces: their hashes in order, and where the ids of each lie in `pool`."""
        self.known, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool = np.zeros(0, self.dtype)

    def remember(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces, whose `hashes` ascend."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int32, len(found))
        place = np.searchsorted(self.known, hashes)
        self.at = np.insert(self.at, place, len(self.pool) + np.cumsum(size, dtype=np.int64) - size)
        self.known, self.size = np.insert(self.known, place, hashes), np.insert(self.size, place, size)
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), self.dtype, size.sum())])

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        whole = [i for i, text in enumerate(texts) if not self.by_piece or any(token in text for token in self.added)]
        out = self.encode_pieces(texts) if len(whole) < len(texts) else [np.zeros(0, self.dtype)] * len(texts)
        for i, ids in zip(whole, self.encode_whole([texts[i] for i in whole])):
            out[i] = ids
        return out

    def encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        if len(joined) < 2:
            return self.encode_whole(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = cut(codes, bounds)
        ends = np.append(starts[1:], len(codes))
        hashes, first, place = np.unique(
            span_hasher(codes, characters()[1])(starts, ends), return_index=True, return_inverse=True)

        if len(self.known) > REMEMBERED:
            self.forget()
        near = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[near] != hashes)
        self.remember(hashes[new], [joined[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])

        # each piece's ids are copied from where they lie
        kinds = np.searchsorted(self.known, hashes)
        size, at = self.size[kinds][place], self.at[kinds][place]
        upto = np.concatenate([[0], np.cumsum(size)])
        tokens = self.pool[np.repeat(at - upto[:-1], size) + np.arange(upto[-1])]
        return np.split(tokens, upto[np.searchsorted(starts, bounds[1:-1])])


_encoders: dict[int, Encoder] = {}


def encoder_for(definition: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str | None = None, doc_id: str = "doc_id",
                 text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every text, append `end_id`, and write the shards under `folder`.

    Returns the shards: `shard`, `path`, `n_documents`, `n_tokens` and `base`.
    `folder` is a new folder that all executors reach, by default under
    `spark.checkpoint.dir`. A task that runs again writes files of its own
    name; only those of finished tasks are listed.

    A null text has no ids but the end id. Rows with a null id come first.
    Repeated ids and rows are all written, next to each other. An empty table
    gives no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = folder or scratch_dir(spark, "tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        end = np.array([end_id], encoder.dtype)
        store, root = fs.FileSystem.from_uri(folder)
        path = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        ids, ends = [], [np.zeros(1, np.int64)]
        parts = chain.from_iterable(slices(batch, "text") for batch in batches)
        if (first := next(parts, None)) is None:
            return
        store.create_dir(f"{root}/{path}", recursive=True)
        with store.open_output_stream(f"{root}/{path}/tokens.bin") as out:
            for part in chain([first], parts):
                encoded = encoder.encode(part["text"].fill_null("").to_pylist())
                out.write(np.concatenate([x for own in encoded for x in (own, end)]).tobytes())
                ends.append(ends[-1][-1] + np.cumsum([len(own) + 1 for own in encoded]))
                ids.append(part["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
        offsets, ids = np.concatenate(ends), np.concatenate(ids)
        for name, values in (("offsets", offsets), ("documents", ids)):
            with store.open_output_stream(f"{root}/{path}/{name}.bin") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path],
            "n_documents": [len(ids)], "n_tokens": [int(offsets[-1])]})

    # the row number splits a repeated id over shards, and keeps the order the same in every attempt
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    ordered.drop("row").mapInArrow(write, SHARD).write.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    shards = spark.read.parquet(f"{folder}/shards")
    return shards.withColumns({
        "path": F.concat(F.lit(f"{folder}/"), "path"),
        "base": F.coalesce(F.sum("n_tokens").over(before), F.lit(0))})


class Shard:
    """A shard's arrays; of a local file only the pages that are used are read."""

    def __init__(self, path: str):
        store, root = fs.FileSystem.from_uri(path)

        def values(name: str, dtype: str | None = None) -> np.ndarray:
            file = f"{root}/{name}.bin"
            local = isinstance(store, fs.LocalFileSystem)
            with pa.memory_map(file) if local else store.open_input_file(file) as source:
                data = source.read_buffer() if local else source.read()
            return np.frombuffer(data, dtype or f"<u{len(data) // max(1, int(self.offsets[-1])) or 2}")

        self.offsets = values("offsets", "<i8")
        self.documents = values("documents", "<i8")
        self.tokens = values("tokens")

    def __len__(self) -> int:
        return len(self.documents)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.tokens[self.offsets[i] : self.offsets[i + 1]]


def read_tokens(shards: DataFrame) -> DataFrame:
    """One row per document, from the files: `doc_id`, `start` (the ids of all
    documents before it), `n_tokens`, and `ids_crc32` over its ids as
    little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["path"])
                ids = pa.array(shard.documents.astype(np.int64), mask=shard.documents == NO_ID)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "start": shard.offsets[:-1] + row["base"], "n_tokens": np.diff(shard.offsets),
                    "ids_crc32": [zlib.crc32(shard[i].astype("<u4").tobytes()) for i in range(len(shard))]})

    n = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.select("path", "base").repartition(n, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
