"""Language-model scores from quantised n-gram counts in a Bloom filter.

Counts of word pairs are rounded down to powers of two. A pair whose count is
rounded to 2^(q-1) has level q and is put into the filter q times, as (pair, 1)
to (pair, q); a pair seen once takes one entry. A pair's count is read back by
probing (pair, 1), (pair, 2) and so on up to the first miss.

All pairs are counted, whatever their words. They are dealt by hash to parts of
a bounded size, and each part makes its own piece of the filter and the sums of
its contexts. As many parts as fit into a slice are broadcast together. A larger
corpus takes more slices and never a larger one. The pairs of the scored texts are
dealt out once, into one folder per slice, so each slice reads only its own pairs
and the work grows in step with the corpus.

A word w after context h has the probability

    (count(h, w) + rest(h) * p(w)) / (stored(h) + rest(h))

with p(w) the smoothed share of w among all training tokens, ``stored(h)`` the
sum of the rounded counts after h, and ``rest(h)`` one more than the number of
different words seen once after h. The shares are exact for every word: those of
frequent words are broadcast, the others are joined.

Words are compared with A to Z in lower case. Each text ends with one end token.
Null counts as an empty text, which holds the end token alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import mix, text_slices, word_hashes
from tarmac.session import checkpoint_root, shared_path
from tarmac.sources.tables import table_path

#: Words whose shares are broadcast, at most; 16 bytes each on every worker. The shares of others are joined.
CONTEXT_WORDS = 1 << 17
#: Bits of one broadcast slice of the filter, at most (32 MB).
SLICE_BITS = 1 << 28
#: Contexts of one broadcast slice, at most; 20 bytes each.
SLICE_CONTEXTS = 1 << 22
#: Training tokens of one part, about.
PART_TOKENS = 1 << 21
#: The pairs of a context with more tokens are spread over all parts.
BUSY_TOKENS = 1 << 21
#: Tokens and texts of scored documents that are dealt out together, about.
CHUNK_TOKENS = 1 << 20
CHUNK_TEXTS = 1 << 14
BITS_PER_ENTRY = 10
PROBES = 6
SMOOTHING = 0.1
MAX_LEVEL = 40

_END = np.uint64(0x2545F4914F6CDD1D)


def with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each text followed by the end token, and their bounds."""
    words, bounds = word_hashes(texts, lower=True)
    tokens = np.insert(words, bounds[1:], _END)
    return tokens.view(np.int64), bounds + np.arange(len(bounds))


def after_which(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The context of each token: the one before it; a text opens after an end token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = _END.view(np.int64)
    return before


def pair_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each context and the word after it, of which the lower 32 bits count."""
    with np.errstate(over="ignore"):
        return mix(contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words.astype(np.uint32))


def _gathered(batches: Iterator[pa.RecordBatch], keys_of, counted, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Count keys over many slices before they leave the task."""
    held, size = [], 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            held.append(keys_of(part.column("text")))
            size += held[-1].shape[-1]
            if size >= limit:
                yield counted(np.concatenate(held, axis=-1))
                held, size = [], 0
    if held:
        yield counted(np.concatenate(held, axis=-1))


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every token in the column ``text``: (token, n)."""

    def counted(tokens):
        values, counts = np.unique(tokens, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["token", "n"])

    def count(batches):
        return _gathered(batches, lambda column: with_ends(column)[0], counted)

    return texts.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


class FrequentWords:
    """The frequent words in hash order, with their counts; a word's place is its number."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        """The number of each token, or -1."""
        return _places(self.tokens, tokens)


def _places(known: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Where each token stands in the ascending array ``known``, or -1."""
    if not len(known):
        return np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, at, -1)


def frequent_words(counts: DataFrame, limit: int = CONTEXT_WORDS) -> tuple[FrequentWords, int]:
    """The words with at least the smallest count that no more than ``limit`` words reach, and that count."""
    sizes = counts.groupBy("n").count().where(F.col("count") > 0)
    # One row per distinct count; only the largest counts can matter.
    ladder = sizes.orderBy(F.desc("n")).limit(limit + 1).collect()
    total, least = 0, 1 << 62
    for row in ladder:
        total += row["count"]
        if total > limit:
            break
        least = row["n"]
    table = counts.where(F.col("n") >= least).toArrow()
    return FrequentWords(table["token"].to_numpy(), table["n"].to_numpy()), least


class Parts:
    """How pairs are dealt: by context, and those of busy contexts by the whole pair."""

    def __init__(self, count: int, busy: np.ndarray) -> None:
        self.count, self.busy = count, busy

    def of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        keys = contexts.view(np.uint64).copy()
        spread = np.flatnonzero(_places(self.busy, contexts) >= 0)
        keys[spread] = pair_hashes(contexts[spread], words[spread])
        return (keys % np.uint64(self.count)).astype(np.int64)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """One more than the rounded logarithm of each count."""
    return np.frexp(counts)[1]


def rounded_counts(levels: np.ndarray) -> np.ndarray:
    """The counts that levels stand for; level 0 is a pair never seen."""
    return np.where(levels > 0, 2.0 ** (levels - 1), 0.0)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end of the last one."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for each run of values between two edges."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def pair_model(texts: DataFrame, parts: Parts) -> DataFrame:
    """For each part its piece of the filter, and its contexts with ``stored`` and the words seen once after them."""

    def keys(column):
        tokens, bounds = with_ends(column)
        before = after_which(tokens, bounds)
        return np.stack([before, tokens])

    def dealt(keys):
        _, first, counts = np.unique(pair_hashes(*keys), return_index=True, return_counts=True)
        contexts, words = keys[:, first]
        part = parts.of(contexts, words)
        # Equal contexts lie side by side, where the shuffle's compression removes the repeats.
        order = np.lexsort((contexts, part))
        part = part[order]
        edges = _runs(part)
        columns = [contexts[order], words[order].astype(np.uint32), counts[order].astype(np.uint32)]
        return pa.RecordBatch.from_arrays(
            [pa.array(part[edges[:-1]].astype(np.int32)), *(_packed(values, edges) for values in columns)],
            names=["part", "contexts", "words", "counts"],
        )

    def fill(key, rows):
        contexts = _unpacked(rows["contexts"], np.int64)
        pairs = pair_hashes(contexts, _unpacked(rows["words"], np.uint32))
        pairs, first, place = np.unique(pairs, return_index=True, return_inverse=True)
        counts = np.bincount(place, _unpacked(rows["counts"], np.uint32))
        contexts, owner = np.unique(contexts[first], return_inverse=True)
        levels = levels_of(counts)
        found = {
            "part": key[0].as_py(),
            "n_contexts": len(contexts),
            "contexts": contexts.tobytes(),
            "stored": np.bincount(owner, rounded_counts(levels)).tobytes(),
            "once": np.bincount(owner, counts == 1).astype(np.int32).tobytes(),
            "bits": filled_bits(pairs, levels).tobytes(),
        }
        return pa.Table.from_pylist([found], schema=schema)

    schema = pa.schema([("part", pa.int32()), ("n_contexts", pa.int64()), ("contexts", pa.binary()),
                        ("stored", pa.binary()), ("once", pa.binary()), ("bits", pa.binary())])
    counted = texts.select("text").mapInArrow(
        lambda batches: _gathered(batches, keys, dealt), "part int, contexts binary, words binary, counts binary"
    )
    return counted.groupBy("part").applyInArrow(
        fill, "part int, n_contexts long, contexts binary, stored binary, once binary, bits binary"
    )


def filter_bits(pairs: np.ndarray, level: int, bits: int | np.ndarray) -> Iterator[np.ndarray]:
    """The places of (pair, level) in a filter of ``bits`` bits, one probe after another."""
    with np.errstate(over="ignore"):
        first = mix(pairs * np.uint64(MAX_LEVEL) + np.uint64(level))
        step = mix(first) | np.uint64(1)
        for k in range(PROBES):
            yield (first + np.uint64(k) * step) % np.asarray(bits).astype(np.uint64)


#: Sizes of filters are multiples of this, so that small ones are not crowded.
_PIECE_BITS = 1 << 16


def filled_bits(pairs: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The bytes of a filter that holds each pair up to its level."""
    bits = np.zeros(_PIECE_BITS * (int(levels.sum()) * BITS_PER_ENTRY // _PIECE_BITS + 1), dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for places in filter_bits(pairs[levels >= level], level, len(bits)):
            bits[places] = True
    return np.packbits(bits, bitorder="little")


class Slice:
    """The filter and the context sums of the parts from ``start`` to before ``end``."""

    def __init__(self, start: int, end: int, rows: pa.Table, busy: tuple[np.ndarray, ...]) -> None:
        self.start, self.end = start, end
        pieces = dict(zip(rows["part"].to_pylist(), rows["bits"].to_pylist()))
        pieces = [pieces.get(part, bytes(8)) for part in range(start, end)]
        sizes = np.array([len(piece) for piece in pieces]) * 8
        self._sizes, self._opens = sizes, (np.cumsum(sizes) - sizes).astype(np.uint64)
        self._bitmap = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sums = [_unpacked(rows[name], kind) for name, kind in _SUMS]
        own = _places(busy[0], sums[0]) < 0
        sums = [np.concatenate([values[own], more]) for values, more in zip(sums, busy)]
        order = np.argsort(sums[0])
        self._contexts, self._stored, self._once = (values[order] for values in sums)

    def sums(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``stored`` and ``rest`` of each context."""
        if not len(self._contexts):
            return np.zeros(len(contexts)), np.ones(len(contexts))
        at = _places(self._contexts, contexts)
        return np.where(at >= 0, self._stored[at], 0.0), np.where(at >= 0, self._once[at], 0) + 1.0

    def levels(self, pairs: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The level of each pair, by probing for one level after another until a miss."""
        levels = np.zeros(len(pairs), dtype=np.int64)
        left = np.arange(len(pairs))
        sizes, opens = self._sizes[part - self.start], self._opens[part - self.start]
        for level in range(1, MAX_LEVEL):
            if not len(left):
                break
            hit = np.ones(len(left), dtype=bool)
            for places in filter_bits(pairs[left], level, sizes[left]):
                row = places + opens[left]
                hit &= (self._bitmap[row >> np.uint64(3)] >> (row & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[hit]
            levels[left] = level
        return levels


_SUMS = (("contexts", np.int64), ("stored", np.float64), ("once", np.int32))


def _busy_sums(model: DataFrame, busy: np.ndarray) -> tuple[np.ndarray, ...]:
    """The busy contexts with their sums over all parts."""

    def only(batches):
        for batch in batches:
            contexts, stored, once = (_unpacked(batch.column(name), kind) for name, kind in _SUMS)
            at = _places(busy, contexts)
            mine = at >= 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(at[mine]), pa.array(stored[mine]), pa.array(once[mine].astype(np.int64))], names=["at", "stored", "once"]
            )

    stored, once = np.zeros(len(busy)), np.zeros(len(busy), dtype=np.int32)
    if len(busy):
        found = model.select("contexts", "stored", "once").mapInArrow(only, "at long, stored double, once long")
        found = found.groupBy("at").agg(F.sum("stored").alias("stored"), F.sum("once").alias("once")).toArrow()
        at = found["at"].to_numpy()
        stored[at], once[at] = found["stored"].to_numpy(), found["once"].to_numpy()
    return busy, stored, once


def _slice_edges(model: DataFrame, parts: int, slice_bits: int) -> list[int]:
    """The parts at which slices start, and the number of parts."""
    sizes = {r["part"]: (8 * r["size"], r["n_contexts"]) for r in model.select("part", "n_contexts", F.length("bits").alias("size")).collect()}
    edges, bits, contexts = [0], 0, 0
    for part in range(parts):
        more_bits, more_contexts = sizes.get(part, (64, 0))
        if part > edges[-1] and (bits + more_bits > slice_bits or contexts + more_contexts > SLICE_CONTEXTS):
            edges.append(part)
            bits = contexts = 0
        bits, contexts = bits + more_bits, contexts + more_contexts
    return [*edges, parts]


#: The slice number under which the scored documents themselves are kept.
_DOCUMENTS = -1


def _deal(
    batches: Iterator[pa.RecordBatch], words: FrequentWords, parts: Parts, edges: list[int], room: float, id_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Deal the tokens of the scored texts to the slices that know their pairs.

    Texts are taken in chunks. A chunk gives one row with its documents, their numbers of
    tokens and the sums of the logarithms of the shares of their frequent words. It also
    gives one row per slice with the context, the word and the text of each token. A word
    is its number among the frequent ones, or -1; the hashes of the others follow in order.
    """
    own = np.append(np.log10((words.counts + SMOOTHING) / room), 0.0)
    chunk = TaskContext.get().partitionId() << 32

    def dealt(held):
        tokens = np.concatenate([found[0] for found in held])
        sizes = np.concatenate([np.diff(found[1]) for found in held])
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        before, number = after_which(tokens, bounds), words.numbers(tokens)
        ids = pa.concat_arrays([found[2] for found in held])
        whole = np.array([0, len(ids)])
        plain = np.add.reduceat(own[number], bounds[:-1])
        slices = np.searchsorted(edges, parts.of(before, tokens), side="right") - 1
        order = np.lexsort((before, slices))
        slices, number, tokens = slices[order], number[order], tokens[order]
        runs, rare = _runs(slices), np.flatnonzero(number < 0)
        text = np.repeat(np.arange(len(sizes)), sizes)[order]
        n = len(runs) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([_DOCUMENTS], pa.int32()), pa.array([chunk]), pa.ListArray.from_arrays(pa.array(whole, pa.int32()), ids),
             _packed(sizes, whole), _packed(plain, whole), *[pa.nulls(1, pa.binary())] * 4], names=names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slices[runs[:-1]], pa.int32()), pa.array([chunk] * n), pa.nulls(n, pa.list_(id_type)),
             *[pa.nulls(n, pa.binary())] * 2, _packed(before[order], runs), _packed(number.astype(np.int32), runs),
             _packed(text.astype(np.int32), runs), _packed(tokens[rare], np.searchsorted(rare, runs))], names=names)

    names = ["slice", "chunk", "ids", "sizes", "plain", "contexts", "words", "texts", "rare"]
    held, n_tokens, n_texts = [], 0, 0
    for batch in batches:
        for texts in text_slices(batch, "text"):
            held.append((*with_ends(texts.column("text")), texts.column("doc_id")))
            n_tokens, n_texts = n_tokens + len(held[-1][0]), n_texts + len(texts)
            if n_tokens >= CHUNK_TOKENS or n_texts >= CHUNK_TEXTS:
                yield from dealt(held)
                held, n_tokens, n_texts, chunk = [], 0, 0, chunk + 1
    if held:
        yield from dealt(held)


def _score_pass(batches: Iterator[pa.RecordBatch], words: FrequentWords, parts: Parts, model: Slice, room: float) -> Iterator[pa.RecordBatch]:
    """What contexts change in the sums of the texts of each chunk, from the tokens dealt to one slice.

    Words whose shares are still to be joined come with their text, their count after
    their context and its ``rest``.
    """
    own = np.append(np.log10((words.counts + SMOOTHING) / room), 0.0)
    for batch in batches:
        for row in range(len(batch)):
            contexts, number, text, rare = (
                np.frombuffer(batch.column(name)[row].as_buffer(), dtype=kind)
                for name, kind in (("contexts", np.int64), ("words", np.int32), ("texts", np.int32), ("rare", np.int64))
            )
            common, share = number >= 0, own[number]
            tokens = np.append(words.tokens, 0)[number]
            tokens[~common] = rare
            stored, rest = model.sums(contexts)
            count = rounded_counts(model.levels(pair_hashes(contexts, tokens), parts.of(contexts, tokens)))
            gain = np.where(common, np.log10(count + rest * 10.0**share) - share, 0.0) - np.log10(stored + rest)
            gains = np.bincount(text, gain)
            one = pa.array([0, len(rare)], pa.int32())
            lone = (text[~common], rare, count[~common].astype(np.float32), rest[~common].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("chunk").slice(row, 1), _packed(gains, np.array([0, len(gains)])),
                 *(pa.ListArray.from_arrays(one, pa.array(values)) for values in lone)],
                names=["chunk", "gains", "texts", "rare", "counts", "rests"],
            )


def score_texts(
    documents: DataFrame,
    training: DataFrame,
    context_words: int = CONTEXT_WORDS,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Score the texts of ``documents`` with a model of the texts of ``training``.

    Returns doc_id, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (log10 probability from the words' own shares) and score (log10
    probability by the pair model). Repeated rows get one result each.
    """
    spark = documents.sparkSession
    folder = shared_path(spark, "word-pairs", uuid.uuid4().hex)
    context = spark.sparkContext
    counts = word_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room = total + SMOOTHING * (distinct + 1)
    frequent, least = frequent_words(counts, context_words)
    words = context.broadcast(frequent)

    # Small corpora get smaller parts, to occupy all workers.
    parts = Parts(max(8, min(512, total >> 17), total // PART_TOKENS), frequent.tokens[frequent.counts > BUSY_TOKENS])
    model = pair_model(training, parts).checkpoint()
    busy = _busy_sums(model, parts.busy)
    edges = _slice_edges(model, parts.count, slice_bits)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"slice int, chunk long, ids array<{id_type}>, sizes binary, plain binary, "
              "contexts binary, words binary, texts binary, rare binary")

    def deal(batches):
        first = next(batches, None)
        if first is not None:
            every = (batch for some in ([first], batches) for batch in some)
            yield from _deal(every, words.value, parts, edges, room, first.schema.field("doc_id").type)

    dealt = documents.select("doc_id", "text").mapInArrow(deal, schema)
    dealt.write.partitionBy("slice").option("compression", "zstd").parquet(folder)
    dealt = spark.read.schema(schema).parquet(folder)
    passes = []
    for number, (start, end) in enumerate(zip(edges, edges[1:])):
        rows = model.where(F.col("part").between(start, end - 1)).toArrow()
        piece = context.broadcast(Slice(start, end, rows, busy))

        def score(batches, piece=piece):
            return _score_pass(batches, words.value, parts, piece.value, room)

        own = dealt.where(F.col("slice") == number).select("chunk", "contexts", "words", "texts", "rare")
        passes.append(own.mapInArrow(
            score, "chunk long, gains binary, texts array<int>, rare array<bigint>, counts array<float>, rests array<int>"
        ).checkpoint())
        piece.destroy()
    scored = dealt.where(F.col("slice") == _DOCUMENTS).select("chunk", "ids", "sizes", "plain")
    return _summed(scored, reduce(DataFrame.unionAll, passes), counts.where(F.col("n") < least), total, room, id_type)


def _summed(scored: DataFrame, passes: DataFrame, counts: DataFrame, total: int, room: float, id_type: str) -> DataFrame:
    """Add up the passes, with the shares of the words that were too rare to be broadcast."""

    def add_up(rows: pa.Table) -> pa.Table:
        own = rows.filter(pc.is_valid(rows["ids"]))
        ids = own["ids"].combine_chunks().flatten()
        gain = np.zeros(len(ids))
        for gains in rows["gains"].drop_null():
            values = np.frombuffer(gains.as_buffer())
            gain[: len(values)] += values
        columns = [np.full(len(ids), own["chunk"][0].as_py()), np.arange(len(ids), dtype=np.int32), ids,
                   _unpacked(own["sizes"], np.int64), _unpacked(own["plain"], np.float64), gain]
        return pa.table(columns, names=["chunk", "at", "doc_id", "n_tokens", "plain", "gain"])

    texts = (
        scored.unionByName(passes.select("chunk", "gains"), allowMissingColumns=True)
        .groupBy("chunk")
        .applyInArrow(add_up, f"chunk long, at int, doc_id {id_type}, n_tokens long, plain double, gain double")
    )
    share = (F.coalesce("n", F.lit(0)) + SMOOTHING) / room
    rare = (
        passes.select("chunk", F.inline(F.arrays_zip("texts", "rare", "counts", "rests")))
        .toDF("chunk", "at", "token", "count", "rest")
        .join(counts, "token", "left")
        .groupBy("chunk", "at")
        .agg(
            F.sum(F.log10(share)).alias("shares"),
            F.sum(F.log10(F.col("count") + F.col("rest") * share)).alias("after"),
            F.count_if(F.col("n").isNull()).alias("unmet"),
        )
    )
    return texts.join(rare, ["chunk", "at"], "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unmet", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("plain") + F.coalesce("shares", F.lit(0.0))).alias("base_score"),
        (F.col("plain") + F.col("gain") + F.coalesce("after", F.lit(0.0))).alias("score"),
    )


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: the checksum of its id divides by ``folds``; never for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    scores = score_texts(documents, documents.where(~held_out(F.col("doc_id"), 10)))
    return scores.withColumn("held_out", held_out(F.col("doc_id"), 10))
