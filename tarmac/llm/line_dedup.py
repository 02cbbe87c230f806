"""Remove lines that repeat an earlier line of the corpus, up to one edited word.

A line goes when an earlier line holds the same words, or when the two differ by one
word replaced, added or left out. Earlier means a smaller document id, then a smaller
line number. Lines with fewer than ``MIN_WORDS`` words always stay.

Lines within one edit of each other become equal when the edited word is deleted, so
every line yields a hashed key for each word it could lose, and equal keys meet. A
replaced word is missing at the same place in both lines; an added word is missing
in one line and equals the other line as a whole. A second, independent hash of the
same words verifies each meeting. Only lines that share a half with another line can
be within one edit, so only those yield keys, each distinct line once. Meetings are
settled by minima, so a line that thousands of texts share makes no pairs.

Null texts stay null. A text that loses all its lines is empty. Rows that repeat id
and text are treated as one text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import powers, mix, span_hashes, text_bytes, text_slices, word_spans
from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

MIN_WORDS = 5

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Place of the missing word in the key of a whole line.
_NONE = -1
#: Texts are shuffled to the lines that concern them only when there are more lines than this.
BROADCAST_LINES = 2_000_000


class Lines:
    """The lines of a slice of texts that hold words, with hashes of any run of their words."""

    def __init__(self, texts: pa.Array, base: int = _BASES[0]) -> None:
        raw, bounds = text_bytes(texts)
        starts, ends = word_spans(raw, bounds)
        words = span_hashes(raw, starts, ends)
        opens = np.union1d(np.flatnonzero(raw == 10) + 1, bounds[:-1])
        line = np.searchsorted(opens, starts, side="right") - 1
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.last = np.append(self.first[1:], len(words))
        self.count = self.last - self.first
        text_opens = np.searchsorted(opens, bounds[:-1])
        at = line[self.first] if len(words) else np.zeros(0, dtype=np.int64)
        self.owner = np.searchsorted(bounds, starts[self.first], side="right") - 1
        self.number = at - text_opens[self.owner]
        with np.errstate(over="ignore"):
            self._total = np.zeros(len(words) + 1, dtype=np.uint64)
            np.cumsum(words * powers(base, len(words)), out=self._total[1:])
        self._unshift = powers(pow(base, -1, 1 << 64), len(words) + 2)

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to before ``end``."""
        with np.errstate(over="ignore"):
            return mix((self._total[end] - self._total[start]) * self._unshift[start] + (end - start).astype(np.uint64))

    def without(self, first: np.ndarray, place: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` to before ``last``, as if the one at ``place`` were not there."""
        with np.errstate(over="ignore"):
            rest = (self._total[last] - self._total[place + 1]) * self._unshift[1]
            kept = (self._total[place] - self._total[first] + rest) * self._unshift[first]
            return mix(kept + (last - first - 1).astype(np.uint64))


def _halves(lines: Lines) -> np.ndarray:
    """Keys of which two lines within one edit share at least one: halves as cut for the shorter of the two."""
    keys = np.zeros((len(lines.count), 4), dtype=np.uint64)
    for column, less in ((0, 0), (2, 1)):
        size = lines.count - less
        half = size // 2
        tag = size.astype(np.uint64) * np.uint64(2)
        keys[:, column] = mix(lines.run(lines.first, lines.first + half) + tag)
        keys[:, column + 1] = mix(lines.run(lines.last - (size - half), lines.last) + tag + np.uint64(1))
    return keys.view(np.int64)


def _lists(values: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """One list per text of the values that it owns; owners ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)), pa.array(values))


def _listed_lines(batches):
    """Per text: the numbers and hashes of its lines, and the halves of these lines."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            lines = Lines(part.column("text"))
            long = lines.count >= MIN_WORDS
            words = lines.run(lines.first, lines.last).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("row_key"),
                    _lists(lines.number[long].astype(np.int32), lines.owner[long], len(part)),
                    _lists(words[long], lines.owner[long], len(part)),
                    _lists(_halves(lines)[long].ravel(), np.repeat(lines.owner[long], 4), len(part)),
                ],
                names=["doc_id", "row_key", "numbers", "lines", "halves"],
            )


def _deletions(batches):
    """The keys of the wanted lines: what is left without a word, a check, the word's place and the whole line."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = part.column("text")
            lines, second = Lines(texts), Lines(texts, _BASES[1])
            wanted = part.column("lines")
            pairs = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy()) << 32 | wanted.flatten().to_numpy()
            mine = np.flatnonzero(np.isin(lines.owner << 32 | lines.number, pairs))
            first, last, count = lines.first[mine], lines.last[mine], lines.count[mine]
            each = np.repeat(np.arange(len(mine)), count)
            place = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            lost = [x.without(first[each], first[each] + place, last[each]) for x in (lines, second)]
            whole = [x.run(first, last) for x in (lines, second)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([lost[0], whole[0]]).view(np.int64)),
                    pa.array(np.concatenate([lost[1], whole[1]]).view(np.int64)),
                    pa.array(np.concatenate([place, np.full(len(mine), _NONE)]).astype(np.int32)),
                    pa.array(np.concatenate([whole[0][each], whole[0]]).view(np.int64)),
                ],
                names=["key", "check", "missing", "words"],
            )


def _meet(texts: DataFrame, lines: DataFrame, numbers: str, how: str) -> DataFrame:
    """Join texts with the lists of lines that concern them, without moving the texts if the lists are small."""
    lines = lines.checkpoint()
    small = lines.agg(F.coalesce(F.sum(F.size(numbers) + 1), F.lit(0))).first()[0] <= BROADCAST_LINES
    return texts.join(F.broadcast(lines) if small else lines, "row_key", how)


def _near_lines(keyed: DataFrame, lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """The distinct lines within one edit of an earlier line: (words)."""
    pairs = F.arrays_zip(F.flatten(F.transform("lines", lambda w: F.array_repeat(w, 4))).alias("words"), F.col("halves").alias("half"))
    halves = lines.select(F.inline(pairs)).toDF("words", "half")
    shared = halves.groupBy("half").agg(F.min("words").alias("low"), F.max("words").alias("high")).where("low != high")
    hopeful = halves.join(shared.select("half"), "half", "left_semi").select("words").distinct()
    wanted = distinct.join(hopeful, "words", "left_semi").groupBy("place.row_key").agg(
        F.collect_list("place.line").alias("lines")
    )
    keys = _meet(keyed.select("row_key", "text"), wanted, "lines", "inner").select("text", "lines").mapInArrow(
        _deletions, "key long, check long, missing int, words long"
    )
    met = keys.groupBy("key", "check").agg(F.min("words").alias("low"), F.max("words").alias("high")).where("low != high")
    keys = keys.join(met.select("key", "check"), ["key", "check"], "left_semi")
    keys = keys.join(distinct, "words").checkpoint()

    whole = F.col("missing") == _NONE
    by_words = keys.groupBy("key", "check").agg(
        F.min(F.when(whole, F.col("place"))).alias("whole"), F.min(F.when(~whole, F.col("place"))).alias("shortened")
    )
    by_place = keys.groupBy("key", "check", "missing").agg(F.min("place").alias("replaced"))
    partner = F.when(whole, F.col("shortened")).otherwise(F.least("replaced", "whole"))
    found = keys.join(by_words, ["key", "check"]).join(by_place, ["key", "check", "missing"])
    return found.where(partner < F.col("place")).select("words").distinct()


def repeated_lines(keyed: DataFrame) -> DataFrame:
    """The lines to remove from each text: (row_key, removed). ``keyed`` holds doc_id, row_key and text."""
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    lines = keyed.mapInArrow(
        _listed_lines,
        f"doc_id {id_type}, row_key long, numbers array<int>, lines array<bigint>, halves array<bigint>",
    ).checkpoint()
    each = lines.select("doc_id", "row_key", F.inline(F.arrays_zip(F.col("numbers").alias("line"), F.col("lines").alias("words"))))
    each = each.toDF("doc_id", "row_key", "line", "words")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key", "line")
    distinct = each.groupBy("words").agg(F.min(place).alias("place"), F.count("*").alias("n")).checkpoint()
    near = _near_lines(keyed, lines, distinct.drop("n")).select("words", F.lit(True).alias("near"))
    # Written first, so that the join below can split the rows of a very common line.
    first = distinct.join(near, "words", "left").where("n > 1 or near").drop("n").checkpoint()
    later = (F.col("line") != F.col("place.line")) | (F.col("row_key") != F.col("place.row_key"))
    repeats = each.select("row_key", "line", "words").join(first, "words").where(later | F.col("near"))
    return repeats.groupBy("row_key").agg(F.collect_set("line").alias("removed"))


def _without_lines(text: Column, removed: Column) -> Column:
    @F.arrow_udf("string")
    def shortened(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        kept = []
        for value, gone in zip(texts, numbers):
            value, gone = value.as_py(), set(gone.as_py() or ())
            if value is not None and gone:
                value = "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)
            kept.append(value)
        return pa.array(kept, type=pa.string())

    return F.when(removed.isNull(), text).otherwise(shortened(text, removed))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with their repeated lines removed; all other columns stay."""
    return _shortened(documents).select("document.*")


def _shortened(documents: DataFrame) -> DataFrame:
    checkpoint_root(documents.sparkSession)
    row_key = F.xxhash64("doc_id", "text")
    removed = repeated_lines(documents.select("doc_id", "text", row_key.alias("row_key")))
    names = documents.columns
    packed = documents.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("document"), row_key.alias("row_key"))
    joined = _meet(packed, removed, "removed", "left")
    text = _without_lines(F.col("document.text"), F.col("removed"))
    columns = [text.alias("text") if name == "text" else F.col(f"document.`{name}`").alias(name) for name in names]
    return joined.select(F.struct(*columns).alias("document"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many it lost."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return _shortened(documents).select("document.doc_id", F.col("n_removed").cast("long"), "document.text")
