"""Find passages that repeat themselves over and over, such as those of a model stuck in a loop.

A run is a stretch of consecutive words in which every word equals the one ``period``
words earlier, at least four periods and six words long, that no neighbouring word
continues. Its period is the smallest possible.

Every word of a run occurs at least four times within it. A word that is rarer than that
in its segment of the text (at first, the text) can belong to no run there, so it splits
the segment; what is left is counted again until nothing changes. Prose falls apart in
two or three rounds. The segments that survive are compared with themselves at every lag
that fits in them four times. At long lags, a run shows at every multiple of the lag, so
only these places are looked at first.

Words are what lies between white space, compared exactly (by 64-bit hash). Null counts
as an empty text, which has no runs. Rows that repeat get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import span_hashes, text_bytes, text_slices, word_spans

#: A run is at least this many periods and this many words long.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Lags up to this are compared word by word.
SHORT_LAGS = 32

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(words: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the words that may belong to a run, and the number of the segment of each.

    ``segments`` numbers, in ascending order, the text of each word.
    """
    places = np.arange(len(words))
    while len(places):
        order = np.lexsort((words, segments))
        first = np.ones(len(order), dtype=bool)
        first[1:] = (words[order][1:] != words[order][:-1]) | (np.diff(segments[order]) != 0)
        group = np.cumsum(first) - 1
        often = np.empty(len(order), dtype=bool)
        often[order] = np.bincount(group)[group] >= LEAST_PERIODS
        # A segment ends where a word was taken out, and where it ended before.
        cut = np.ones(len(places), dtype=bool)
        cut[1:] = (np.diff(segments) != 0) | ~often[:-1]
        segments = np.cumsum(cut) - 1
        kept = often & (np.bincount(segments[often], minlength=len(places))[segments] >= LEAST_WORDS)
        if kept.all():
            break
        places, words, segments = places[kept], words[kept], segments[kept]
    return places, segments


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true values start and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], equal.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _seen_at_multiples(words: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
    """The first and the last of at least three neighbouring multiples of a lag whose words equal those a lag later."""
    multiples = words[::lag]
    starts, ends = _stretches(multiples[1:] == multiples[:-1])
    long = ends - starts >= LEAST_PERIODS - 1
    for first, last in zip(starts[long] * lag, ends[long] * lag - lag):
        # Up to four multiples: all words between the middle ones must agree, and most places fail at a few probes.
        probes = first + lag + np.arange(1, lag, max(1, lag // 8))
        if last - first > 3 * lag or (words[probes] == words[probes + lag]).all():
            yield first, last


def runs_of_segment(words: np.ndarray, known: np.ndarray, least_lag: int) -> Iterator[tuple[int, int, int]]:
    """The stretches (start, end, lag) of one segment that repeat at lags from ``least_lag`` on.

    ``known`` holds those of shorter lags. What lies within one of them also repeats at
    multiples of its lag, and is not compared again.
    """
    until, period = np.zeros((2, len(words)), dtype=np.int64)
    for start, end, lag in known:
        until[start:end], period[start:end] = end, lag
    for lag in range(least_lag, len(words) // LEAST_PERIODS + 1):
        for first, last in _seen_at_multiples(words, lag):
            if until[first] > last and lag % period[first] == 0:
                continue
            low = max(first - lag, 0)
            part = words[low : last + 2 * lag]
            starts, ends = _stretches(part[lag:] == part[:-lag])
            long = ends - starts >= (LEAST_PERIODS - 1) * lag
            for start, end in zip(low + starts[long], low + ends[long] + lag):
                yield start, end, lag
                until[start:end], period[start:end] = end, lag


def _true_periods(stretches: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest lag; it also repeats at multiples of that."""
    ordered = stretches[np.lexsort((stretches[:, 2], stretches[:, 1], stretches[:, 0]))]
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = (np.diff(ordered[:, :2], axis=0) != 0).any(axis=1)
    return ordered[new]


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All runs as rows (start, end, period), by start and period; ``texts`` numbers the text of each word."""
    places, segments = surviving_segments(words, texts)
    found = [np.zeros((0, 3), dtype=np.int64)]
    kept = words[places]
    sizes = np.bincount(segments)
    for lag in range(1, SHORT_LAGS + 1):
        fits = sizes[segments] >= max(LEAST_WORDS, LEAST_PERIODS * lag)
        places, kept, segments = places[fits], kept[fits], segments[fits]
        if not len(places):
            break
        starts, ends = _stretches((kept[lag:] == kept[:-lag]) & (segments[lag:] == segments[:-lag]))
        long = ends - starts >= max(LEAST_WORDS, LEAST_PERIODS * lag) - lag
        starts, lengths = places[starts[long]], (ends - starts)[long] + lag
        found.append(np.stack([starts, starts + lengths, np.full(len(starts), lag)], axis=1))
    runs = _true_periods(np.concatenate(found))
    opens = np.flatnonzero(np.diff(segments, prepend=-1))
    for start, end in zip(opens, np.append(opens[1:], len(segments))):
        if end - start >= LEAST_PERIODS * (SHORT_LAGS + 1):
            shift = np.array([places[start], places[start], 0])
            known = runs[(runs[:, 0] >= places[start]) & (runs[:, 1] <= places[end - 1] + 1)] - shift
            longer = list(runs_of_segment(kept[start:end], known, SHORT_LAGS + 1))
            found.append(np.array(longer, dtype=np.int64).reshape(-1, 3) + shift)
    runs = _true_periods(np.concatenate(found))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(raw: np.ndarray, bounds: np.ndarray, spans: tuple[np.ndarray, np.ndarray], runs: np.ndarray) -> pa.Array:
    """The words that no run holds after its first period, with one space between them."""
    starts, ends = spans
    steps = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    edges = np.searchsorted(starts[kept], bounds)
    spaced = np.ones(len(kept), dtype=bool)
    spaced[edges[1:][np.diff(edges) > 0] - 1] = False
    # The byte after a word is a gap, if another word of the text follows.
    marks = np.zeros(len(raw) + 1, dtype=np.int8)
    marks[starts[kept]] = 1
    marks[ends[kept] + spaced] -= 1
    text = raw.copy()
    text[ends[kept][spaced]] = 32
    held = np.cumsum(marks[:-1], dtype=np.int8) > 0
    sizes = np.concatenate([[0], np.cumsum(held)])[bounds]
    return pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(text[held])]
    ).cast(pa.string())


def _analysed(texts: pa.Array) -> pa.Array:
    raw, bounds = text_bytes(texts)
    spans = word_spans(raw, bounds)
    edges = np.searchsorted(spans[0], bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(edges))
    runs = find_runs(span_hashes(raw, *spans), owner)
    opens = edges[owner[runs[:, 0]]]
    values = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - opens), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(_RUN_TYPE)
    )
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], edges).astype(np.int32)), values)
    return pa.StructArray.from_arrays([lists, _collapsed(raw, bounds, spans, runs)], names=["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """Per text its runs (start and length in words, period), by start and period, and the text without repeats.

    The first period of each run stays in ``collapsed``, whose words are joined by one space.
    """

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def analyse(texts: pa.Array) -> pa.Array:
        slices = text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")
        return pa.concat_arrays([_analysed(part.column("text")) for part in slices] or [_analysed(texts)])

    return analyse(text)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with most repeats, and digests of all runs and of the collapsed text.

    Among runs repeated equally often, the first and then the shortest period counts.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"]))
    )
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"),
        _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
