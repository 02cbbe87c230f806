"""Exact token counts at every prefix of a text, from one pass of dynamic programming.

A sequence of BPE tokens is the encoding of its text exactly when every two
neighbours stay apart if their two strings are encoded together. So the last
token of each prefix follows from the last tokens of shorter prefixes, and with
it the token count of every prefix. The counts then answer how many tokens a
text has, and where it must be cut to fit a budget, without encoding it again.

The tokenizer file's own normaliser and pre-tokeniser cut a text into words, so
that totals equal those of the library. As there, each of the file's added tokens,
such as an end-of-text mark, is one token wherever a text holds it: texts are cut
at these first, and the rest applies to the parts between. Counts of prefixes refer
to the normalised text. Null counts as an empty text (0 tokens).
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

#: Stored words and prefixes are forgotten beyond this many, to bound memory.
MEMORY_ENTRIES = 400_000
#: Prefixes of longer words are not remembered from word to word.
_SHARED_PREFIX = 40

#: Texts of these characters alone need no composition, and every Unicode version sorts them alike.
_PLAIN = regex.compile(r"[\t-\r\x20-\x7e\xa0-\u024f]*")


class PrefixCounter:
    """Token counts of words and of all their prefixes under one BPE vocabulary."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        file = json.loads(tokenizer.to_str())
        model = file["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("a plain BPE vocabulary is needed")
        if any(token[flag] for token in file["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must be matched as they stand")
        # The longest first: where two begin at one place, the longer one counts.
        self._added = sorted((token["content"] for token in file["added_tokens"]), key=len, reverse=True)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._added)) + ")").split
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._end = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._longest = max(len(token.removesuffix(self._end)) for token in model["vocab"])
        self._tokens = {token for token in model["vocab"] if self._merged(self._symbols(token)) == [token]}
        self._split = self._plain_split(tokenizer)
        self._apart: dict[tuple[str, str], bool] = {}
        self._plain_words: dict[str, int] = {}
        self._inner: dict[str, tuple[str, int]] = {}
        self._words: dict[str, int] = {}

    @staticmethod
    def _plain_split(tokenizer: Tokenizer):
        """The pattern whose matches are the words of a lower-cased plain text, if the file works that way."""
        file = json.loads(tokenizer.to_str())
        steps = [step["type"] for step in (file["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (file["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("type") != "Split":
            return None
        if (split["behavior"], split["invert"]) != ("Removed", True) or [r["type"] for r in rest] != ["ByteLevel"]:
            return None
        return regex.compile(split["pattern"]["Regex"]).findall

    def _symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self._end) if self._end else token
        symbols = list(body)
        if body != token and symbols:
            symbols[-1] += self._end
        return symbols

    def _merged(self, symbols: list[str]) -> list[str]:
        """Encode a short string by applying its best merge until none is left."""
        symbols = list(symbols)
        while len(symbols) > 1:
            ranks = [self._ranks.get(pair, len(self._ranks)) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == len(self._ranks):
                break
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= MEMORY_ENTRIES:
                self._apart.clear()
            known = self._merged(list(left) + self._symbols(right)) == [left, right]
            self._apart[left, right] = known
        return known

    def _extend(self, word: str, stop: int, earlier, suffix: str = "") -> tuple[str, int]:
        """Last token and token count of ``word[:stop]``; ``earlier`` gives those of shorter prefixes."""
        for start in range(max(0, stop - self._longest), stop):
            token = word[start:stop] + suffix
            if token in self._tokens:
                if start == 0:
                    return token, 1
                last, count = earlier(start)
                if self._stay_apart(last, token):
                    return token, count + 1
        raise ValueError(f"the vocabulary has no tokens for {word[:stop]!r}")

    def _inner_states(self, word: str) -> list[tuple[str, int]]:
        """State of every proper prefix of a word, shortest first; index 0 is the empty prefix."""
        states: list[tuple[str, int]] = [("", 0)]
        for stop in range(1, len(word)):
            prefix = word[:stop] if stop <= _SHARED_PREFIX else None
            state = self._inner.get(prefix) if prefix else None
            if state is None:
                state = self._extend(word, stop, states.__getitem__)
                if prefix:
                    if len(self._inner) >= MEMORY_ENTRIES:
                        self._inner.clear()
                    self._inner[prefix] = state
            states.append(state)
        return states

    def _inner_state(self, prefix: str) -> tuple[str, int]:
        """State of one short prefix; those of shorter prefixes are found only as far as they are needed."""
        state = self._inner.get(prefix)
        if state is None:
            state = self._extend(prefix, len(prefix), lambda stop: self._inner_state(prefix[:stop]))
            if len(self._inner) >= MEMORY_ENTRIES:
                self._inner.clear()
            self._inner[prefix] = state
        return state

    def word(self, word: str) -> int:
        """Tokens of one pre-tokenised word."""
        known = self._words.get(word)
        if known is None:
            short = len(word) <= _SHARED_PREFIX
            earlier = (lambda stop: self._inner_state(word[:stop])) if short else self._inner_states(word).__getitem__
            known = self._extend(word, len(word), earlier, self._end)[1]
            if len(self._words) >= MEMORY_ENTRIES:
                self._words.clear()
            self._words[word] = known
        return known

    def word_prefixes(self, word: str) -> list[int]:
        """Tokens of every prefix of a word, if the text ended there."""
        states = self._inner_states(word)
        return [self._extend(word, stop, states.__getitem__, self._end)[1] for stop in range(1, len(word) + 1)]

    def pieces(self, text: str) -> tuple[str, list[tuple[str, tuple[int, int]]]]:
        """The normalised text and its words, each with its place in that text."""
        plain = self.normalizer.normalize_str(text) if self.normalizer else text
        return plain, self.pre_tokenizer.pre_tokenize_str(plain) if plain else []

    def _plain_word(self, text: str) -> int:
        """Tokens of a word of a plain text, not yet written in the vocabulary's alphabet."""
        if len(self._plain_words) >= MEMORY_ENTRIES:
            self._plain_words.clear()
        # Visible ASCII characters stand for themselves in the byte-level alphabet.
        pieces = [text] if text.isascii() else [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(text)]
        count = self._plain_words[text] = sum(map(self.word, pieces))
        return count

    def _parts(self, text: str) -> list[str]:
        """Ordinary text and added tokens in turn; the first and the last part are ordinary."""
        return self._cut(text) if any(token in text for token in self._added) else [text]

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        parts = self._parts(text)
        return sum(map(self._ordinary_count, parts[::2])) + len(parts) // 2

    def _ordinary_count(self, text: str) -> int:
        if self._split and _PLAIN.fullmatch(text):
            known = self._plain_words.get
            return sum([known(piece) or self._plain_word(piece) for piece in self._split(text.lower())])
        return sum([self.word(piece) for piece, _ in self.pieces(text)[1]])

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of every prefix of the normalised text, by its length in characters from 0 on."""
        *parts, last = self._parts(text)
        counts, total = [], 0
        for part, added in zip(parts[::2], parts[1::2]):
            # Up to its last character, an added token is ordinary text.
            counts += [total + n for n in self._ordinary_prefix_counts(part + added)[:-1]]
            total += self._ordinary_count(part) + 1
        return counts + [total + n for n in self._ordinary_prefix_counts(last)]

    def _ordinary_prefix_counts(self, text: str) -> list[int]:
        plain, pieces = self.pieces(text)
        counts, total = [0], 0
        for piece, (start, end) in pieces:
            counts += [total] * (start + 1 - len(counts))
            within, stop = self.word_prefixes(piece), 0
            for character in plain[start:end]:
                stop += len(character.encode())
                counts.append(total + within[stop - 1])
            total += within[-1]
        return counts + [total] * (len(plain) + 1 - len(counts))

    def fitting_prefix(self, text: str, budget: int) -> str:
        """The longest word-aligned start of the normalised text, then as much of the next word as fits."""
        parts, start = self._parts(text), ""
        for place, part in enumerate(parts):
            added = place % 2 == 1
            tokens = 1 if added else self._ordinary_count(part)
            if tokens > budget:
                return start if added else start + self._ordinary_fitting_prefix(part, budget)
            start += part if added else self.pieces(part)[0]
            budget -= tokens
        return start

    def _ordinary_fitting_prefix(self, text: str, budget: int) -> str:
        plain, pieces = self.pieces(text)
        total = 0
        for piece, (start, end) in pieces:
            tokens = self.word(piece)
            if total + tokens > budget:
                within, stop, cut = self.word_prefixes(piece), 0, start
                for place, character in enumerate(plain[start:end], start + 1):
                    stop += len(character.encode())
                    if total + within[stop - 1] <= budget:
                        cut = place
                return plain[:cut]
            total += tokens
        return plain


@lru_cache(maxsize=2)
def load_counter(tokenizer_file: str) -> PrefixCounter:
    """The counter of a tokenizer file, built once per Python worker."""
    return PrefixCounter(Tokenizer.from_file(tokenizer_file))


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        counter = load_counter(tokenizer_file)
        return pa.array([counter.count(value.as_py() or "") for value in texts], type=pa.int64())

    return counts(text)


def prefix_token_counts(text: Column, tokenizer_file: str) -> Column:
    """Tokens of every prefix of the normalised text: element i holds those of its first i characters."""

    @F.arrow_udf("array<int>")
    def counts(texts: pa.Array) -> pa.Array:
        counter = load_counter(tokenizer_file)
        return pa.array([counter.prefix_counts(value.as_py() or "") for value in texts], type=pa.list_(pa.int32()))

    return counts(text)


def truncated(text: Column, tokenizer_file: str, budget: int = TOKEN_LIMIT) -> Column:
    """The start of each normalised text that fits into ``budget`` tokens."""

    @F.arrow_udf("string")
    def starts(texts: pa.Array) -> pa.Array:
        counter = load_counter(tokenizer_file)
        return pa.array([counter.fitting_prefix(value.as_py() or "", budget) for value in texts], type=pa.string())

    return starts(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context of a model."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
