"""Byte-level BPE encoding and decoding with a rank file.

``encode`` turns a text column into token ids and ``decode`` turns ids back
into the exact bytes. Texts are encoded whole. A long text is first cut where a
gap follows a visible character: no match of the split pattern runs across such
a place, so the pieces give the same ids as the text in one go.

Null counts as an empty text and has no tokens. Strings that look like special
tokens are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters encoded in one call.
PIECE_CHARS = 50_000
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: White space as the split pattern sees it, and long runs of it.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_GAP = re.compile(f"(?<!{_SPACE}){_SPACE}{{1000,}}")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a local rank file, loaded once per Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text into pieces of at least ``piece_chars`` that encode independently."""
    start = 0
    while len(text) - start > piece_chars:
        cut = _SAFE_CUT.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def text_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The token ids of a text of any length."""
    ids, start = [], 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        for piece in safe_pieces(text[start : gap.start()]):
            ids += encoding.encode_ordinary(piece)
        ids += encoding._encode_single_piece(text[gap.start() : end])
        start = end
    for piece in safe_pieces(text[start:]):
        ids += encoding.encode_ordinary(piece)
    return ids


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of each text, as an array of integers."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array([text_ids(encoding, value.as_py() or "") for value in texts], type=pa.list_(pa.int32()))

    return token_ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that the token ids stand for."""

    @F.arrow_udf("binary")
    def token_bytes(rows: pa.Array) -> pa.Array:
        encoding = load_encoding(rank_file)
        return pa.array([encoding.decode_bytes(row.as_py() or []) for row in rows], type=pa.binary())

    return token_bytes(ids)


def encoded_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """The documents with token_ids, and ``intact``: whether the ids decode to the very same text.

    They replace input columns of these names.
    """
    names = [name for name in documents.columns if name not in ("token_ids", "intact")]
    encoded = documents.select(*[F.col(f"`{n}`") for n in names], encode(F.col("text"), rank_file).alias("token_ids"))
    same = decode(F.col("token_ids"), rank_file) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("intact", same)


def encoding_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    encoded = documents.select("doc_id", encode(F.col("text"), rank_file).alias("token_ids"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), rank_file), 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report both digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return encoding_digests(documents, os.path.join(folder, RANK_FILE))
