"""BPE encoding and decoding with forced word-internal cuts.

Merging starts from single bytes and only ever joins neighbours into vocabulary
tokens.  Two neighbouring bytes that stand side by side in no token can therefore
never end up in one: the word is surely cut between them.  Words are split at all such
places, the fragments are merged on their own, and their ids are joined.  What stands
between two white spaces repeats, so most ids come from a cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kensa.llm.shared import read_table

WORD_END = "</w>"
#: Characters of scripts that Unicode still extends.  What counts as a letter there
#: depends on the Unicode version, so the tokenizer's own splitter finds the words.
#: Control characters are among them: Python takes some for white space.
UNSETTLED = regex.compile("[^\\t-\\r\\x20-\\u04ff\\u2000-\\u206f\\u3000-\\u30ff\\u4e00-\\u9fa5\\uac00-\\ud7a3]")
#: Chunks and words, of each, whose ids a task remembers.
CACHED = 1 << 18


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is printable, else the next unused one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class ByteFragmentEncoder:
    """Encodes texts as a lower-casing, word-end BPE tokenizer file says."""

    def __init__(self, definition: bytes):
        tokenizer = json.loads(definition)
        library = Tokenizer.from_str(definition.decode())
        self.library_normalise = library.normalizer.normalize_str
        self.library_split = library.pre_tokenizer.pre_tokenize_str
        self.merge_last = library.model.tokenize
        vocabulary = tokenizer["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        steps = tokenizer["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.character = byte_characters()
        self.joined = {text[i:i + 2] for token in vocabulary for text in [token.removesuffix(WORD_END)]
                       for i in range(len(text) - 1)}
        self.encode_chunk = _Cache(self._encode_chunk)
        self.encode_word = _Cache(self._encode_word)
        tokenizer["model"]["end_of_word_suffix"] = None
        self.merge_inner = Tokenizer.from_str(json.dumps(tokenizer)).model.tokenize
        self.token = {i: t for t, i in (vocabulary | self.special).items()}

    def fragments(self, symbols: str) -> list[str]:
        """Parts of a word between sure cuts."""
        cuts = [i + 1 for i in range(len(symbols) - 1) if symbols[i:i + 2] not in self.joined]
        return [symbols[i:j] for i, j in zip([0, *cuts], [*cuts, len(symbols)])]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        return self._encode_symbols("".join([self.character[b] for b in word.encode()]))

    def _encode_symbols(self, symbols: str) -> tuple[int, ...]:
        *inner, last = self.fragments(symbols)
        ids = [token.id for part in inner for token in self.merge_inner(part)]
        return (*ids, *[token.id for token in self.merge_last(last)])

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of what stands between two white spaces."""
        return tuple([i for word in self.words.findall(normalise(chunk)) for i in self.encode_word[word]])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text.  Special tokens written out in it get their ids."""
        parts = self.specials.split(text) if "<|" in text else [text]
        ids: list[int] = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
            elif UNSETTLED.search(part):
                for symbols, _ in self.library_split(self.library_normalise(part)):
                    ids += self._encode_symbols(symbols)
            else:
                for chunk in map(self.encode_chunk.__getitem__, part.split()):
                    ids += chunk
        return np.array(ids, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, word ends shown, with a space between them."""
        return " ".join(map(self.token.__getitem__, ids.tolist()))


class _Cache(dict):
    """A dict that fills itself and starts again when it is full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> tuple[int, ...]:
        made = self.make(key)
        if len(self) >= CACHED:
            self.clear()
        self[key] = made
        return made


def normalise(text: str) -> str:
    """NFC, then lower case character by character (no special final sigma)."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


@cache
def _encoder(tokenizer: bytes) -> ByteFragmentEncoder:
    return ByteFragmentEncoder(tokenizer)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns doc_id, ids (array of int) and decoded, one row per input row.  A null text
    counts as empty and gives no ids; a null id stays null.  Texts are encoded where
    they lie, without a shuffle; a text of any length is encoded whole.
    """
    return _each_encoded(docs, tokenizer_file, id_column, text_column, "doc_id long, ids array<int>, decoded string",
                         lambda ids, decoded: (ids.view(np.int32), decoded))


def encoding_digests(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The same encoding and decoding, with n_tokens and SHA-256 digests of the ids (as
    little-endian 32-bit integers) and of the decoded text in place of both."""
    return _each_encoded(docs, tokenizer_file, id_column, text_column,
                         "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                         lambda ids, decoded: (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                                               hashlib.sha256(decoded.encode()).hexdigest()))


def _each_encoded(docs: DataFrame, tokenizer_file: str, id_column: str, text_column: str, schema: str, shape):
    with open(tokenizer_file, "rb") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())
    types = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    fields = [(name, types[kind]) for name, kind in (f.split(" ") for f in schema.split(", "))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                for text in part["text"]:
                    ids = encoder.encode(text.as_py() or "")
                    rows.append(shape(ids, encoder.decode(ids)))
                columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), fields[1:])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], [name for name, _ in fields])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(encode, schema))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding digests of every document with the tokenizer in TOKENIZER_DIR."""
    return encoding_digests(read_table(spark, folder, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
