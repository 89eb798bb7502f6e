"""Token counts that are kept up to date while documents are edited.

A document is cut into segments at places where the tokenizer surely starts a new
pre-token: before a space between two letters.  A binary tree over the segments holds the
characters and tokens below each node.  An edit descends to the segments that it touches,
takes in a neighbour where the cut beside it is no longer sure, encodes only those again,
and corrects the sums above them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a segment, at least.
SEGMENT = 256
#: How the tokenizer of the rank file cuts text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SEGMENTS = regex.compile(rf".{{{SEGMENT},}}?\p{{L}}(?= \p{{L}})|.+", regex.DOTALL)
_SURE_START, _SURE_END = regex.compile(r" \p{L}"), regex.compile(r"\p{L}\Z")


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


class TokenTree:
    """The segments of one text and their sums.  Node 1 is the root, the children of n
    are 2n and 2n + 1, and the leaves are the segments."""

    def __init__(self, segments: list[str], tokens: list[int], count):
        self.count, self.segments, self.encoded = count, segments or [""], 0
        self.width = 1 << (len(self.segments) - 1).bit_length()
        pad = [0] * (self.width - len(self.segments))
        self.chars = [0] * self.width + [len(s) for s in self.segments] + pad
        self.tokens = [0] * self.width + (tokens or [0]) + pad
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and its place there; the end of the text
        belongs to the last segment with characters."""
        place, past = min(place, self.chars[1]), 0
        if place == self.chars[1] and place:
            place, past = place - 1, 1
        node = 1
        while node < self.width:
            node *= 2
            if place >= self.chars[node]:
                place -= self.chars[node]
                node += 1
        return min(node - self.width, len(self.segments) - 1), place + past

    def _set(self, leaf: int, text: str) -> None:
        self.segments[leaf] = text
        node = leaf + self.width
        self.chars[node], self.tokens[node] = len(text), self.count(text) if text else 0
        self.encoded += len(text)
        while node := node // 2:
            self._add_up(node)

    def _beside(self, leaf: int, step: int) -> int | None:
        """The next segment that has characters."""
        leaf += step
        while 0 <= leaf < len(self.segments) and not self.segments[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.segments) else None

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from start to end (exclusive)."""
        (first, before), (last, after) = self._leaf(start), self._leaf(max(start, end))
        new = self.segments[first][:before] + text + self.segments[last][after:]
        while (left := self._beside(first, -1)) is not None and not _SURE_START.match(new):
            new, first = self.segments[left] + new, left
        while (right := self._beside(last, 1)) is not None and not _SURE_END.search(new, max(0, len(new) - 1)):
            new, last = new + self.segments[right], right
        for leaf in range(first + 1, last + 1):
            if self.segments[leaf]:
                self._set(leaf, "")
        self._set(first, new)


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """The documents with n_tokens and ``segments``, their segments' (chars, tokens) in
    order, from which a later edit can rebuild the tree without encoding.  A null text
    has no tokens and no segments; texts are encoded whole."""
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks.value).encode_ordinary
        for batch in batches:
            found = [[{"chars": len(s), "tokens": len(encode(s))} for s in _SEGMENTS.findall(text.as_py() or "")]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([sum(s["tokens"] for s in f) for f in found], pa.int64()),
                 pa.array(found, pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())])))],
                [*batch.schema.names, "n_tokens", "segments"])

    kept = docs.drop("n_tokens", "segments")
    schema = kept.limit(0).select("*", F.lit(0).cast("long").alias("n_tokens"),
                                  F.expr("cast(null as array<struct<chars: int, tokens: int>>)").alias("segments")).schema
    return kept.mapInArrow(count, schema)


def apply_edits(counted: DataFrame, rank_file: str) -> DataFrame:
    """Edit the texts and correct their token counts.

    ``counted`` comes from count_tokens and has ``edits``, an array of (start, end, text):
    each puts text in place of the original characters from start to end (exclusive).
    They apply from the back, so the places of the others stay right; where two overlap,
    the earlier one ends where the later one starts.  Places beyond the text mean its
    end, a null text an empty one, and an edit without a start or end is left out.

    Returns the input columns with text, n_tokens and segments brought up to date and edits
    gone, with tokens_before and encoded_chars (how many characters were encoded again).
    """
    with open(rank_file, "rb") as file:
        ranks = counted.sparkSession.sparkContext.broadcast(file.read())

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks.value).encode_ordinary
        for batch in batches:
            changed: dict[str, list] = {name: [] for name in ("text", "n_tokens", "segments", "encoded_chars")}
            for old, segments, edits in zip(*(batch[c].to_pylist() for c in ("text", "segments", "edits"))):
                text, parts, at = old or "", [], 0
                for segment in segments or []:
                    parts.append(text[at:at + segment["chars"]])
                    at += segment["chars"]
                tree = TokenTree(parts, [s["tokens"] for s in segments or []], lambda s: len(encode(s)))
                usable = [e for e in edits or [] if e and e["start"] is not None and e["end"] is not None]
                limit = len(text)
                for e in sorted(usable, key=lambda e: (e["start"], e["end"]), reverse=True):
                    start = min(max(e["start"], 0), limit)
                    tree.replace(start, min(max(e["end"], start), limit), e["text"] or "")
                    limit = start
                changed["text"].append("".join(tree.segments) if usable else old)
                changed["n_tokens"].append(tree.tokens[1])
                changed["segments"].append([{"chars": len(s), "tokens": n}
                                            for s, n in zip(tree.segments, tree.tokens[tree.width:]) if s])
                changed["encoded_chars"].append(tree.encoded)
            columns = {name: pa.array(changed[name], batch[name].type) if name in changed else batch[name]
                       for name in batch.schema.names if name != "edits"}
            columns |= {"tokens_before": batch["n_tokens"], "encoded_chars": pa.array(changed["encoded_chars"], pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    counted = counted.drop("tokens_before", "encoded_chars")
    schema = counted.drop("edits").limit(0).select("*", F.lit(0).cast("long").alias("tokens_before"),
                                                   F.lit(0).cast("long").alias("encoded_chars")).schema
    return counted.mapInArrow(edit, schema)

