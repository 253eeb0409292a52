"""SentencePiece BPE encoding and decoding of whole texts, by backtracking over longest matches.

Merging pairs in order of their scores gives exactly one sequence in which all neighbours are
compatible: merging the text of two neighbours alone gives those two pieces again. That sequence
is found from left to right. At each place the longest piece is tried first, then ever shorter
ones; a place from which no piece leads on is marked as failed and never entered again, so the
work stays in proportion to the text.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.llm.batches import in_parts

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a space in pieces.
SPACE = "▁"
#: Longest part of a text whose ids are remembered, and how many parts and pairs of pieces are.
REMEMBERED_CHARS = 40
REMEMBERED_PARTS = 1 << 19
REMEMBERED_PAIRS = 1 << 18

codecs.register_error("each_byte_replaced", lambda error: ("�", error.start + 1))


def model_path(tokenizer_dir: str | None = None) -> str:
    """The model file in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _parts_pattern(pieces: Iterable[str]) -> str:
    """Pattern of the parts of a normalized text that no piece joins: spaces and signs with the letters after them.

    That holds if no piece has a space after another character, or a sign after a letter. Letters that a sign follows in
    some piece count as signs; if a piece has an inner space, the whole text is one part.
    """
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:])}
    if any(b == SPACE != a for a, b in pairs):
        return "(?s:.+)"
    signs: set[str] = set()
    while more := {a for a, b in pairs if a.isalnum() and a not in signs and b != SPACE and (b in signs or not re.match(r"[^\W_]", b))}:
        signs |= more
    lone = re.escape("".join(set(map(chr, range(128))) - set("".join(pieces))))
    also = re.escape("".join(signs)) + "_"
    letter, sign = rf"[^\W{also}]", rf"(?:[^\w{SPACE}{lone}]|[{also}])"
    return rf"{SPACE}?\w+(?<![{also}])|{SPACE}*{sign}*{letter}+|{SPACE}*{sign}+|{SPACE}+|[{lone}]"


class Remembered(dict):
    """Results of a function of short texts; all are forgotten when there are too many."""

    def __init__(self, function: Callable[[str], bytes], most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        found = self[text] = self.function(text)
        return found


class PieceCodec:
    """Encodes and decodes with the pieces, scores and normalization rules of a BPE model that falls back to bytes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        texts = [self.model.id_to_piece(i) for i in ids]
        special = [i for i in ids if self.model.is_control(i) or self.model.is_unknown(i)]
        byte_ids = [i for i in ids if self.model.is_byte(i)]
        self.ids = {texts[i]: i for i in set(ids) - set(special) - set(byte_ids)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(texts[i][3:5], 16): i for i in byte_ids}
        self.parts = re.compile(_parts_pattern(self.ids))

        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[0])
                        for piece in self.ids if len(piece) > 1}

        self.spaced = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        self.decoded = [text.replace(SPACE, " ").encode() for text in texts]
        for i in special:
            self.decoded[i] = " ⁇ ".encode() if self.model.is_unknown(i) else b""
        for value, i in self.byte_ids.items():
            self.decoded[i] = bytes([value])
        self.follow = lru_cache(REMEMBERED_PAIRS)(self._follow)
        self.part_ids = Remembered(self._part_ids, REMEMBERED_PARTS)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: the pair of the highest score is merged first, of equal ones the leftmost."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _follow(self, left: str, right: str | None) -> str | None:
        """The longest piece that `right` begins with and that is compatible with `left` before it."""
        while right and left and self.merge(left + right) != [left, right]:
            right = self.shorter.get(right)
        return right

    def _match(self, text: str, at: int, longest: dict[int, str]) -> None:
        """Note the longest piece at `at`, and at the places that longest pieces lead to from there, up to a known one."""
        for last, piece in self.matcher.iter_long(text, at):
            start = last + 1 - len(piece)
            if start > at:
                longest.update(zip(range(at, start), text[at:start]))
            if start in longest:
                return
            longest[start] = piece
            at = last + 1
        longest.update(zip(range(at, len(text)), text[at:]))

    def pieces(self, text: str) -> list[str]:
        """Pieces of a normalized text; a character that the model lacks is a piece of its own."""
        follow, size = self.follow, len(text)
        found: list[str] = []
        at, before = 0, ""
        for last, piece in self.matcher.iter_long(text):  # as long as the longest pieces fit, they are the answer
            if at + len(piece) != last + 1 or follow(before, piece) != piece:
                break
            found.append(piece)
            at, before = last + 1, piece
        if at == size:
            return found

        longest: dict[int, str] = {}
        failed = bytearray(size + 1)
        self._match(text, at, longest)
        piece = follow(before, longest[at])
        while True:
            while piece and failed[at + len(piece)]:
                piece = follow(before, self.shorter.get(piece))
            if piece:
                found.append(piece)
                at, before = at + len(piece), piece
                if at == size:
                    return found
                if at not in longest:
                    self._match(text, at, longest)
                piece = follow(before, longest[at])
            else:
                failed[at] = 1
                piece = found.pop()
                at -= len(piece)
                before = found[-1] if found else ""

    def _part_ids(self, part: str) -> bytes:
        ids = array("i")
        for piece in self.pieces(part):
            known = self.ids.get(piece)
            if known is None:
                ids.extend(map(self.byte_ids.__getitem__, piece.encode()))
            else:
                ids.append(known)
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        text = self.model.normalize(text)
        parts = self.parts.findall(text)
        if max(map(len, parts), default=0) <= REMEMBERED_CHARS:
            return b"".join(map(self.part_ids.__getitem__, parts))
        return b"".join([self.part_ids[part] if len(part) <= REMEMBERED_CHARS else self._part_ids(part) for part in parts])

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space that encoding puts before a text."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "each_byte_replaced")
        first = next((i for i in ids if self.decoded[i]), None)
        return text[1:] if first in self.spaced else text


@lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Piece ids of every document, without begin or end ids.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id, n_tokens and ids. A null or
    empty text has no ids. `path` names the model file on every executor.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in in_parts(batches, "text"):
            found = [codec.encode(text.as_py() or "") for text in batch.column("text")]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()), ids], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(of_batches, "doc_id long, n_tokens long, ids array<int>")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """The rows of `encoded` with a column `decoded`: the text that `ids` stand for.

    Null ids decode to an empty text. `encoded` must not have a column of that name yet.
    """
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in in_parts(batches, "ids"):
            lists = batch.column("ids")
            ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            texts = pa.array([codec.decode(part.tolist()) for part in np.split(ids, ends[:-1])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema.names)

    return encoded.mapInArrow(of_batches, schema)
