"""Encode texts into subword ids with a merge-type SentencePiece vocabulary, and decode them.

A merge encoding has two properties that make a table over prefixes enough:
every prefix of a word has exactly one last token, and a row of tokens is the
encoding of its text exactly when every two neighbours are the encoding of
theirs.  So the table is filled from left to right: an automaton gives all
vocabulary entries that end at a position, and the one that is compatible
with the last token of the prefix before it is stored.  The ids are then read
backwards from the end.  The time is linear in the length of a word.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.common import read, with_python

SPACE = "▁"  # how the vocabulary writes a blank
#: Encoded words that a task remembers, in two generations of this size.
REMEMBERED_WORDS = 150_000
REMEMBERED_PAIRS = 2_000_000


class PieceEncoder:
    """Encoder for one vocabulary file; gives the ids that the sentencepiece library gives."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_byte(i) or self.library.is_unused(i)}
        self.piece = [self.library.id_to_piece(i) for i in range(size)]
        self.id = {p: i for i, p in enumerate(self.piece) if i not in special}
        self.score = {p: self.library.get_score(i) for p, i in self.id.items()}
        self.decimal = [str(i) for i in range(size)]
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.id):
            raise ValueError("the vocabulary joins words, so texts can't be cut at blanks and line ends")
        if self.library.normalize("  ﬁ ") != SPACE * 3 + "ﬁ" + SPACE:
            raise ValueError("the vocabulary rewrites texts before it encodes them")
        self.ends = ahocorasick.Automaton()
        for p, i in self.id.items():
            if self._merged(p) == [p]:  # others never come out of merges
                self.ends.add_word(p, (i, len(p)))
        self.ends.make_automaton()
        self.fits: dict[int, bool] = {}
        self.new: dict[str, tuple[int, ...]] = {}
        self.old: dict[str, tuple[int, ...]] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by the definition: the best-scored pair is merged, the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: (self.score.get(parts[k] + parts[k + 1], -1e30), -k))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _fit(self, pair: int) -> bool:
        """Whether two tokens stay as they are when their joint text is encoded."""
        left, right = self.piece[pair >> 20], self.piece[pair & 0xFFFFF]
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        self.fits[pair] = ok = self._merged(left + right) == [left, right]
        return ok

    def word(self, word: str) -> tuple[int, ...]:
        """The ids of a run of text that merges don't leave."""
        last = [-1] * (len(word) + 1)  # id of the last token of each prefix; below 0: a character without one
        length = [1] * (len(word) + 1)
        fits = self.fits
        for end, (token, size) in self.ends.iter(word):
            end += 1
            before = last[end - size] if end > size else -1
            if last[end] < 0:
                pair = before << 20 | token
                if before < 0 or (fits[pair] if pair in fits else self._fit(pair)):
                    last[end], length[end] = token, size
        ids, at = [], len(word)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
            else:
                ids += [self.bytes[b] for b in reversed(word[at - 1].encode())]
            at -= length[at]
        return tuple(reversed(ids))

    @staticmethod
    def _words(text: str) -> list[str]:
        """The text cut before each run of blanks and around line ends, which no merge crosses."""
        if "  " in text or SPACE in text or text[0] == " ":
            return re.findall(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        ids: list[int] = []
        if text:
            new, old = self.new, self.old
            for word in self._words(text):
                found = new.get(word)
                if found is None:
                    found = old.get(word) or self.word(word)
                    if len(word) <= 64:
                        new[word] = found
                ids += found
            if len(new) > REMEMBERED_WORDS:
                self.old, self.new = new, {}
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_file: str) -> PieceEncoder:
    """The encoder of a vocabulary file, built once per process."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
        gc.freeze()  # the tables stay, so the collector need not visit them again and again
    return _encoders[model_file]


def digest(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


def encode_documents(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """Encode and decode every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_tokens, ids_sha256, decoded_sha256`` (digests of the decimal ids
    joined by commas and of the decoded text) and, if ``with_ids``, ``ids``.

    A null or empty text has no ids.  Repeated rows give repeated rows, a
    null id stays null.  The vocabulary file must be readable on the executors.
    """
    with_python(docs.sparkSession)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for text in part.column("text"):
                    ids = pieces.encode(text.as_py() or "")
                    rows.append((len(ids), digest(",".join(map(pieces.decimal.__getitem__, ids))), digest(pieces.decode(ids)), ids)[:3 + with_ids])
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encoded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the vocabulary in the folder TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read(spark, data_dir, "documents", "doc_id", "text"), model_file, with_ids=False)
