"""SentencePiece encoding and decoding of whole texts for merge-type (BPE) vocabularies."""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices

SPACE = "▁"  # the sign that stands for a space in pieces
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
CACHED_WORDS = 400_000  # in each of two generations, together up to 200 MB in every Python worker


def merge_word(word: str, ranks: dict[str, float]) -> list[str]:
    """Merges the characters of a word into pieces, best-ranked (lowest) adjacent pair first.

    The agenda holds every adjacent pair whose union is a piece, by rank and then from the
    left. A pair taken from it counts only if both its symbols are still as they were.
    """
    agenda = [(rank, i, i + 1, pair) for i, pair in enumerate(map(str.__add__, word, word[1:]))
              if (rank := ranks.get(pair)) is not None]
    if not agenda:
        return list(word)
    heapq.heapify(agenda)
    symbols: list[str] = list(word)
    n = len(symbols)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    while agenda:
        _, i, j, pair = heapq.heappop(agenda)
        if not symbols[i] or not symbols[j] or len(symbols[i]) + len(symbols[j]) != len(pair):
            continue
        symbols[i], symbols[j] = pair, ""
        before, after = left[i], right[j]
        right[i] = after
        if before >= 0 and (rank := ranks.get(wider := symbols[before] + pair)) is not None:
            heapq.heappush(agenda, (rank, before, i, wider))
        if after < n:
            left[after] = i
            if (rank := ranks.get(wider := pair + symbols[after])) is not None:
                heapq.heappush(agenda, (rank, i, after, wider))
    return [s for s in symbols if s]


class _Known(dict):
    """The ids of words as 32-bit numbers; a word that is asked for the first time is encoded.

    Words of the older generation that occur again move to this one, so common words stay when
    the older one is given up.
    """

    def __init__(self, encode, older: dict[str, bytes]):
        self.encode, self.older, self.unchecked = encode, older, []

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array("i", self.encode(word)).tobytes()
            self.unchecked.append(word)
        self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model.

    Words are encoded by the agenda and remembered; every word that is new is checked once
    against the sentencepiece library. The vocabulary must not have pieces that go on past a
    space after other characters, which lets words be encoded one by one.
    """

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)
        self.ids = {lib.id_to_piece(i): i for i in range(lib.vocab_size()) if not special(i)}
        self.ranks = {p: -lib.get_score(i) for p, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the vocabulary has pieces that span words")
        if lib.normalize("Ａ  b ") != f"{SPACE}Ａ{SPACE}{SPACE}b{SPACE}":
            raise ValueError("the model changes texts before encoding them")
        self.known = _Known(self.word_ids, {})

    def word_ids(self, word: str) -> list[int]:
        out: list[int] = []
        for piece in merge_word(word, self.ranks):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.bytes[b] for b in piece.encode()]
        return out

    def check(self) -> None:
        """Holds the encoding of all new words against the library's."""
        new, self.known.unchecked = self.known.unchecked, []
        # Every word starts with a space sign, which the library puts before each text itself.
        theirs = self.library.encode([w[1:] for w in new], num_threads=1)
        for word, other in zip(new, theirs):
            if self.known[word] != array("i", other).tobytes() and word != SPACE:
                raise ValueError(f"encoding differs from the library's for {word!r}")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of every text with the end id last; an empty text has the end id alone."""
        if len(self.known) > CACHED_WORDS:
            self.known = _Known(self.word_ids, dict(self.known))
        end = array("i", [self.library.eos_id()]).tobytes()
        ids_of, out = self.known.__getitem__, []
        for text in texts:
            words = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            ids = b"".join([*map(ids_of, words), end])
            out.append(memoryview(ids).cast("i").tolist())
        self.check()
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


_codecs: dict[str, PieceCodec] = {}  # one per worker process and model


def _codec(model: bytes) -> PieceCodec:
    key = hashlib.sha256(model).hexdigest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """The ids of every whole text and the text they decode to: doc_id, ids, decoded.

    The end id closes each list; there is no start id and no sampling. NULL texts count as
    empty and give the end id alone. Rows are independent: repeated ids and NULL ids pass
    through, other columns are ignored. The model file is read where the job is built and
    sent to the tasks.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in slices(batch):
                ids = codec.encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.list_(pa.int32())),
                     pa.array(codec.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        convert, "doc_id bigint, ids array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Length and digests of encoded documents: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
