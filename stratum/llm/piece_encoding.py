"""SentencePiece encoding that keeps, for every piece, its byte span in the source text.

A text is first normalised: at each position the longest prefix known to the model's
compiled character map is replaced, white space becomes the piece marker, and every
normalised byte remembers the source byte it came from.  The normalised text is then cut
before white space, where no piece of the vocabulary reaches across, and each distinct
word is encoded once by the model's merges.  Piece lengths, summed up and looked up in
the alignment, give the spans.

Null text counts as empty; empty text has no pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.batches import slices, texts

SPACE = "▁"
VOCABULARY = "piece_bpe_32k.model"
#: Characters of distinct words whose encodings a worker keeps before it starts afresh.
KEPT_CHARACTERS = 4_000_000
_WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")
_NORMAL, _BYTE = 1, 6


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 prefixes, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self._texts = compiled[4 + size :]

    def replace(self, data: bytes, at: int) -> tuple[bytes, int]:
        """The replacement of the longest known prefix of ``data[at:]`` and its length; else the next character itself."""
        found, length = -1, 0
        if self._units:
            node = self._offset(self._units[0])
            for k in range(at, len(data)):
                node ^= data[k]
                unit = self._units[node] if node < len(self._units) else 0
                if unit & 0x800000FF != data[k]:
                    break
                node ^= self._offset(unit)
                if unit >> 8 & 1:
                    found, length = self._units[node] & 0x7FFFFFFF, k + 1 - at
        if length:
            return self._texts[found : self._texts.index(b"\0", found)], length
        first = data[at]
        width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
        return data[at : at + width], width

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


def _words(normal: str) -> list[str]:
    """The words of a normalised text without their first markers; further white space stays with the word after it."""
    return _WORD.findall(normal) if SPACE * 2 in normal else normal.split(SPACE)[1:]


class Encoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if not (proto.trainer_spec.byte_fallback and rules.add_dummy_prefix) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models with byte fallback and white space before every word are supported")
        if any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces):
            raise ValueError("only models whose pieces end before white space are supported")
        self._squeeze = rules.remove_extra_whitespaces
        self._map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.encode() if p.type == _NORMAL else b""
                   for p in proto.pieces]
        self._bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self._lengths = np.array([len(b) for b in spelled], dtype=np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        # Words arrive normalised, so the model that merges them must not normalise again.
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces = "identity", False, False
        rules.escape_whitespaces = False
        self._merger = SentencePieceProcessor(model_proto=proto.SerializeToString())
        #: The packed piece ids of each word met so far, by the word without its first marker.
        self._known: dict[str, bytes] = {}
        self._kept = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte offset."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, dtype=np.int32)
        if self._map is None and not self._squeeze:
            source = np.frombuffer(data, dtype=np.uint8)
            places = np.repeat(np.arange(len(data), dtype=np.int32), np.where(source == 32, 3, 1))
            return SPACE + text.replace(" ", SPACE), np.concatenate([[0, 0, 0], places, [len(data)]]).astype(np.int32)
        return self._normalise_by_map(data)

    def _normalise_by_map(self, data: bytes) -> tuple[str, np.ndarray]:
        mapping, out, places = self._map or CharacterMap(b"\0\0\0\0"), [], []
        marker, at, after_space, end = SPACE.encode(), 0, self._squeeze, 0
        while at < len(data):
            new, length = mapping.replace(data, at)
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not out:
                    out.append(marker)
                    places += [at] * 3
                told = new.replace(b" ", marker)
                out.append(told)
                places += [at] * len(told)
                after_space = self._squeeze and new.endswith(b" ")
                end = at + length
            at += length
        joined = b"".join(out)
        while self._squeeze and joined.endswith(marker):
            joined = joined[:-3]
            end = places[len(joined)]
        return joined.decode(), np.array([*places[: len(joined)], end], dtype=np.int32)

    def encode(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, first byte, end byte) arrays of each text."""
        normal = [self.normalise(t) for t in parts]
        words = [_words(t) for t, _ in normal]
        self._learn(list(set().union(*words).difference(self._known)))
        out = []
        for own, (_, places) in zip(words, normal):
            ids = np.frombuffer(b"".join(map(self._known.__getitem__, own)), dtype=np.int32)
            edges = places[np.concatenate([[0], np.cumsum(self._lengths[ids])])]
            out.append((ids, edges[:-1], edges[1:]))
        if self._kept > KEPT_CHARACTERS:
            self._known.clear()
            self._kept = 0
        return out

    def _learn(self, words: list[str]) -> None:
        if words:
            for word, ids in zip(words, self._merger.encode([SPACE + w for w in words], num_threads=1)):
                self._known[word] = array("i", ids).tobytes()
            self._kept += sum(map(len, words))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell, without the white space that encoding puts first."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(int(lengths.sum())) + np.repeat(self._starts[ids] - ends + lengths, lengths)
        return self._bytes[at].tobytes().decode(errors="replace").replace(SPACE, " ").removeprefix(" ")


def encode(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``token_ids``, and the pieces' byte spans as ``starts`` and ``stops``."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    model = documents.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def pieces(batches):
        encoder = Encoder(model.value)
        for part in slices(batches, "text"):
            found = encoder.encode(texts(part, "text"))
            edges = pa.array(np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]), pa.int32())
            lists = [pa.ListArray.from_arrays(edges, pa.array(np.concatenate(column))) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays([part["id"], *lists], ["id", "token_ids", "starts", "stops"])

    kind = documents.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(pieces, f"id {kind}, token_ids array<int>, starts array<int>, stops array<int>"
                           ).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` spell, to the id and the ids."""
    rows = encoded.select(F.col(id_column).alias("id"), "token_ids")
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def spell(batches):
        encoder = Encoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                spelled = [encoder.decode(ids.values.to_numpy()) for ids in part["token_ids"]]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["token_ids"], pa.array(spelled, pa.string())], ["id", "token_ids", "decoded"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(spell, f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed("id", id_column)


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fingerprints(documents: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of pieces, a digest of the ids and one of the text decoded from them."""
    return decode(encode(documents, model_path), model_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document with the 32k-piece vocabulary."""
    return fingerprints(spark.read.parquet(f"{source_dir}/documents.parquet"), default_model())
