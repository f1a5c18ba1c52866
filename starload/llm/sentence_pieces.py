"""SentencePiece models of the merging kind: texts to piece ids and back.

Such a model starts from single characters and keeps joining the neighbours
whose union is the best piece. The same result is found here without merging
the text: a row of pieces is the encoding exactly if every two neighbours, put
together and merged anew, fall apart into the same two. So the encoder walks
through the text, takes the longest piece at each place (Aho-Corasick finds
them all in one pass), falls back to shorter ones until the piece goes with
the one before, and steps back where none does. Each place has at most one
valid row of pieces that leads to it; one that led nowhere is marked in a bit
field and never tried again, so the work grows with the length of the text.

Texts are cut where no piece of the model can span, mostly between words, and
each worker keeps the ids of the parts it has seen.

Defined results: a null text is empty, and an empty one has only its begin and
end ids; ids are packed as little-endian unsigned 32-bit numbers; rows may
repeat; other columns are kept, but for one with the name of the new one.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Parts, and pairs of pieces, that a worker remembers, and the longest part it keeps.
KNOWN = 500_000
LONGEST_KNOWN = 32
NEVER = -float("inf")


class MergePieces:
    """Encoder and decoder for the model whose file has the content ``model``."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.names = self.library.id_to_piece(list(range(size)))
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        ids = {self.names[i]: i for i in range(size) if not (
            self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))}
        self.scores = {piece: self.library.get_score(i) for piece, i in ids.items()}
        self.cuts = _cuts({p for p in ids if len(p) > 1})
        self.begin, self.end = _packed(self.library.bos_id()), _packed(self.library.eos_id())
        self.packed = [_packed(i) for i in range(size)]

        self.automaton = ahocorasick.Automaton()
        for piece, i in ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        # Two more numbers stand for a character that is no piece, and for the beginning.
        self.other, self.none = size, size + 1
        self.names += ["", ""]
        self.lengths = [len(name) for name in self.names]
        self.lengths[self.other] = 1
        self.shorter = [-1] * (size + 2)
        for piece, i in ids.items():
            self.shorter[i] = next((ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in ids), -1)
        self.known: dict[str, bytes] = {}
        self.fitting: dict[int, bool] = {}

        self.surfaces = [b"" if self.library.is_control(i) else self.names[i].replace(SPACE, " ").encode()
                         for i in range(size)]
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        self.surfaces[self.library.unk_id()] = self.library.decode([self.library.unk_id()]).encode()

    # ------------------------------------------------------------ encoding

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` between the begin and the end id."""
        known, out = self.known, [self.begin]
        for part in self.cuts.findall(self.library.normalize(text)):
            out.append(known.get(part) or self._part(part))
        out.append(self.end)
        return b"".join(out)

    def _part(self, part: str) -> bytes:
        """The ids of a part that is not known yet."""
        out, at = [], 0
        for piece in self.pieces(part):
            out.append(self._other(part[at]) if piece == self.other else self.packed[piece])
            at += self.lengths[piece]
        ids = b"".join(out)
        if len(part) <= LONGEST_KNOWN:
            if len(self.known) >= KNOWN:
                self.known.clear()
            self.known[part] = ids
        return ids

    def _other(self, character: str) -> bytes:
        """A character that is no piece: its bytes, if the model has pieces for them."""
        return b"".join(self.packed[self.bytes[b]] for b in character.encode()) if self.bytes else _packed(self.library.unk_id())

    def pieces(self, text: str) -> list[int]:
        """The pieces that merging would leave of ``text``."""
        lengths, shorter, fitting = self.lengths, self.shorter, self.fitting
        longest = [self.other] * len(text) + [-1]
        for last, piece in self.automaton.iter(text):  # by their ends, so longer ones come later
            longest[last + 1 - lengths[piece]] = piece
        failed = bytearray(len(text) // 8 + 1)
        path = [self.none]
        at, piece = 0, longest[0]
        while at < len(text):
            before = path[-1] * len(lengths)
            while piece >= 0:
                end = at + lengths[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = fitting.get(before + piece)
                    if self._fits(path[-1], piece) if fits is None else fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                path.append(piece)
                at = end
                piece = longest[at]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at -= lengths[piece]
                piece = shorter[piece]
        return path[1:]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the two pieces anew leaves them as they are."""
        parts = [*self.names[left], *self.names[right]]
        border = len(self.names[left])  # parts before it belong to the left piece
        score = lambda i: self.scores.get(parts[i] + parts[i + 1], NEVER) if 0 <= i < len(parts) - 1 else NEVER
        scores = [score(i) for i in range(len(parts))]
        fits = True
        while fits and (best := max(scores, default=NEVER)) > NEVER:
            i = scores.index(best)
            fits = i + 1 != border
            border -= i + 1 < border
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            scores[i] = score(i)
            if i:
                scores[i - 1] = score(i - 1)
        fits = fits and border <= 1 and len(parts) - border <= 1
        if len(self.fitting) >= KNOWN:
            self.fitting.clear()
        self.fitting[left * len(self.lengths) + right] = fits
        return fits

    # ------------------------------------------------------------ decoding

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the space that encoding puts first.
        Bytes that form no character give a replacement character each."""
        pieces = memoryview(ids).cast("I")
        text = b"".join(map(self.surfaces.__getitem__, pieces)).decode("utf-8", "replace_each_byte")
        first = next((i for i in pieces if self.surfaces[i]), self.library.unk_id())
        return text[1:] if self.names[first].startswith(SPACE) else text


codecs.register_error("replace_each_byte", lambda error: ("\ufffd" * (error.end - error.start), error.end))


def _packed(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


def _cuts(joined: set[str]) -> re.Pattern:
    """A pattern that cuts a text where no piece can span: before spaces, if
    they only begin the pieces of several characters, ``joined``."""
    return re.compile(".+" if any(SPACE in p.lstrip(SPACE) for p in joined) else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)


@lru_cache(2)
def loaded(model: bytes) -> MergePieces:
    """The model, made once per worker."""
    return MergePieces(model)


def _replaced(rows: DataFrame, source: str, target: str, kind: str, convert) -> DataFrame:
    """``rows`` with the column ``target`` in place of ``source``, made in Arrow batches."""
    kept = [c for c in rows.columns if c not in (source, target)]
    schema = rows.select(*kept).schema.add(target, kind)
    arrow = pa.string() if kind == "string" else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array((convert(value.as_py()) for value in batch.column(batch.num_columns - 1)), arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*kept, target])

    return rows.select(*kept, F.col(source).cast("string" if kind == "binary" else "binary")).mapInArrow(run, schema)


def encoded(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the packed ids of each whole text in place of the text.
    ``model`` is the content of a model's file."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _replaced(docs, text, ids, "binary", lambda value: loaded(shared.value).encode(value or ""))


def decoded(rows: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with the text of the packed ids in place of the ids (null: none)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return _replaced(rows, ids, text, "string", lambda value: loaded(shared.value).decode(value or b""))
