"""Encode texts to the pieces of a SentencePiece BPE model, and decode them.

Text is cut into marked words (the mark stands for a space, and no piece goes
on past a word's end), and these where letters meet signs or other characters
that no piece joins with them. The distinct words are sorted, which makes them a
trie walked depth first: each word keeps the forward states of the prefix that it
shares with the word before.

A model of this kind merges neighbours by rank, and the highest sum of piece
scores is not what it returns. The forward state of a prefix is therefore the
last piece of its own encoding. One piece alone fits at each place: the one
that stays apart from the state before it when the two are merged by rank. The
pieces that end at a place follow from the longest end of the text that begins a
piece, which is carried along from character to character.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tasks import kept_in_worker, map_batches, slices

MARK = "▁"
#: Words, pairs of pieces and beginnings of pieces that a task remembers from one slice of texts to the next, and bytes of text in a slice.
REMEMBERED, SLICE = 300_000, 1 << 19
#: Flags for the hashes of words that one slice held; a word is remembered from its second slice on, as most never return.
_FLAGS = 1 << 23


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches a word: marks, and then characters of one kind. Characters that stand side by side in a piece are of one kind."""
    kinds: dict[str, set[str]] = {}
    for a, b in {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}:
        if MARK not in (a, b):
            one, other = sorted((kinds.setdefault(a, {a}), kinds.setdefault(b, {b})), key=len)
            if one is not other:
                other |= one
                kinds.update(dict.fromkeys(one, other))
    sets = [re.escape("".join(sorted(k))) for k in sorted({id(k): k for k in kinds.values()}.values(), key=len, reverse=True)]
    return re.compile(f"{MARK}*(?:{'|'.join([*(f'[{k}]+' for k in sets), f'[^{MARK}{"".join(sets)}]+'])})|{MARK}+")


class PieceCodec:
    """The pieces of a model file. Its normaliser must leave texts as they are, but for spaces and one mark before the text."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids, self.ranks, self.texts = {}, {}, []  # ids are the bytes of 32-bit numbers
        self.bytes = [b""] * 256
        for i in range(processor.vocab_size()):
            piece, code = processor.id_to_piece(i), np.int32(i).tobytes()
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = code
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.texts.append(b"")
            else:
                self.ids[piece], self.ranks[piece] = code, -processor.get_score(i)
                self.texts.append(piece.replace(MARK, " ").encode())
        self.beginnings = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        self.pattern = word_pattern(self.ids)
        #: By piece: whether it stays apart from the piece before it.
        self._apart: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}
        self._n_apart = 0
        self._ends: dict[str, tuple[str, list]] = {}
        self._words: dict[str, bytes] = {}
        self._met = bytearray(_FLAGS)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the model's rule: join the neighbours with the best rank, leftmost first, until none can."""
        parts, rank = list(text), self.ranks.get
        ranks = [rank(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < np.inf:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in range(max(0, at - 1), min(at + 1, len(ranks))):
                ranks[i] = rank(parts[i] + parts[i + 1], np.inf)
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether the two stay apart when merged; remembered for the next words."""
        if self._n_apart >= REMEMBERED:
            for known in self._apart.values():
                known.clear()
            self._n_apart = 0
        self._n_apart += 1
        apart = self._apart[piece][before] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return apart

    def _end(self, text: str) -> tuple[str, list]:
        """The longest end of ``text`` that begins a piece, and the pieces of two or more characters that ``text`` ends in, longest first."""
        if len(self._ends) >= REMEMBERED:
            self._ends.clear()
        end = text
        while end and end not in self.beginnings:
            end = end[1:]
        pieces = [end[i:] for i in range(len(end) - 1) if end[i:] in self.ids]
        found = self._ends[text] = self._ends.get(end) or (end, [(p, len(p), self._apart[p]) for p in pieces])
        return found

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct marked word, as the bytes of 32-bit numbers."""
        out, previous, states, ends = {}, "", [""], [""]
        ids, known = self.ids, self._ends
        for word in sorted(words):
            shared, top = 0, min(len(word), len(previous))
            while shared < top and word[shared] == previous[shared]:
                shared += 1
            del states[shared + 1:], ends[shared + 1:]
            end = ends[shared]
            for char in word[shared:]:
                end += char
                end, pieces = known.get(end) or self._end(end)
                ends.append(end)
                for piece, length, apart in pieces:
                    before = states[-length]
                    fits = apart.get(before)
                    if fits or fits is None and self._fits(before, piece):
                        states.append(piece)
                        break
                else:
                    states.append(char)
            found, at = [], len(word)
            while at:
                piece = states[at]
                found.append(ids.get(piece) or b"".join([self.bytes[b] for b in piece.encode()]))
                at -= len(piece)
            found.reverse()
            out[word] = b"".join(found)
            previous = word
        return out

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        split = [self.pattern.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        known = self._words
        new = set(chain.from_iterable(split)).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(chain.from_iterable(split))
        known.update(self.encode_words(new))
        pieces = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]
        met = self._met
        for word in new:
            flag = hash(word) % _FLAGS
            if not met[flag]:
                met[flag] = 1
                del known[word]
        return pieces

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without the space that the first mark stands for; broken characters become U+FFFD."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode_pieces(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``piece_ids``, ``n_pieces``, ``round_trip``, one row for each row of ``docs``.

    ``round_trip`` tells whether the ids decode to the text again, which fails
    only for texts that hold the mark U+2581 itself. Null and empty texts have
    no pieces. The driver reads the model file and sends it to the tasks.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_in_worker(("pieces", hash(model.value)), lambda: PieceCodec(model.value))
        for batch in slices(batches, "text", SLICE):
            texts = batch["text"].to_pylist()
            pieces = codec.encode(texts)
            same = [codec.decode(p.tolist()) == (t or "") for p, t in zip(pieces, texts, strict=True)]
            ends = np.cumsum([0, *map(len, pieces)])
            ids = np.concatenate(pieces)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(np.diff(ends)), pa.array(same)],
                ["doc_id", "piece_ids", "n_pieces", "round_trip"],
            )

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>, n_pieces long, round_trip boolean")
