"""SentencePiece BPE encoding that remembers where each piece came from.

The model file is read as it is. Text is normalised by the file's compiled
character map, longest prefix first, and cut before runs of the space mark, as
no piece crosses such a border. The parts are merged by the pieces' scores, each
distinct part once and many parts at a time.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from casetrail.llm.columns import with_batch_columns

SPACE = "▁"
_PARTS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Parts and ids remembered by a task (about 40 MB); beyond that the memory starts anew.
REMEMBERED_PARTS, REMEMBERED_IDS = 250_000, 2_000_000
#: Characters of the longest part that is merged together with others, and parts merged at a time.
SHORT, TOGETHER = 40, 5_000
#: Symbols are piece ids; a character without a piece is -1 minus its code point. This one stands for no symbol.
NONE = -0x110001
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie and the replacement strings."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.strings = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        found, unit = None, self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[end]:
                break
            unit = self.units[node]
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.strings[start : self.strings.index(b"\0", start)]
        return found


class PieceModel:
    """A BPE model with byte fallback, read from a SentencePiece model file."""

    def __init__(self, model: bytes) -> None:
        self.pieces: list[str] = []
        self.kinds: list[int] = []
        scores: list[float] = []
        self.map: CharacterMap | None = None
        self.prefix, self.squeeze, kind = True, True, 1
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece[1].decode())
                scores.append(float(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0]))
                self.kinds.append(piece.get(3, NORMAL))
            elif field == 2:
                kind = dict(_fields(value)).get(3, 1)
            elif field == 3:
                spec = dict(_fields(value))
                self.map = CharacterMap(spec[2]) if spec.get(2) else None
                self.prefix, self.squeeze = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        if kind != 2 or not {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(self.kinds):
            raise ValueError("only BPE models without user-defined or unused pieces can be read")
        self.ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == NORMAL}
        self.rank = {p: -scores[i] for p, i in self.ids.items()}
        self.bytes = {int(p[1:-1], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == BYTE}
        self.byte_values = {i: b for b, i in self.bytes.items()}
        #: Characters that each piece stands for, and how many it moves on: the bytes of one character share it.
        self.covers = np.array([len(p) if k == NORMAL else int(k != CONTROL) for p, k in zip(self.pieces, self.kinds)])
        self.moves = self.covers.copy()
        self.moves[[i for b, i in self.bytes.items() if b & 0xC0 == 0x80]] = 0
        self.unknown, self.end = self.kinds.index(UNKNOWN), self.pieces.index("</s>")
        self.surface = [p.replace(SPACE, " ") if k == NORMAL else "" for p, k in zip(self.pieces, self.kinds)]
        self.surface[self.unknown] = " ⁇ "
        #: Number of each remembered part; its ids are those from its start to the next one.
        self._known: dict[str, int] = {}
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self._characters = -1 - np.arange(0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = i
        pairs = {}
        for piece, i in self.ids.items():
            for k in range(1, len(piece)):
                left, right = self._symbol(piece[:k]), self._symbol(piece[k:])
                if left is not None and right is not None:
                    pairs[(left - NONE << 32) + right - NONE] = i, self.rank[piece]
        self._pairs = np.array(sorted(pairs) or [-1], np.int64)
        self._joined, self._ranks = (np.array(c) for c in zip(*[pairs.get(p, (0, np.inf)) for p in self._pairs.tolist()]))

    def _symbol(self, text: str) -> int | None:
        """The symbol of one character or of a piece."""
        return int(self._characters[ord(text)]) if len(text) == 1 else self.ids.get(text)

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces that pairs of symbols make, and their ranks; infinite where they make none."""
        wanted = (left - NONE << 32) + (right - NONE)
        found = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return self._joined[found], np.where(self._pairs[found] == wanted, self._ranks[found], np.inf)

    def normalize(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text as the pieces see it, and the source byte of each of its characters.

        The second value is None where nothing but spaces changed.
        """
        if not text:
            return "", None
        source: list[int] | None = None
        if self.map is not None:
            data, made, source, at = text.encode(), [], [], 0
            while at < len(data):
                length, new = self.map.longest(data, at) or (0, b"")
                if not length:
                    length = 1 + sum(1 for b in data[at + 1 : at + 4] if b & 0xC0 == 0x80) if data[at] >= 0xC0 else 1
                    new = data[at : at + length]
                characters = new.decode()
                made.append(characters)
                source += [at] * len(characters)
                at += length
            text = "".join(made)
        if self.squeeze:
            kept = [i for i, c in enumerate(text) if c != " " or (i and text[i - 1] != " ")]
            if kept and text[kept[-1]] == " ":
                kept.pop()
            if len(kept) < len(text):
                source = source if source is not None else _starts(text).tolist()
                text, source = "".join(text[i] for i in kept), [source[i] for i in kept]
        text = text.replace(" ", SPACE)
        if self.prefix and text:
            text = SPACE + text
            source = source if source is None else [source[0], *source]
        return text, None if source is None else np.array(source, np.int64)

    def _merge_all(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What :meth:`_merge` gives for some short parts, and its length for each; each step merges one pair in every part."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        width = int(lengths.max()) + 2  # each part lies in a row, between places without a symbol
        places = np.arange(width)
        symbols = np.full(len(parts) * width, NONE)
        symbols[((places > 0) & (places <= lengths[:, None])).ravel()] = self._characters[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        before, after = np.arange(-1, len(symbols) - 1), np.arange(1, len(symbols) + 1)
        joined, ranks = self._join(symbols, np.append(symbols[1:], NONE))
        rows = np.arange(len(parts))
        while len(rows):
            waiting = ranks.reshape(-1, width)[rows]
            best = waiting.argmin(1)
            going = waiting[np.arange(len(rows)), best] < np.inf
            rows, best = rows[going], best[going]
            left = rows * width + best
            right = after[left]
            further, ahead = after[right], before[left]
            symbols[left], symbols[right], ranks[right] = joined[left], NONE, np.inf
            after[left], before[further] = further, left
            joined[left], ranks[left] = self._join(symbols[left], symbols[further])
            joined[ahead], ranks[ahead] = self._join(symbols[ahead], symbols[left])
        kept = np.flatnonzero(symbols != NONE)
        ids, sizes = symbols[kept], np.ones(len(kept), np.int64)
        strange = ids < 0
        if strange.any():
            spelled = [self._spelled(chr(-1 - s)) for s in ids[strange].tolist()]
            sizes[strange] = list(map(len, spelled))
            ids, strange = np.repeat(ids, sizes), np.repeat(strange, sizes)
            ids[strange] = list(chain.from_iterable(spelled))
        return ids, np.bincount(np.repeat(kept // width, sizes), minlength=len(parts))

    def _spelled(self, character: str) -> list[int]:
        """The ids of a character without a piece."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def _merge(self, part: str) -> list[int]:
        """Merge the characters of ``part``, the best-scored pair first and the leftmost of equals."""
        symbols, rank = list(part), self.rank
        before, after = list(range(-1, len(part) - 1)), [*range(1, len(part)), -1]
        waiting = [(rank[p], i, p) for i in range(len(part) - 1) if (p := part[i : i + 2]) in rank]
        heapq.heapify(waiting)
        while waiting:
            _, left, pair = heapq.heappop(waiting)
            right = after[left]
            if right < 0 or not symbols[left] or len(symbols[left]) + len(symbols[right]) != len(pair) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = further = after[right]
            if further >= 0:
                before[further] = left
                if (new := pair + symbols[further]) in rank:
                    heapq.heappush(waiting, (rank[new], left, new))
            if (ahead := before[left]) >= 0 and (new := symbols[ahead] + pair) in rank:
                heapq.heappush(waiting, (rank[new], ahead, new))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            found = self.ids.get(symbol)
            ids += [found] if found is not None else self._spelled(symbol)
        return ids

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of ``parts``."""
        new = parts - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED_PARTS or len(self._ids) > REMEMBERED_IDS:
            self._known, self._ids, self._starts = {}, self._ids[:0], self._starts[:1]
            new = parts
        ordered = sorted(new, key=len)
        short = bisect_right(ordered, SHORT, key=len)
        made = [self._merge_all(ordered[at : min(at + TOGETHER, short)]) for at in range(0, short, TOGETHER)]
        made += [(ids, [len(ids)]) for ids in map(self._merge, ordered[short:])]
        if made:
            ids, sizes = (np.concatenate(c) for c in zip(*made))
            self._known.update(zip(ordered, range(len(self._known), len(self._known) + len(ordered))))
            self._starts = np.append(self._starts, len(self._ids) + np.cumsum(sizes))
            self._ids = np.append(self._ids, ids.astype(np.int32))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray | None]]:
        """The ids of each text, with the end id, and the alignments that :meth:`normalize` gives."""
        normal, sources = zip(*map(self.normalize, texts))
        parts = [_PARTS.findall(text) for text in normal]
        self._learn(set(chain.from_iterable(parts)))
        ids = []
        for own in parts:
            numbers = np.fromiter(map(self._known.__getitem__, own), np.int64, len(own))
            starts, sizes = self._starts[numbers], self._starts[numbers + 1] - self._starts[numbers]
            ends = np.cumsum(sizes)
            places = np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())
            ids.append(np.append(self._ids[places], np.int32(self.end)))
        return ids, list(sources)

    def spans(self, text: str, ids: np.ndarray, source: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The first byte of ``text`` that each of its ids stands for, and the byte after the last; none for the end id.

        ``source`` is the alignment that came with the ids.
        """
        if source is None:
            starts = _starts(text)
            source = np.concatenate((starts[:1], starts)) if self.prefix else starts
        if self.prefix:
            source[:1] = 0
        source = np.append(source, len(text.encode()))
        ends = np.cumsum(self.moves[ids])
        return source[ends - self.covers[ids]], source[ends]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that aren't UTF-8 become U+FFFD."""
        if self.byte_values.keys().isdisjoint(ids):
            text = "".join([self.surface[i] for i in ids])
        else:
            parts, raw = [], bytearray()
            for i in [*ids, self.end]:
                if i in self.byte_values:
                    raw.append(self.byte_values[i])
                    continue
                if raw:
                    parts.append(raw.decode(errors="replace"))
                    raw.clear()
                parts.append(self.surface[i])
            text = "".join(parts)
        first = next((i for i in ids if self.kinds[i] != CONTROL), self.end)
        return text[1:] if (self.prefix or self.squeeze) and self.pieces[first].startswith(SPACE) else text


def _starts(text: str) -> np.ndarray:
    """The first UTF-8 byte of each character."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.flatnonzero((data & 0xC0) != 0x80)


_models: dict[str, PieceModel] = {}


def _model(name: str) -> PieceModel:
    """The model a task uses, read once per Python worker."""
    if name not in _models:
        with open(SparkFiles.get(name), "rb") as file:
            _models[name] = PieceModel(file.read())
    return _models[name]


def encode_documents(documents: DataFrame, model_file: str, spans: bool = False, decoded: bool = False,
                     forget: bool = False) -> DataFrame:
    """``documents`` with ``ids``: the piece ids of ``text`` and an end id.

    ``spans`` adds ``piece_spans``, the bytes of the text behind each id;
    ``decoded`` adds ``decoded``, the text that the ids give back. A null text
    is encoded like an empty one, as the end id alone. The model file is sent to
    the executors. Input columns with the names of the new ones are replaced.
    With ``forget``, workers drop the model at the end of each task: that takes a
    third of a second to undo, and leaves its memory to the stages of other jobs.
    """
    documents.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField("piece_spans", T.ArrayType(span))] * spans + [T.StructField("decoded", T.StringType())] * decoded

    def encode(part: pa.RecordBatch) -> list:
        model = _model(name)
        texts = [t or "" for t in part.column("text").to_pylist()]
        ids, sources = model.encode(texts)
        lengths = np.cumsum([0, *map(len, ids)])
        offsets = pa.array(lengths, pa.int32())
        flat = np.concatenate(ids)
        made: list = [pa.ListArray.from_arrays(offsets, pa.array(flat))]
        if spans:
            found = [model.spans(t, flat[a:b], s) for t, a, b, s in zip(texts, lengths, lengths[1:], sources)]
            pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], fields=list(to_arrow_type(span)))
            made.append(pa.ListArray.from_arrays(offsets, pairs))
        if decoded:
            made.append([model.decode(i.tolist()) for i in ids])
        return made

    return with_batch_columns(documents, ["text"], T.StructType(fields), encode, _models.clear if forget else None)
