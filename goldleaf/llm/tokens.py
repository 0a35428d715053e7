"""Token ids and exact token counts of all prefixes of a text."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from operator import sub
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from goldleaf.llm.arrays import ranges

#: Pieces that a task remembers; beyond that it starts afresh.
REMEMBERED = 400_000
#: Up to this length, all prefixes of a piece are encoded.
SHORT = 32


def drops_white_space(tokenizer: str) -> bool:
    """Whether a tokenizer's words can be encoded one by one: it splits texts into matches that hold no white space."""
    spec = json.loads(tokenizer)
    first = spec.get("pre_tokenizer") or {}
    first = (first.get("pretokenizers") or [first])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    splits = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and not regex.search(pattern, " \n\t")
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])
    return bool(splits and plain and spec["post_processor"] is None and not spec["truncation"] and not spec["padding"])


class Pieces:
    """The parts into which a tokenizer splits words before it looks for tokens."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        model = spec["model"]
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.mark = model["end_of_word_suffix"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.model = models.BPE(model["vocab"], self.merges, end_of_word_suffix=self.mark)
        self.letters = dict(enumerate(byte_letters()))

    def written(self, piece: str) -> str:
        """A piece in the letters by which the vocabulary writes bytes."""
        return piece.encode().decode("latin-1").translate(self.letters)

    def ids(self, piece: str) -> bytes:
        return np.array([t.id for t in self.model.tokenize(self.written(piece))], "<u4").tobytes()

    def count(self, piece: str) -> int:
        return len(self.model.tokenize(self.written(piece)))


#: Single characters that a tokenizer which drops white space drops, but for the blank.
WHITE_SPACE = r"[\t\n\v\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


class ByPiece:
    """What a tokenizer makes of texts, put together from what it makes of their pieces.

    The pieces of many texts are found and numbered by Arrow; only those not
    remembered from before are looked at one by one.
    """

    kind = "<u4"

    def __init__(self, tokenizer: str) -> None:
        self.pieces = Pieces(tokenizer)
        self.known: dict[str, bytes] = {}
        pattern = self.pieces.pattern.pattern.replace(r"[^\s", r"[^\s\pZ\x{85}")
        self.mark_ends = pattern.replace(r"\p{L}", r"\pL").replace(r"\p{N}", r"\pN")
        #: Letters whose lower case depends on others or is longer, and special strings.
        self.rare = r"[\x{3A3}\x{130}]|" + self.pieces.special.pattern

    def learn(self, pieces: list[str]) -> None:
        """Adds pieces to ``known``."""
        raise NotImplementedError

    def whole(self, text: str) -> bytes:
        """The same for a text that holds rare characters or special strings."""
        raise NotImplementedError

    def texts(self, texts: list[str]) -> list[bytes]:
        rare = pc.match_substring_regex(pa.array(texts, pa.string()), self.rare).to_pylist()
        plain = [i for i, t in enumerate(texts) if not rare[i] and (t.isascii() or is_normalized("NFC", t))]
        out = dict(zip(plain, self.joined([texts[i] for i in plain]), strict=True)) if plain else {}
        return [out[i] if i in out else self.whole(t) for i, t in enumerate(texts)]

    def joined(self, texts: list[str]) -> list[bytes]:
        lower = pc.utf8_lower(pc.replace_substring_regex(pa.array(texts, pa.string()), WHITE_SPACE, " "))
        # A blank after each piece: what is left between two blanks is a piece, or nothing where the text had a blank.
        split = pc.split_pattern(pc.replace_substring_regex(lower, self.mark_ends, r"\0 "), " ")
        ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([p for p in names if p and p not in self.known])
        values = [self.known[p] if p else self.blank for p in names]
        size = np.array([len(v) for v in values]) // np.dtype(self.kind).itemsize
        start = np.cumsum(size) - size
        length = size[codes]
        length[ends - 1] = 0  # after a text's last blank
        data = np.frombuffer(b"".join(values), self.kind)[ranges(start[codes], length)]
        at = np.concatenate([[0], np.cumsum(length)[ends - 1]]).tolist()
        return [data[i:j].tobytes() for i, j in zip(at, at[1:])]


class WordIds(ByPiece):
    """The ids of texts as little-endian 32-bit numbers."""

    blank = b""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = drops_white_space(tokenizer)
        if self.by_piece:
            super().__init__(tokenizer)

    def learn(self, pieces: list[str]) -> None:
        for p in pieces:
            self.known[p] = self.pieces.ids(p)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def texts(self, texts: list[str]) -> list[bytes]:
        return super().texts(texts) if self.by_piece else list(map(self.whole, texts))


class PrefixCounts(ByPiece):
    """How many tokens more each further character of a text makes, as 16-bit numbers.

    A text's tokens up to some character are those of the pieces before and of
    the piece that the character cuts short, so counts of all prefixes follow
    from left to right.  Within short pieces, all different prefixes of a batch
    are encoded together.  Within long ones the same recurrence goes on by
    tokens: a byte-pair encoding is the only sequence of tokens in which every
    two neighbours stay apart when they are encoded together, so a prefix's last
    token is the one that fits the last token of the prefix before it.
    """

    kind, blank = "<i2", b"\0\0"

    def __init__(self, tokenizer: str) -> None:
        if not drops_white_space(tokenizer):
            raise ValueError("prefix counts need a tokenizer that drops white space")
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        super().__init__(tokenizer)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.pattern, self.special, self.end = self.pieces.pattern, self.pieces.special, self.pieces.mark
        self.ended, self.inner = self.pieces.model, models.BPE(vocabulary, self.pieces.merges)
        self.vocabulary = {t for t in vocabulary if not t.endswith(self.end)}
        self.last = {t[: -len(self.end)] for t in vocabulary if t.endswith(self.end)}
        self.longest = max(map(len, self.vocabulary | self.last))
        self.apart: dict[tuple[str, str, bool], bool] = {}
        self.prefixes: dict[str, int] = {}

    def learn(self, pieces: list[str]) -> None:
        short = [p for p in pieces if len(p) <= SHORT and not contraction(p)]
        count = self.prefixes
        if len(count) > 2 * REMEMBERED:
            count.clear()
        for x in {p[:i] for p in short for i in range(1, len(p) + 1)} - count.keys():
            count[x] = self.pieces.count(x)
        count[""] = 0
        for p in short:
            n = [count[p[:i]] for i in range(len(p) + 1)]
            self.known[p] = struct.pack(f"<{len(p)}h", *map(sub, n[1:], n))
        for p in set(pieces).difference(short):
            self.known[p] = self.whole(p)

    def stay_apart(self, a: str, b: str, ended: bool) -> bool:
        """Whether a and b remain two tokens when they are encoded together."""
        key = (a, b, ended)
        if key not in self.apart:
            if len(self.apart) > 4 * REMEMBERED:
                self.apart.clear()
            self.apart[key] = [t.value for t in (self.ended if ended else self.inner).tokenize(a + b)] == [a, b + self.end * ended]
        return self.apart[key]

    def piece(self, letters: str) -> list[int]:
        """The tokens of each prefix of a piece that the tokenizer doesn't split further, in byte letters."""
        last, inner, counts = [""], [0], []
        for i in range(1, len(letters) + 1):
            whole = own = None
            for k in range(min(i, self.longest), 0, -1):
                token, before = letters[i - k : i], i - k
                if whole is None and token in self.last and (not before or self.stay_apart(last[before], token, True)):
                    whole = inner[before] + 1
                if own is None and token in self.vocabulary and (not before or self.stay_apart(last[before], token, False)):
                    own = token
                if whole is not None and own is not None:
                    break
            last.append(own)
            inner.append(inner[i - len(own)] + 1)
            counts.append(whole)
        return counts

    def counts(self, word: str) -> list[int]:
        """The tokens of each prefix of a text, by its characters."""
        out, total, at = [], 0, 0
        for special in self.special.finditer(word):
            part = self.counts_plain(word[at : special.end()])
            before = special.start() - at
            part[-1] = (part[before - 1] if before else 0) + 1
            out += [total + n for n in part]
            total, at = out[-1], special.end()
        return out + [total + n for n in self.counts_plain(word[at:])]

    def counts_plain(self, word: str) -> list[int]:
        lower = [c.lower() for c in word]
        at_end, total, done = [0], 0, 0
        for match in self.pattern.finditer("".join(lower)):
            text = match[0]
            at_end += [total] * (match.start() - done)
            done = match.end()
            if contraction(text):
                own = [len(self.tokenizer.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
            else:
                sizes = np.cumsum([len(c.encode()) for c in text]) - 1
                own = self.piece(self.pieces.written(text))
                own = [own[i] for i in sizes.tolist()]
            at_end += [total + n for n in own]
            total = at_end[-1]
        at_end += [total] * (sum(map(len, lower)) - done)
        ends = np.cumsum([len(c) for c in lower]).tolist()
        return [at_end[i] for i in ends]

    def whole(self, text: str) -> bytes:
        return np.diff(self.counts(self.composed(text)), prepend=0).astype("<i2").tobytes()

    def composed(self, text: str) -> str:
        """The text as the tokenizer composes it: special strings stay as they are."""
        parts = re.split(f"({self.special.pattern})", text)
        return "".join(p if i % 2 else normalize("NFC", p) for i, p in enumerate(parts))


def contraction(piece: str) -> bool:
    """Whether this is an ending like 're: one piece, but its prefixes aren't."""
    return piece[0] == "'" and piece[1:].isalpha()


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte."""
    backward = {ord(letter): letter for letter in pre_tokenizers.ByteLevel.alphabet()}
    spare = iter(range(256, 512))
    return [backward[b] if b in backward else chr(next(spare)) for b in range(256)]


def prefix_counts(steps: bytes) -> np.ndarray:
    """The exact token counts of all prefixes: item i is that of the first i characters."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, "<i2"), dtype=np.int64)])


def longest_within(steps: bytes, budget: int) -> int:
    """The most characters whose tokens fit a budget."""
    return int(np.flatnonzero(prefix_counts(steps) <= budget)[-1])


def count_tokens(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, n_chars_within, prefix_steps) of every row.

    ``tokenizer`` is the text of a tokenizer file.  ``prefix_steps`` stores the
    token count at every prefix (see ``prefix_counts``), from which questions
    about truncation and budgets are answered later; ``n_chars_within`` is one,
    the longest prefix of ``budget`` tokens.  Prefixes are those of the text in
    composed form (NFC), which is what the tokenizer reads.  A null text is an
    empty one, with no tokens.  Repeated rows give repeated rows; columns besides
    doc_id and text are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounts(tokenizer)
        for batch in batches:
            for part in parts_of(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                steps = counter.texts(texts)
                sums = [int(np.frombuffer(s, "<i2").sum()) for s in steps]
                within = [len(s) // 2 if n <= budget and n * 2 < budget else longest_within(s, budget) for s, n in zip(steps, sums, strict=True)]
                columns = [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(sums, pa.int64()), pa.array(within, pa.int64()), pa.array(steps, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens", "n_chars_within", "prefix_steps"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(each, "doc_id long, n_bytes long, n_tokens long, n_chars_within long, prefix_steps binary")


def parts_of(batch: pa.RecordBatch, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """A batch in smaller ones, so that what a task makes from them stays small."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
