"""Byte-pair encoding of whole texts into token ids, and back.

``BytePairEncoder`` reads a tokenizer file (JSON with a BPE model over bytes)
and gives two column functions, ``encode`` and ``decode``. Texts are cut into
words, each distinct word of a slice of text is merged once, and every place
where it stands takes its tokens.

Words are merged in contiguous rank arrays: a word of ``n`` bytes is a row of
``n`` parts and ``n - 1`` ranks, one for each boundary between parts. The
smallest rank (the leftmost of equal ones) names the boundary to delete, and
only the ranks beside it change. As each step deletes one boundary of every
word at hand, all words of one length stay a plain matrix until they are done.
That suits short words; the few longer than ``SHORT`` bytes keep their
boundaries in a heap, so a word of a million letters does not take its square.

A null text counts as empty and has no tokens. Special tokens written in a text
are encoded as themselves.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from tokenizers import Tokenizer

from ripplewatch.llm.texts import Texts

SHORT = 64  # bytes of a word that is merged in a rank array
SLICE_CHARS = 2 << 20  # characters worked on at once; longer texts are cut at white space
NO_MERGE = np.int32(2**31 - 1)

# The split rule that has a vectorised form: contractions, runs of letters,
# single digits, runs of other characters; white space is left out.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")
SPACE, LETTER, DIGIT, OTHER, UNKNOWN = 0, 1, 2, 3, 255

# Characters whose lower case and composition every Unicode version agrees on.
UNSETTLED = re.compile("[^\x00-ԯ‐-‧ぁ-ゖァ-ヺ一-龥가-힣]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a token's name:
    visible Latin-1 characters for themselves, the rest in turn from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class BytePairEncoder:
    """The merges and splitting rules of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        unsupported = [k for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(f"{path}: not a plain BPE model {unsupported}")
        vocab = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        letters = byte_characters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + end] for c in letters], np.int32)
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.names = {i: name for name, i in (vocab | self.special).items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.int64(2**63 - 1))
        self.ranks = np.append(order.astype(np.int32), NO_MERGE)
        self.merged = np.append(pairs[:, 2], 0).astype(np.int32)  # by rank
        # Workers get the rules without the vocabulary, to ask the library how it splits rare characters.
        rules["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        rules["added_tokens"] = []
        self.rules = json.dumps(rules)
        splitter = json.dumps(rules["pre_tokenizer"], ensure_ascii=False)
        steps = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        self.by_class = json.dumps(WORD_PATTERN)[1:-1] in splitter and steps == ["NFC", "Replace", "Lowercase"]
        self._library = self._classes = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_library": None, "_classes": None}

    @property
    def library(self) -> Tokenizer:
        if self._library is None:
            self._library = Tokenizer.from_str(self.rules)
        return self._library

    # -- words ---------------------------------------------------------------

    def _normalised(self, text: str) -> str:
        if UNSETTLED.search(text):
            return self.library.normalizer.normalize_str(text)
        # Lower case letter by letter: a capital sigma never becomes a final one.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _classes_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, digit, white space or other, as the tokenizer's own splitter has it."""
        if self._classes is None:
            self._classes = np.full(0x110000, UNKNOWN, np.uint8)
        found = self._classes[points]
        if (found == UNKNOWN).any():
            pieces = self.library.pre_tokenizer.pre_tokenize_str
            for point in np.unique(points[found == UNKNOWN]):
                c = chr(point)
                alone = DIGIT if len(pieces(c + c)) == 2 else OTHER
                self._classes[point] = {1: LETTER, 2: SPACE}.get(len(pieces(f"a{c}a")), alone)
            found = self._classes[points]
        return found

    def _words_by_class(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of the normalised parts; start, end and part of each word."""
        parts = [self._normalised(p) for p in parts]
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        bounds = np.cumsum([0, *map(len, parts)])
        kind = self._classes_of(points)
        first = np.ones(len(points) + 1, bool)
        first[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        first[bounds] = True

        # An apostrophe that begins a run takes the letters of a contraction with it.
        at = np.flatnonzero((points == ord("'")) & first[:-1])
        at = at[first[at + 1] & ~np.isin(at + 1, bounds)]
        after = np.append(points, [0, 0, 0])
        one = np.isin(after[at + 1], [ord(c) for c in ONE_LETTER])
        inside = ~first[np.minimum(at + 2, len(points))]
        two = np.zeros(len(at), bool)
        for a, b in TWO_LETTERS:
            two |= (after[at + 1] == ord(a)) & (after[at + 2] == ord(b)) & inside
        taken = at[one | two]
        first[taken + 1] = False
        first[taken + 2 + two[one | two]] = True

        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        byte_at = np.zeros(len(points) + 1, np.int64)
        np.cumsum(width, out=byte_at[1:])
        starts = np.flatnonzero(first)
        starts, ends = starts[:-1], starts[1:]
        real = kind[starts] != SPACE
        starts, ends = starts[real], ends[real]
        data = np.frombuffer("".join(parts).encode(), np.uint8)
        return data, byte_at[starts], byte_at[ends], np.searchsorted(bounds, starts, side="right") - 1

    def _words_by_library(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same for any other splitting rule, word by word."""
        to_byte = {ord(c): b for b, c in enumerate(byte_characters())}
        words, owners = [], []
        for number, part in enumerate(parts):
            if self.library.normalizer:
                part = self.library.normalizer.normalize_str(part)
            pieces = self.library.pre_tokenizer.pre_tokenize_str(part)
            words += [w.translate(to_byte).encode("latin-1") for w, _ in pieces]
            owners += [number] * len(pieces)
        bounds = np.cumsum([0, *map(len, words)])
        return np.frombuffer(b"".join(words), np.uint8), bounds[:-1], bounds[1:], np.array(owners, np.int64)

    # -- merging -------------------------------------------------------------

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, pair)
        return np.where(self.keys[at] == pair, self.ranks[at], NO_MERGE)

    def _merge_rows(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length; yields (row numbers, their tokens) as words are done."""
        rows = np.arange(len(parts))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            width = parts.shape[1] - 1
            if not width:
                yield rows, parts
                return
            best = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), best]
            done = least == NO_MERGE
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, best, least = (x[~done] for x in (rows, parts, ranks, best, least))
            each = np.arange(len(rows))
            column = np.arange(width)
            parts = np.take_along_axis(parts, column + (column > best[:, None]), axis=1)
            parts[each, best] = self.merged[least]
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= best[:, None]), axis=1)
            left, right = best > 0, best < width - 1
            ranks[each[left], best[left] - 1] = self._rank(parts[each[left], best[left] - 1], parts[each[left], best[left]])
            ranks[each[right], best[right]] = self._rank(parts[each[right], best[right]], parts[each[right], best[right] + 1])

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word, its boundaries in a heap by rank and place."""
        n = len(parts)
        token = parts.tolist()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self._rank(parts[:-1], parts[1:])
        open_at = np.flatnonzero(ranks != NO_MERGE)
        heap = list(zip(ranks[open_at].tolist(), open_at.tolist()))
        heapq.heapify(heap)

        def rank(at: int) -> int:
            return int(self._rank(np.array([token[at]]), np.array([token[after[at]]]))[0])

        while heap:
            least, at = heapq.heappop(heap)
            if token[at] < 0 or after[at] >= n or rank(at) != least:
                continue  # a neighbour was merged since
            gone = after[at]
            token[at], token[gone], after[at] = int(self.merged[least]), -1, after[gone]
            if after[at] < n:
                before[after[at]] = at
            for place in (before[at], at):
                if place >= 0 and after[place] < n and (new := rank(place)) != NO_MERGE:
                    heapq.heappush(heap, (new, place))
        return np.array([t for t in token if t >= 0], np.int32)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words ``data[start:end]`` one after the other, and where each word's begin."""
        lengths = ends - starts
        done = []
        for n in np.unique(lengths):
            words = np.flatnonzero(lengths == n)
            if n > SHORT:
                words = words[:0]
            parts = self.inner[data[starts[words][:, None] + np.arange(n if len(words) else 0)]]
            if len(words):
                parts[:, -1] = self.final[data[ends[words] - 1]]
                done += [(words[rows], tokens) for rows, tokens in self._merge_rows(parts)]
        for word in np.flatnonzero(lengths > SHORT):
            parts = self.inner[data[starts[word] : ends[word]]]
            parts[-1] = self.final[data[ends[word] - 1]]
            done.append((np.array([word]), self._merge_long(parts)[None, :]))
        first = np.zeros(len(starts) + 1, np.int64)
        for words, tokens in done:
            first[words + 1] = tokens.shape[1]
        first = np.cumsum(first)
        out = np.empty(first[-1], np.int32)
        for words, tokens in done:
            out[first[words][:, None] + np.arange(tokens.shape[1])] = tokens
        return out, first

    # -- texts ---------------------------------------------------------------

    def _cut(self, text: str) -> Iterator[tuple[str, int]]:
        """``text`` in parts with the special token after each, or -1; no word crosses parts."""
        special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        at = 0
        for found in [*special.finditer(text), None]:
            end = found.start() if found else len(text)
            while self.by_class and end - at > SLICE_CHARS and (to := text.find(" ", at + SLICE_CHARS // 2, end)) > 0:
                yield text[at:to], -1
                at = to
            yield text[at:end], self.special[found.group()] if found else -1
            at = found.end() if found else end

    def _encode_parts(self, parts: list[str], special: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all parts in a row, and how many each part has."""
        words = self._words_by_class if self.by_class else self._words_by_library
        data, starts, ends, part = words(parts)
        prints = Texts(data, np.array([0, len(data)])).spans()(starts, ends)
        _, example, word = np.unique(prints, return_index=True, return_inverse=True)
        tokens, first = self.merge(data, starts[example], ends[example])
        count = np.diff(first)[word]
        to = np.cumsum(count)
        out = tokens[np.arange(to[-1] if len(to) else 0) + np.repeat(first[word] - to + count, count)]
        per_part = np.bincount(part, weights=count, minlength=len(parts)).astype(np.int64)
        marked = special >= 0
        out = np.insert(out, np.cumsum(per_part)[marked], special[marked])
        return out, per_part + marked

    def encode_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in a row, and where each text's begin."""
        tokens, counts = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        parts, special, owner, size = [], [], [], 0

        def finish() -> None:
            found, per_part = self._encode_parts(parts, np.array(special, np.int32))
            tokens.append(found)
            np.add.at(counts, owner, per_part)
            for kept in (parts, special, owner):
                kept.clear()

        for number, text in enumerate(texts):
            for part, token in self._cut(text or ""):
                parts.append(part)
                special.append(token)
                owner.append(number)
                size += len(part)
                if size >= SLICE_CHARS:
                    finish()
                    size = 0
        if parts:
            finish()
        return np.concatenate(tokens), np.concatenate([[0], np.cumsum(counts)])

    def encode(self, text: Column | str) -> Column:
        """The token ids of each text, as ``array<int>``."""

        @F.arrow_udf("array<int>")
        def encoded(column: pa.Array) -> pa.Array:
            tokens, first = self.encode_texts(column.to_pylist())
            return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(tokens))

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of each list of token ids, special tokens included. A
        tokenizer without a decoder gives the names of its tokens between
        spaces. Null gives an empty text; an unknown id is passed over."""
        names = np.full(max(self.names) + 1, None, object)
        names[list(self.names)] = list(self.names.values())
        names = pa.array(names, pa.string())
        known = names.is_valid().to_numpy(zero_copy_only=False)
        joined = json.loads(self.rules)["decoder"] is None

        @F.arrow_udf(StringType())
        def decoded(column: pa.Array) -> pa.Array:
            tokens, bounds = flat(column)
            real = (tokens >= 0) & (tokens < len(known))
            real[real] = known[tokens[real]]
            bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
            rows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), names.take(pa.array(tokens[real])))
            if joined:
                return pc.binary_join(rows, " ")
            return pa.array(map(self.library.decoder.decode, rows.to_pylist()), pa.string())

        return decoded(ids)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column, and where each row begins; null is empty."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@F.arrow_udf(BinaryType())
def packed_ids(column: pa.Array) -> pa.Array:
    """Token ids as little-endian unsigned 32-bit integers, as training files hold them."""
    tokens, bounds = flat(column)
    buffers = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(column), buffers)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text in ``out``, which replaces a
    column of that name. All rows stay, repeated and empty ones too."""
    return docs.withColumn(out, BytePairEncoder(tokenizer).encode(F.col(text)))


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; one row each with the number of tokens
    and the SHA-256 of the packed ids and of the decoded text, to compare token
    files without moving them. ``tokenizer`` defaults to the word-end vocabulary
    in the folder that ``TOKENIZER_DIR`` names."""
    coder = BytePairEncoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = docs.select("doc_id", coder.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(packed_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(coder.decode("ids").cast("binary"), 256).alias("decoded_sha256"),
    )
