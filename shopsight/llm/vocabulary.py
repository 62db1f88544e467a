"""Byte-pair encoding by speculation and verification, many words at a time.

A word's encoding is first guessed by greedy longest match. A guess is right
exactly when every adjacent pair of its tokens is compatible, that is, when no
merge would have joined them while they were being built. That test runs on
arrays for all distinct pairs at once; only words that fail it are merged
exactly, rule by rule.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Stand-ins for the end-of-word mark, for the gap between words and for "no space before this piece".
#: None of them can occur in text that is read as Latin-1 or comes from UTF-8.
END, GAP, BARE = "Ā", "ā", "\ud800"
NEVER = np.int64(2**24)

#: The two ways of cutting text into words that the vocabularies use.
BYTE_LEVEL_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)")
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes.

    Printable Latin-1 characters stand for themselves, the others are numbered on from 256.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-pair vocabulary in the JSON format of the tokenizers library.

    Supported are the two common set-ups: byte-level with spaces kept, and
    lower-cased words with an end-of-word suffix and white space dropped.
    """

    #: Encoded pieces of text that a worker keeps twice: the latest, and those from before.
    REMEMBERED = 250_000
    #: Words with more symbols are merged one by one, in time that grows little faster than their length.
    LONG = 200

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.keeps_spaces = not self.suffix
        self.word_pattern = BYTE_LEVEL_WORDS
        if not self.keeps_spaces:
            self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        ids: dict[str, int] = model["vocab"]
        size = max([*ids.values(), *self.special.values()]) + 1
        to_byte = byte_characters()
        self.token_bytes = [b""] * size
        spelled = [""] * size
        for token, i in ids.items():
            ended = bool(self.suffix) and token.endswith(self.suffix)
            raw = bytes(to_byte[c] for c in (token.removesuffix(self.suffix) if ended else token))
            self.token_bytes[i] = raw
            spelled[i] = raw.decode("latin-1") + END * ended
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.symbols = {s: i for i, s in enumerate(spelled) if len(s.removesuffix(END)) == 1}
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank = np.full(size, -1, np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.left[self.made], self.right[self.made], self.rank[self.made] = left, right, np.arange(len(merges))
        self.pair_ranks = np.argsort(left << 32 | right)
        self.pairs = (left << 32 | right)[self.pair_ranks]
        self.lengths = np.array([len(s) for s in spelled], np.int64)
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        merged = np.flatnonzero(self.rank >= 0)
        whole = self.compatible(self.left[merged], self.right[merged], until=self.rank[merged])
        for i in [*self.symbols.values(), *merged[whole].tolist()]:
            self.matcher.add_word(spelled[i], i)
        self.matcher.make_automaton()
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}
        self.rules: dict[int, tuple[int, int]] = {}

    def ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, or NEVER."""
        wanted = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the joined spelling of each pair leaves the two tokens as they are.

        Walks back through the merges that made both tokens and looks at the two
        symbols that touched at each time. They would have merged if their rule
        came before the ones that used them up; of equal rules the leftmost goes
        first. With ``until``, asks whether the pair stands until that rank.
        """
        ok = np.ones(len(a), bool)
        live, x, y = np.arange(len(a)), a.copy(), b.copy()
        end_x = np.full(len(a), NEVER) if until is None else until.copy()
        end_y = end_x.copy()
        first = until is not None
        while len(live):
            rank = self.ranks_of(x, y)
            clash = np.zeros(len(live), bool) if first else (rank < end_x) & (rank <= end_y)
            first = False
            ok[live[clash]] = False
            made_x, made_y = self.rank[x], self.rank[y]
            on = ~clash & ((made_x >= 0) | (made_y >= 0))
            live, x, y, end_x, end_y, made_x, made_y = (v[on] for v in (live, x, y, end_x, end_y, made_x, made_y))
            back_y = made_y >= made_x
            end_x, end_y = np.where(back_y, end_x, made_x), np.where(back_y, made_y, end_y)
            x, y = np.where(back_y, x, self.right[x]), np.where(back_y, self.left[y], y)
        return ok

    def merge_long(self, symbols: np.ndarray) -> list[int]:
        """Apply the merges to one long word, taking the next pair from a heap."""
        if not self.rules:
            self.rules = dict(zip(self.pairs.tolist(), zip(self.pair_ranks.tolist(), self.made[self.pair_ranks].tolist())))
        token, rules = symbols.tolist(), self.rules
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        after[-1] = -1
        waiting = [(rules[p][0], i, p) for i, p in enumerate((symbols[:-1] << 32 | symbols[1:]).tolist()) if p in rules]
        heapq.heapify(waiting)
        while waiting:
            _, i, pair = heapq.heappop(waiting)
            j = after[i]
            if token[i] < 0 or j < 0 or token[i] << 32 | token[j] != pair:
                continue  # one of the two has been merged meanwhile
            token[i], token[j], after[i] = rules[pair][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (pair := token[a] << 32 | token[b]) in rules:
                    heapq.heappush(waiting, (rules[pair][0], a, pair))
        return [t for t in token if t >= 0]

    def merge_exactly(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges in order: the tokens of all words, and each token's word.

        In every round each word makes its one next merge, the leftmost of its
        lowest rule; words without a rule left are set aside.
        """
        symbols = []
        for w in words:
            symbols += [*w[:-2], w[-2:]] if self.suffix else w
        token = np.fromiter(map(self.symbols.__getitem__, symbols), np.int64, len(symbols))
        word = np.repeat(np.arange(len(words)), [len(w) - bool(self.suffix) for w in words])

        def rank_after(at: np.ndarray) -> np.ndarray:
            """The rank of the pair that starts at each place; the last token of a word starts none."""
            after = np.minimum(at + 1, len(token) - 1)
            return np.where((after > at) & (word[after] == word[at]), self.ranks_of(token[at], token[after]), NEVER)

        done = []
        sizes = np.bincount(word)
        for w in np.flatnonzero(sizes > self.LONG).tolist():
            merged = np.array(self.merge_long(token[word == w]))
            done.append((merged, np.full(len(merged), w)))
        short = sizes[word] <= self.LONG
        token, word = token[short], word[short]
        rank = rank_after(np.arange(len(token)))
        while len(token):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 36 | np.arange(len(token)) - np.repeat(
                starts, np.diff(starts, append=len(token))), starts)
            at, merging = starts + (best & 0xFFFFFFFFF), best >> 36 != NEVER
            going = np.repeat(merging, np.diff(starts, append=len(token)))
            if not merging.all():
                done.append((token[~going], word[~going]))
            at = at[merging]
            token[at] = self.made[rank[at]]
            going[at + 1] = False
            place = np.cumsum(going) - 1
            token, word, rank, at = token[going], word[going], rank[going], place[at]
            rank[at] = rank_after(at)
            before = at[at > 0] - 1
            rank[before] = rank_after(before)
        token, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return token[order], word[order]

    def speculate(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Guess all words by longest match: token ids, each token's word, and which words are right."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        matches = self.matcher.iter_long(GAP.join(words))
        found = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2)
        ids, word = found[:, 1], np.searchsorted(ends, found[:, 0])
        covered = np.bincount(word, weights=self.lengths[ids], minlength=len(words))
        right = covered == np.diff(ends, prepend=-1) - 1
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inside] << 32 | ids[inside + 1], return_inverse=True)
        bad = ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        right[word[inside[bad]]] = False
        return ids, word, right

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        end = END * bool(self.suffix)
        spelled = [(w if w.isascii() else w.encode().decode("latin-1")) + end for w in words]
        ids, word, right = self.speculate(spelled)
        wrong = np.flatnonzero(~right)
        if len(wrong):
            merged, merged_word = self.merge_exactly([spelled[i] for i in wrong.tolist()])
            kept = right[word]
            ids, word = np.concatenate([ids[kept], merged]), np.concatenate([word[kept], wrong[merged_word]])
            order = np.argsort(word, kind="stable")
            ids, word = ids[order], word[order]
        data = ids.astype("<u4").tobytes()
        to = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        return [data[i:j] for i, j in zip(to, to[1:])]

    def pieces(self, text: str) -> list[str]:
        """The text cut where no word reaches across, into pieces that recur in other texts.

        Where spaces are kept, a piece has a space before it unless it is marked BARE.
        """
        if not self.keeps_spaces:
            return text.split(" ")
        if SPACE_BEFORE_SPACE.search(text):
            cut = SPACE_BEFORE_WORD.split(text)
        else:
            cut = text.split(" ")
        cut[0] = BARE + cut[0]
        return cut

    def learn(self, pieces: list[str]) -> list[bytes]:
        """Encode distinct pieces of text."""
        words: dict[str, int] = {}
        cut: list[int | list[int]] = []
        for p in pieces:
            if p.isascii() and p.isalpha():  # most pieces; they are one word
                cut.append(words.setdefault(" " + p if self.keeps_spaces else p.lower(), len(words)))
                continue
            if self.keeps_spaces:
                text = p[1:] if p[:1] == BARE else " " + p
            else:
                text = unicodedata.normalize("NFC", p).replace("Σ", "σ").lower()
            cut.append([words.setdefault(w, len(words)) for w in self.word_pattern.findall(text)])
        encoded = self.encode_words(list(words)) if words else []
        return [encoded[c] if isinstance(c, int) else b"".join([encoded[i] for i in c]) for c in cut]

    def look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of these distinct pieces; new ones are learned and remembered for a while."""
        if len(self.known) > self.REMEMBERED:
            self.known, self.known_before = {}, self.known
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = ids = self.known_before.get(pieces[i])
            if ids is None:
                new.append(i)
        for i, ids in zip(new, self.learn([pieces[i] for i in new])):
            found[i] = ids
        self.known.update((pieces[i], found[i]) for i in missing)
        return found

    def encode_piecewise(self, text: str) -> bytes:
        """The ids of one text, special tokens recognised."""
        ids = b""
        for k, segment in enumerate(self.special_pattern.split(text)):
            if k % 2:
                ids += self.special[segment].to_bytes(4, "little")
            elif segment or not k:
                pieces = self.pieces(segment)
                found = dict(zip(distinct := list(set(pieces)), self.look_up(distinct)))
                ids += b"".join(map(found.__getitem__, pieces))
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, special tokens recognised.

        Most texts are cut at their spaces all together, and each distinct piece is looked up once.
        """
        odd = [i for i, t in enumerate(texts) if "<|" in t or (self.keeps_spaces and SPACE_BEFORE_SPACE.search(t))]
        plain = texts
        if odd:
            plain = texts.copy()
            for i in odd:
                plain[i] = ""
        together = pa.array(plain, pa.large_string())
        if not self.keeps_spaces:  # more cuts that no word reaches across, so that more pieces recur
            together = pc.replace_substring(together, "\n", " ")
            together = pc.replace_substring_regex(together, "([A-Za-z])([.,]) ", r"\1 \2 ")
        cut = pc.split_pattern(together, " ")
        pieces = cut.flatten().dictionary_encode()
        codes, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_pylist()
        ends = cut.offsets.to_numpy()
        if self.keeps_spaces and texts:  # the first piece of a text has no space before it
            first = pieces.take(pa.array(ends[:-1])).dictionary_decode().dictionary_encode()
            codes = codes.copy()
            codes[ends[:-1]] = first.indices.to_numpy() + len(distinct)
            distinct += [BARE + p for p in first.dictionary.to_pylist()]
        ids = pa.array(self.look_up(distinct), pa.large_binary()).take(pa.array(codes))
        data, places = ids.buffers()[2], np.frombuffer(ids.buffers()[1], np.int64)[ends].tolist()
        data = memoryview(data or b"")
        out = [bytes(data[i:j]) for i, j in zip(places, places[1:])]
        for i in odd:
            out[i] = self.encode_piecewise(texts[i])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens spell."""
        if not hasattr(self, "table"):
            self.table = pa.array(self.token_bytes, pa.large_binary())
        taken = self.table.take(pa.array(ids))
        start, end = (taken.offsets[i].as_py() for i in (0, len(taken))) if hasattr(taken, "offsets") else (0, None)
        return (taken.buffers()[2] or b"").to_pybytes()[start:end] if len(taken) else b""


_loaded: dict[str, Vocabulary] = {}


def load(file: bytes) -> Vocabulary:
    """The vocabulary of this tokenizer file, built once for each Python worker."""
    key = hashlib.sha256(file).hexdigest()
    if key not in _loaded:
        _loaded[key] = Vocabulary(file)
    return _loaded[key]
