"""Toxicity scores that see through leetspeak, spaced letters and repeated letters.

Disguised writing is treated as a noisy channel: each odd character may stand
for letters, repeated letters may be noise, and a separator is noise or ends a
word. A Viterbi search over that lattice finds the most likely plain words, known
ones by their frequency and others by a character language model. Restored words
are scored together with those that need no restoring.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busspark.llm.batches import text_slices, texts_of

#: Words in fewer texts than this are not looked at.
LEAST_TEXTS = 4
#: Standard errors by which a word's share of toxic texts must exceed one half.
CONFIDENCE = 3.0
#: Bits that tell the surroundings of a word in different texts apart.
BITS = 63
STEMS = (4, 5, 6)
#: Features that a task counts before it passes the counts on.
COUNTED_FEATURES = 300_000
#: Characters of tokens that a task remembers; beyond it the memory starts afresh.
MEMORY_CHARS = 8_000_000

#: What a character of disguised writing may stand for, besides itself.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
    "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
#: Those that are punctuation too, and so may mean nothing or end a word.
PUNCTUATION = "!|+("
WORD = re.compile(r"[^\W\d_]+")
_ODD = re.escape("".join(LEET))
#: Signs of disguise within a token: odd characters beside letters, and triple letters.
DISGUISED = re.compile(rf"[{_ODD}][^\W\d_]|[^\W\d_][0-9@$]|([^\W\d_])\1\1")
_SIGN, _GAP = r"[\w@$!|+(]", r"[^\w@$!|+(]"
#: Three or more pieces of one or two characters, whatever separates them; underscores are replaced before.
PIECES = re.compile(rf"(?<!{_SIGN}){_SIGN}{{1,2}}(?:{_GAP}+{_SIGN}{{1,2}}){{2,}}(?!{_SIGN})")
GAPS = re.compile(rf"{_GAP}+")
DOUBLED = re.compile(r"([^\W\d_])\1+")


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence of words and word beginnings, the character model, and known words' log-probabilities."""

    evidence: dict[str, float]
    letters: np.ndarray = field(repr=False)
    known: dict[str, float] = field(default_factory=dict, repr=False)


def letter(char: str) -> int:
    """A character's symbol: 1 to 26 for a to z, 27 to 31 for others."""
    code = ord(char) - 96
    return code if 0 < code < 27 else 27 + code % 5


def letter_model(words: dict[str, float]) -> np.ndarray:
    """log P(symbol | three before) from weighted words; shorter contexts fill in."""
    counts = np.zeros((32,) * 4)
    for word, weight in words.items():
        symbols = [0, 0, 0, *map(letter, word), 0]
        for quad in zip(symbols, symbols[1:], symbols[2:], symbols[3:]):
            counts[quad] += weight
    prob = np.full(32, 1 / 32)
    for context in (counts.sum((0, 1, 2)), counts.sum((0, 1)), counts.sum(0), counts):
        prob = (context + 2 * prob) / (context.sum(-1, keepdims=True) + 2)
    return np.log(prob).astype(np.float32)


def options(text: str) -> list[tuple[tuple[str, ...], bool]]:
    """The lattice of disguised writing: what each character or run may stand for, and whether it is a letter."""
    found: list[tuple[tuple[str, ...], bool]] = []
    for run in re.finditer(r"(.)\1*", text.lower(), re.DOTALL):
        char, size = run[1], len(run[0])
        if char.isalpha():
            found.append(((char,) if size == 1 else (char, char * 2), True))
        elif char in LEET:
            found += [((*LEET[char], *(("", " ") if char in PUNCTUATION else ())), False)] * min(size, 2)
        else:
            found.append((("", " "), False))
    return found


def word_beginnings(known: dict[str, float]) -> dict[str, float]:
    """Known words with their log-probability, and their beginnings, which are no words, with minus infinity."""
    return {word[:size]: -math.inf for word in known for size in range(len(word))} | known


def restore(text: str, letters: np.ndarray, lexicon: dict[str, float] | None = None, unknown: float = 0.0) -> str:
    """The most likely plain words behind disguised writing; ties go to the first in order.

    `lexicon` comes from `word_beginnings`; `unknown` is the log-probability that
    a word is none of them. Words written without any letter are numbers and left out.
    """
    lexicon, spelled = lexicon or {}, memoryview(letters.ravel())
    lattice = [*options(text), ((" ",), False)]
    # A state is the word so far while a known word begins so, and else its last three symbols.
    best: dict = {"" if "" in lexicon else 0: (0.0, 0.0, 0, None)}
    for choices, _ in lattice:
        reached: dict = {}
        for state, (score, start, context, path) in best.items():
            for choice in choices:
                own, begun, now, word = score, start, context, state
                if choice == " " and context:
                    own = max(own + spelled[context << 5] + unknown, start + lexicon.get(state, -math.inf))
                    begun, now, word = own, 0, ""
                elif choice and choice != " ":
                    for char in choice:
                        place = now << 5 | letter(char)
                        own, now = own + spelled[place], place & 0x7FFF
                    word = state + choice if isinstance(state, str) else now
                key = word if word in lexicon else now
                if key not in reached or own > reached[key][0]:
                    reached[key] = (own, begun, now, (path, choice))
        best = reached
    path, pieces = next(iter(best.values()))[3], []
    while path:
        path, piece = path
        pieces.append(piece)
    words, word, written = [], [], False
    for piece, (_, plain) in zip(reversed(pieces), lattice):
        word.append(piece.strip())
        written |= plain
        if piece == " ":
            words += ["".join(word)] * written
            word, written = [], False
    return " ".join(words)


def squeezed(word: str) -> str:
    """A word with each run of a letter written once."""
    return DOUBLED.sub(r"\1", word)


def features(word: str) -> list[str]:
    """A word and its beginnings, which inflected forms share."""
    return [word, *("^" + word[:size] for size in STEMS if len(word) >= size)]


def train_toxicity(df: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn which words mark texts labelled 1, and how words are spelled.

    Rows without a label or a text are left out. A feature's evidence is the
    lower confidence bound of its share of toxic texts, and it counts if that
    exceeds one half. Copies and near copies of a text are no independent
    texts, so their number is estimated from the words before a feature's
    first occurrence, which copies share. Every text is counted where it lies;
    the driver gets the features that occur often enough, a vocabulary.
    """

    def counted_so_far(counts: dict[str, list[int]]) -> pa.RecordBatch:
        columns = zip(*counts.values()) if counts else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), *(pa.array(column, pa.int64()) for column in columns)],
            ["feature", "clean", "toxic", "bits"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}
        for part in text_slices(batches):
            for text, toxic in zip(texts_of(part), part.column("toxic").to_pylist()):
                words = WORD.findall(text.lower())
                seen: dict[str, int] = {}
                for word, before in zip(words, ["", *words]):
                    if word not in seen:
                        bit = 1 << hash_bit(before)
                        for feature in features(word):
                            seen.setdefault(feature, bit)
                for feature, bits in seen.items():
                    own = counts.setdefault(feature, [0, 0, 0])
                    own[toxic] += 1
                    own[2] |= bits
                if len(counts) > COUNTED_FEATURES:
                    yield counted_so_far(counts)
                    counts = {}
        yield counted_so_far(counts)

    rows = df.select(F.col(text_col).alias("text"), (F.col(label_col) > 0).cast("int").alias("toxic")).dropna()
    counted = (
        rows.mapInArrow(count, "feature string, clean long, toxic long, bits long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("bits")).alias("around"))
        .where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS)
        .toPandas()
    )
    total = counted["clean"] + counted["toxic"]
    share = counted["toxic"] / total
    independent = -BITS * np.log(1 - np.minimum(counted["around"], BITS - 0.5) / BITS)
    spread = CONFIDENCE**2 / np.minimum(total, independent)
    bound = (share + spread / 2 - np.sqrt(spread * share * (1 - share) + spread**2 / 4)) / (1 + spread)
    marked = bound > 0.5
    texts = {word: n for word, n in zip(counted["feature"], total.tolist()) if word[0] != "^"}
    every = sum(texts.values())
    return ToxicityModel(
        dict(zip(counted["feature"][marked], bound[marked].astype(float))),
        letter_model({word: math.log2(1 + n) for word, n in texts.items()}),
        {word: math.log(n / every) for word, n in texts.items()},
    )


def hash_bit(word: str) -> int:
    """A bit for a word, the same in every process."""
    return crc32(word.encode()) % BITS


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every text that has a label, with it.

    Labels grow with the texts, so both are dealt out by id. The join looks the
    labels up, which spares it sorting the texts.
    """
    own = labels.select("doc_id", "toxic").dropna().hint("shuffle_hash")
    return documents.select("doc_id", "text").join(own, "doc_id").select("text", "toxic")


class ToxicityScorer:
    """Scores texts; remembers the tokens it has looked at."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.seen: set[str] = set()
        self.chars = 0
        self.marked: dict[str, dict[str, float]] = {}
        self.lexicon = word_beginnings(model.known)
        self.unknown = min(model.known.values(), default=0.0)
        self.squeezed = {squeezed(feature) for feature in model.evidence}

    def _restored(self, text: str) -> list[str]:
        return restore(text, self.model.letters, self.lexicon, self.unknown).split()

    def _may_be_marked(self, word: str) -> bool:
        """Whether a word with evidence differs from this one by repeated letters at most."""
        short = squeezed(word)
        return short in self.squeezed or any("^" + short[:size] in self.squeezed for size in range(1, max(STEMS) + 1))

    def plain_words(self, token: str) -> list[str]:
        """Words a token holds, and those it disguises.

        A word with a doubled letter is looked at if the training texts do not hold it.
        """
        words = WORD.findall(token.lower())
        if DISGUISED.search(token) or PIECES.fullmatch(token):
            return words + self._restored(token)
        odd = [w for w in words if DOUBLED.search(w) and w not in self.model.known and self._may_be_marked(w)]
        return words + [plain for word in odd for plain in self._restored(word)]

    def _look_up(self, tokens: set[str]) -> None:
        new = tokens - self.seen
        self.chars += sum(map(len, new))
        if self.chars > MEMORY_CHARS:
            self.seen, self.marked, self.chars, new = set(), {}, 0, tokens
        for token in new:
            found = {
                word: max(self.model.evidence.get(feature, 0.0) for feature in features(word))
                for word in self.plain_words(token)
            }
            if any(found.values()):
                self.marked[token] = found
        self.seen |= tokens

    def score(self, text: str) -> float:
        """Chance that any of the text's distinct marked words is meant: 0 without one."""
        tokens = set(text.split())
        tokens.update(GAPS.sub("-", match[0]) for match in PIECES.finditer(text.replace("_", "-")))
        self._look_up(tokens)
        words: dict[str, float] = {}
        for token in tokens & self.marked.keys():
            words |= self.marked[token]
        return 1 - math.prod(1 - min(found, 0.999) for found in sorted(words.values()))


def score_toxicity(
    df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`id` and `score` (0 to 1) for every row, from its whole text alone.

    Null and empty texts, and texts without a marked word, score 0. Other
    columns are ignored. The model is a vocabulary, which grows far slower than
    the texts, so it is broadcast.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(shipped.value)
        for part in text_slices(batches):
            scores = [scorer.score(text) for text in texts_of(part)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double")
