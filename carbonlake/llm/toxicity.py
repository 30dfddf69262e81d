"""Toxicity of texts whose insults may be disguised.

Writers hide words by look-alike characters (1d1ot), by spaces or marks between
letters (i d i o t, i.d.i.o.t) and by repeated letters (idiooot). Each suspect
stretch becomes a lattice of what its characters may stand for, and Viterbi
decoding picks the most likely reading under a character language model of the
whole corpus. The restored words are scored by a lexicon learned from labels.
"""

from __future__ import annotations

import functools
import math
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.batches import small, strings
from carbonlake.llm.storage import stored

LETTERS = 27     # a to z, and one for everything between words
ORDER = 4        # characters in an n-gram, so a model has at most 27^4 counts

# What a character may stand for beside itself.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l",
}
DISGUISED = -1.5   # log-probability of writing a look-alike, mark or repeat
BETWEEN = set(".-_*'~,:/\\ ")

PIECE = 120        # characters of a long stretch that are decoded at once
OVERLAP = 40       # longest written word that is sure to be whole in one piece
EDGE_RUNS = 4      # runs of look-alikes beside a word that may be part of it

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_PLAIN = "".join(c for c in _EDGES if c not in LOOKS_LIKE)
_MARKS = set(LOOKS_LIKE) - set("0123456789")
_SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
_REPEATED = re.compile(r"(.)\1\1")
_LONG_RUN = re.compile(r"(.)\1{3,}")
_STRETCHED = re.compile(f"([{re.escape(''.join(LOOKS_LIKE))}])\\1+|(.)\\2\\2+")
_RUN = re.compile(r"(.)\1*")
_JOINTS = (re.compile(f"[{re.escape(_PLAIN)}]+"), re.compile(r"[\W_]+"))


def _letter(c: str) -> int:
    base = unicodedata.normalize("NFD", c.lower())[0]
    return ord(base) - 96 if "a" <= base <= "z" else 0


_CODES = bytes(_letter(chr(b)) for b in range(256))


def _counts(texts: Iterable[str | None]) -> np.ndarray:
    total = np.zeros(LETTERS ** ORDER, np.int64)
    for t in texts:
        raw = (t or "").encode("latin-1", "replace").translate(_CODES)
        codes = np.frombuffer(b"\0\0\0" + raw + b"\0", np.uint8).astype(np.int32)
        gram = codes[:-3]
        for k in (1, 2, 3):
            gram = gram * LETTERS + codes[k:len(codes) - 3 + k]
        total += np.bincount(gram, minlength=len(total)) if len(gram) > 50_000 else 0
        if len(gram) <= 50_000:
            np.add.at(total, gram, 1)
    return total


def language_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """log P(character | three before it), from every text of ``docs``.

    Each task counts its own texts; Spark adds the counts up. There are at most
    27^4 of them, whatever the corpus holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS ** ORDER, np.int64)
        for batch in small(batches):
            total += _counts(["\n".join(t or "" for t in strings(batch.column(0)))])
        seen = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    rows = (docs.select(text_col).mapInArrow(count, "gram BIGINT, n BIGINT")
            .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(LETTERS ** ORDER)
    counts[rows.column("gram").to_numpy()] = rows.column("n").to_numpy()
    table = counts.reshape(-1, LETTERS)
    shorter = table.reshape(LETTERS, -1, LETTERS).sum(axis=0) + 0.1
    shorter /= shorter.sum(axis=1, keepdims=True)        # back off to two characters before
    backed = np.tile(shorter, (LETTERS, 1))
    return np.log((table + 5 * backed) / (table.sum(axis=1, keepdims=True) + 5)).astype(np.float32)


def decode(stretch: str, model: np.ndarray, literal: bool = False) -> str:
    """The most likely reading of a disguised stretch, in lower case. In a
    ``literal`` one every letter and every look-alike stands for one letter."""
    # A path is kept for each context of three letters: context -> (score, text).
    paths = {0: (0.0, "")}
    runs = [(m.group(1), len(m.group())) for m in re.finditer(r"(.)\1*", stretch.lower(), re.S)]
    for c, n in runs:
        choices: list[tuple[str, float]] = []
        if literal and (_letter(c) or c in LOOKS_LIKE):
            choices = [(x * n, 0.0) for x in LOOKS_LIKE.get(c, c)]
        elif _letter(c):
            choices = [(c * min(n, 2), DISGUISED if n > 2 else 0.0)]
            if n > 1:
                choices.append((c, DISGUISED if n > 2 else 3 * DISGUISED))
        else:
            choices = [(x * k, n * DISGUISED) for x in LOOKS_LIKE.get(c, "")
                       for k in {1, min(n, 2)}]
            if c in BETWEEN:
                choices.append(("", 0.2 * DISGUISED))
            choices.append((" ", 0.0 if c == " " else DISGUISED))
        after: dict[int, tuple[float, str]] = {}
        for context, (score, text) in paths.items():
            for written, cost in choices:
                now, total = context, score + cost
                for x in written:
                    code = _letter(x)
                    total += float(model[now, code])
                    now = (now * LETTERS + code) % LETTERS ** (ORDER - 1)
                if now not in after or total > after[now][0]:
                    after[now] = (total, text + written)
        paths = dict(sorted(after.items(), key=lambda p: -p[1][0])[:64])
    return max((score + float(model[context, 0]), text) for context, (score, text)
               in paths.items())[1]


class Restorer:
    """Restored words of texts. Words that aren't suspect stay as they are."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.word = functools.lru_cache(200_000)(self._word)

    def _decoded(self, stretch: str, literal: bool) -> set[str]:
        """Words of a stretch of any length, read in overlapping pieces."""
        if literal:      # a repeated character may stand for one letter or two
            written = {_STRETCHED.sub(lambda m: m.group()[0] * n, stretch) for n in (1, 2)}
        else:
            written = {_LONG_RUN.sub(r"\1\1\1", stretch)}
        return {word for w in written for i in range(0, max(1, len(w) - OVERLAP), PIECE - OVERLAP)
                for word in decode(w[i:i + PIECE], self.model, literal).split()}

    def _readings(self, token: str) -> set[str]:
        """The word between the marks at the ends, and what it may be if the
        look-alikes among them are letters."""
        word = token.strip(_EDGES)
        begin = token.index(word)
        end = begin + len(word)
        begins = [m.start() for m in _RUN.finditer(token[:begin]) if m.group(1) in _MARKS]
        ends = [end + m.end() for m in _RUN.finditer(token[end:]) if m.group(1) in _MARKS]
        plain = word.isalpha() and not _REPEATED.search(word)
        found = {word} if plain else set()
        for b in (begin, *begins[-EDGE_RUNS:]):
            for e in (end, *ends[:EDGE_RUNS]):
                stretch = token[b:e]
                if (b, e) == (begin, end) and plain or len(stretch) < 3:
                    continue
                # Numbers and prices stay as they are.
                if (any(map(str.isalpha, stretch))
                        or 2 * sum(map(_MARKS.__contains__, stretch)) > len(stretch)):
                    found |= self._decoded(stretch, literal=True)
                    if (b, e) == (begin, end):
                        found |= self._decoded(stretch, literal=False)
        return found or {word}

    def _word(self, token: str) -> tuple[str, ...]:
        token = token.lower()
        found = self._readings(token)
        if not token.strip(_EDGES).isalpha():
            # Marks may also join words, each of which may be disguised.
            parts = {part for joint in _JOINTS for part in joint.split(token)}
            for part in parts - {token}:
                if len(part) >= 3:
                    found |= self._readings(part)
        return tuple(found)

    def words(self, text: str | None) -> set[str]:
        text = text or ""
        found = set()
        for token in set(text.split()):
            found.update(self.word(token) if len(token) <= PIECE else self._word(token))
        for m in _SPACED.finditer(text):
            for literal in (False, True):
                found |= self._decoded(m.group(), literal)
        found.discard("")
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """``language`` restores words; ``lexicon`` has, for each telling word, the
    share of toxic documents among those with it; ``base`` is the share among
    documents without any."""

    language: np.ndarray
    lexicon: dict[str, float]
    base: float


@functools.lru_cache(1)
def _restorer(packed: bytes) -> Restorer:
    """One for each Python worker, which keeps it for its next tasks."""
    return Restorer(np.frombuffer(zlib.decompress(packed), np.float32).reshape(-1, LETTERS))


def learn(docs: DataFrame, labelled: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text", sample: int = 20_000, least_families: int = 6,
          least_share: float = 0.8) -> ToxicityModel:
    """A model from all ``docs`` (language) and at most ``sample`` labelled
    documents (lexicon), chosen by a hash of their id.

    A word counts once for each family of documents, told apart by the smallest
    hash among their words, so many copies of a toxic text don't make its other
    words look toxic. Without labels the lexicon is empty.
    """
    language = language_model(docs, text_col)
    packed = zlib.compress(language.tobytes(), 1)
    chosen = (labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(sample))

    @arrow_udf("array<string>")
    def restored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = _restorer(packed)
        for texts in small(batches):
            yield pa.array([sorted(restorer.words(t)) for t in strings(texts)],
                           pa.list_(pa.string()))

    words = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")     # at most `sample` rows
        .select("label", restored("text").alias("words"))
        .select("label", "words", F.array_min(F.transform("words", lambda w: F.xxhash64(w)))
                .alias("family")), "restored-words")
    toxic = F.col("label") == 1
    telling = (words.select("label", "family", F.explode("words").alias("word"))
               .groupBy("word", "family").agg(F.max(toxic.cast("int")).alias("toxic"))
               .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
               .where((F.col("toxic") >= least_families)
                      & (F.col("toxic") >= least_share * F.col("n"))).collect())
    lexicon = {r["word"]: (r["toxic"] + 0.5) / (r["n"] + 1) for r in telling}
    none = F.size(F.array_intersect("words", F.lit(sorted(lexicon)).cast("array<string>"))) == 0
    left = words.where(none).agg(F.count_if(toxic), F.count("*")).first()
    return ToxicityModel(language, lexicon, min(0.4, (left[0] + 0.5) / (left[1] + 1)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """STRUCT<score: DOUBLE, words: ARRAY<STRING>>: how likely a text is toxic,
    from 0 to 1, and the restored words that say so. Null and empty texts have
    the score of texts without such words."""
    packed = zlib.compress(model.language.tobytes(), 1)
    lexicon, base = model.lexicon, model.base

    @arrow_udf("struct<score: double, words: array<string>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = _restorer(packed)
        for texts in small(batches):
            found = [sorted(restorer.words(t) & lexicon.keys()) for t in strings(texts)]
            scores = [1 - (1 - base) * math.prod(1 - lexicon[w] for w in f) for f in found]
            yield pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                ["score", "words"])

    return score(text)
