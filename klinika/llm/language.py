"""Language identification by unigram models summed over all segmentations.

For every language, the pieces of a fixed public vocabulary have
probabilities learned from labelled texts. The probability of a word is the
sum over all ways to build it from pieces, found by the forward algorithm: the
probability of a prefix is the sum, over pieces that end it, of the piece's
probability times that of the prefix before it. A text's score is the product
over its words; the language with the highest is predicted.

Learning counts pieces over all labelled texts, in every task for itself and
then summed. The model has a number for each piece and language, however
large the corpus is.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Words are runs of letters with their marks, in lower case; digits and signs say nothing about the language.
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
START = "▁"
MOST_WORDS = 700_000
# Most numbers that a worker process holds for the words it has met.
MOST_SCORES = 10_000_000
# A word is scored in stretches of so many letters, so that products stay within a double's range.
STRETCH = 24
# Texts whose new words are scored together.
TEXTS = 256
# Most words that are split into pieces at once: the lists of their pieces need far more memory than the counts.
BLOCK = 10_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: ``odds[pieces[p], k]`` is that of piece ``p`` in ``languages[k]``.

    Row 0 of ``odds`` is zero, for strings that are no piece. ``floor`` is for
    letters without a piece, and ``openings`` are the beginnings of longer pieces.
    """

    languages: list[str]
    pieces: dict[str, int]
    odds: np.ndarray
    floor: float
    openings: frozenset[str]

    @cached_property
    def words(self) -> WordScores:
        """Scores of words met so far, which all tasks of a worker process share."""
        return WordScores(self)


class WordScores:
    """Each distinct word's scores, computed at the first request."""

    def __init__(self, model: LanguageModel) -> None:
        self._model, self._places = model, {}
        self._table = np.zeros((1024, len(model.languages)))

    def learn(self, texts: list[list[str]]) -> None:
        """Score the texts' new words together; forget all others if there are too many."""
        if len(self._places) * (len(self._model.languages) + 10) > MOST_SCORES:
            self._places = {}
        new = list(set().union(*texts).difference(self._places))
        held = len(self._places)
        if held + len(new) > len(self._table):
            table = np.zeros((2 * (held + len(new)), self._table.shape[1]))
            table[:held] = self._table[:held]
            self._table = table
        self._table[held : held + len(new)] = word_scores(self._model, new)
        self._places.update(zip(new, range(held, held + len(new))))

    def total(self, words: list[str]) -> np.ndarray:
        return self._table[np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))].sum(axis=0)


def letters(text: str | None) -> list[str]:
    return _LETTERS.findall(text.lower()) if text else []


def learn_languages(docs: DataFrame, vocabulary: str, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language.

    ``vocabulary`` is the path of a SentencePiece model that every executor
    can open; only its pieces are used. Each piece counts half a time more
    than it was seen, so none is impossible. Without labelled texts the model
    knows no language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = SentencePieceProcessor(model_file=vocabulary)
        pieces: dict[str, Counter] = defaultdict(Counter)
        words: dict[str, Counter] = defaultdict(Counter)

        def settle(name: str) -> None:
            own = iter(words.pop(name).items())
            while block := dict(islice(own, BLOCK)):
                for found, n in zip(split.encode(list(block), out_type=str, num_threads=1), block.values(), strict=True):
                    for piece in found:
                        pieces[name][piece] += n

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words[name].update(letters(value))
                if len(words[name]) > MOST_WORDS:
                    settle(name)
        for name in list(words):
            settle(name)
        for name, own in pieces.items():
            yield pa.RecordBatch.from_pydict(
                {"language": [name] * len(own), "piece": list(own), "n": pa.array(own.values(), pa.int64())}
            )

    labelled = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).where("language IS NOT NULL AND text IS NOT NULL")
    rows = labelled.mapInArrow(counted, "language string, piece string, n bigint").groupBy("language", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.language for r in rows})
    counts: dict[str, list[float]] = defaultdict(lambda: [0.5] * len(languages))
    for r in rows:
        counts[r.piece][languages.index(r.language)] += r.n
    odds = np.array([[0.0] * len(languages), *counts.values()]).reshape(len(counts) + 1, len(languages))
    totals = odds.sum(axis=0)
    pieces = {p: k for k, p in enumerate(counts, 1)}
    openings = frozenset(p[:k] for p in pieces for k in range(1, len(p)))
    return LanguageModel(languages, pieces, odds / np.maximum(totals, 1), 0.5 / max(totals, default=1), openings)


def word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Logarithm of each word's probability in each language, over all segmentations."""
    parts, firsts = [], []
    for word in words:
        firsts.append(len(parts))
        word = START + word
        parts += [word[k : k + STRETCH] for k in range(0, len(word), STRETCH)]
    places: dict[tuple[int, int], tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
    pieces, openings = model.pieces, model.openings
    for row, part in enumerate(parts):
        for start in range(len(part)):
            for end in range(start + 1, len(part) + 1):
                piece = part[start:end]
                if piece in pieces:
                    rows, found = places[start, end]
                    rows.append(row)
                    found.append(pieces[piece])
                if piece not in openings:
                    break
    # prefix[k] holds the probabilities of the first k letters, for all words at once.
    prefix = np.zeros((STRETCH + 1, len(parts), len(model.languages)))
    prefix[0] = 1
    for start in range(STRETCH):
        prefix[start + 1] += model.floor * prefix[start]
        for end in range(start + 1, STRETCH + 1):
            if (start, end) in places:
                rows, found = places[start, end]
                prefix[end, rows] += prefix[start, rows] * model.odds[found]
    whole = prefix[[len(p) for p in parts], range(len(parts))]
    return np.add.reduceat(np.log(np.maximum(whole, 1e-300)), firsts, axis=0) if words else np.zeros((0, len(model.languages)))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the prediction's probability if all languages are equally common.

    A null text or one without letters is ``und`` with score 0, and so is
    every text if the model knows no language. Of equally likely languages the
    first in code point order is taken. Input columns with the names of the new
    ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for low in range(0, len(batch), TEXTS):
                texts = [letters(t) if model.languages else [] for t in batch[low : low + TEXTS].to_pylist()]
                model.words.learn(texts)
                for words in texts:
                    if not words:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = model.words.total(words)
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    found = docs.drop("lang_pred", "score").withColumn("_found", predicted.asNondeterministic()(text))
    return found.select("*", "_found.*").drop("_found")
