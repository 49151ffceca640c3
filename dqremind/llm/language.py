"""Telling the language of texts, word by word, with a linear-chain conditional random field.

A word's features are the word itself (the lexicon), its beginnings and endings, and all
its runs of three bytes. Together with learned transitions between the languages of
neighbouring words, they give each word its probabilities by the forward-backward
algorithm, so that a text may switch between languages. A text's language is the one
with most of its words.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqremind.llm.words import Words, slices, words_of

# Chains are this long; a text is as many chains as it takes.
CHAIN = 32
# For each language, so many short stretches of labelled texts are learned from.
STRETCHES = 1500
STRETCH_WORDS = 12
SHARES = 64
# Stretches with a longer word, in bytes, are learned from in words of so many characters.
LONGEST_WORD = 60
SHORT_WORD = 12
SLOTS = 1 << 16
UNKNOWN = "und"
FOLDS = 5


def _slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes * np.uint64(2 * kind + 1)) >> np.uint64(48)).astype(np.int64)


def _word_slots(words: Words) -> np.ndarray:
    """The slots of each word's lexicon and affix features, one column for each."""
    size = words.ends - words.starts
    columns = [_slots(words.hashes, 0)]
    for n in (1, 2, 3):
        short = np.minimum(size, n)
        columns.append(_slots(words.ranges(words.starts, words.starts + short), n))
        columns.append(_slots(words.ranges(words.ends - short, words.ends), n + 3))
    return np.stack(columns, axis=1)


def _gram_slots(data: np.ndarray) -> np.ndarray:
    """The slot of the three bytes from each place on."""
    wide = data.astype(np.uint32)
    grams = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
    return ((grams * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def _emissions(words: Words, weights: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """A score of each word for each language."""
    out = np.zeros((len(words.hashes), weights.shape[1]))
    if not len(out):
        return out
    # Words repeat, so each different one is looked up once.
    _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    own = Words(words.data, words.starts[first], words.ends[first], words.hashes[first], words.bounds, words.ranges)
    scores = weights[_word_slots(own)].sum(axis=1)
    if len(words.data) > 2:
        sums = np.zeros((len(words.data) - 1, weights.shape[1]))
        np.cumsum(grams[_gram_slots(words.data)], axis=0, out=sums[1:])
        last = np.maximum(own.ends - 2, own.starts)
        scores += (sums[np.minimum(last, len(sums) - 1)] - sums[np.minimum(own.starts, len(sums) - 1)])
    return scores[back]


def _forward_backward(scores: np.ndarray, filled: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language, and expected counts of transitions.

    ``scores`` is chains by places by languages; chains are filled from the left.
    """
    chains, length, kinds = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (behind[:, t + 1] * local[:, t + 1]) @ step.T
        behind[:, t] = np.where(filled[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    chance = ahead * behind
    chance /= chance.sum(axis=2, keepdims=True)
    pairs = np.zeros((kinds, kinds))
    for t in range(1, length):
        both = ahead[:, t - 1, :, None] * step * (local[:, t] * behind[:, t])[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        pairs += both[filled[:, t]].sum(axis=0)
    return chance, pairs


def _chances(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Language probabilities of the words of many texts, as chains within each text."""
    counts = np.diff(bounds)
    chains = -(-counts // CHAIN)
    chain_of_text = np.cumsum(chains) - chains
    place = np.arange(len(scores)) - np.repeat(bounds[:-1] - bounds[0], counts)
    chain = np.repeat(chain_of_text, counts) + place // CHAIN
    table = np.zeros((int(chains.sum()), CHAIN, scores.shape[1]))
    filled = np.zeros(table.shape[:2], dtype=bool)
    table[chain, place % CHAIN], filled[chain, place % CHAIN] = scores, True
    return _forward_backward(table, filled, moves)[0][chain, place % CHAIN]


class LanguageModel:
    """Languages, feature weights, and transitions between the languages of neighbouring words."""

    def __init__(self, languages: list[str]) -> None:
        self.languages = languages
        self.weights = np.zeros((SLOTS, len(languages)))
        self.grams = np.zeros((SLOTS, len(languages)))
        self.moves = np.zeros((len(languages), len(languages)))

    def fit(self, texts: list[str], languages: list[str], rounds: int = 4) -> None:
        """Learns from short texts, which are put together in pairs to make texts that switch."""
        rng = np.random.default_rng(6)
        label = np.array([self.languages.index(x) for x in languages])
        squares = [np.full_like(w, 1e-6) for w in (self.weights, self.grams, self.moves)]
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 200)):
                words = words_of(pa.array([texts[r] for r in rows]))
                counts = np.diff(words.bounds)
                # Two stretches after each other make one chain.
                pair = np.arange(len(rows)) // 2
                start = np.where(np.arange(len(rows)) % 2 == 1, np.concatenate([[0], counts[:-1]]), 0)
                chain = np.repeat(pair, counts)
                place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1] - start, counts)
                true = np.repeat(label[rows], counts)
                table = np.zeros((pair[-1] + 1, int(place.max(initial=0)) + 1, len(self.languages)))
                filled = np.zeros(table.shape[:2], dtype=bool)
                table[chain, place] = _emissions(words, self.weights, self.grams)
                filled[chain, place] = True
                chance, pairs = _forward_backward(table, filled, self.moves)
                wrong = chance[chain, place]
                wrong[np.arange(len(true)), true] -= 1
                same = np.flatnonzero(chain[1:] == chain[:-1])
                np.add.at(pairs, (true[same], true[same + 1]), -1)
                slots = _word_slots(words)
                slope = np.zeros_like(self.weights)
                np.add.at(slope, slots.ravel(), np.repeat(wrong, slots.shape[1], axis=0))
                inner = np.maximum(words.ends - words.starts - 2, 0)
                word = np.repeat(np.arange(len(inner)), inner)
                at = words.starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(inner) - inner, inner)
                gram_slope = np.zeros_like(self.grams)
                np.add.at(gram_slope, _gram_slots(words.data)[at] if len(at) else at, wrong[word])
                for w, g, s in zip((self.weights, self.grams, self.moves), (slope, gram_slope, pairs), squares):
                    s += g * g
                    w -= 0.2 * g / np.sqrt(s)

    def shares(self, words: Words) -> np.ndarray:
        """For each text, the share of its words in each language; words of digits alone don't count."""
        chance = _chances(_emissions(words, self.weights, self.grams), words.bounds, self.moves)
        letters = np.concatenate([[0], np.cumsum(words.data > 57)])
        chance[letters[words.ends] == letters[words.starts]] = 0
        sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])
        total = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)


def _in_short_words(stretch: str) -> str:
    """The beginning of a stretch with its long words cut up, as in languages that don't put blanks between words."""
    cut = (word[i : i + SHORT_WORD] for word in stretch.split(" ") for i in range(0, len(word), SHORT_WORD))
    return " ".join(itertools.islice(cut, STRETCH_WORDS))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to three stretches of each text, from places that its own words choose."""
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        languages = batch.column("lang").to_pylist()
        out = {"lang": [], "stretch": [], "draw": []}
        for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            for part in range(min(3, b - a)):
                draw = zlib.crc32(words.hashes[a : a + 20].tobytes(), part)
                start = a + draw % max(1, b - a - STRETCH_WORDS)
                end = min(b, start + STRETCH_WORDS)
                stretch = words.joined(start, end)
                if (words.ends[start:end] - words.starts[start:end]).max() > LONGEST_WORD:
                    stretch = _in_short_words(stretch)
                out["lang"].append(languages[k]), out["stretch"].append(stretch), out["draw"].append(draw)
        yield pa.RecordBatch.from_pydict(out, pa.schema([("lang", pa.string()), ("stretch", pa.string()), ("draw", pa.int64())]))


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Fits a model to the rows with a text and a ``lang``: a bounded number of stretches of each language."""
    drawn = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang").mapInArrow(_stretches, "lang string, stretch string, draw long")
    # The first of a language are among the first of its shares, so no task sorts a whole language.
    order = ["draw", "stretch"]
    shared = drawn.withColumn("share", F.pmod(F.monotonically_increasing_id(), F.lit(SHARES)))
    first = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
    drawn = shared.withColumn("place", first).where(F.col("place") <= STRETCHES)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    sample = drawn.withColumn("place", place).where(F.col("place") <= STRETCHES).orderBy("lang", "place").toArrow()
    languages, stretches = sample.column("lang").to_pylist(), sample.column("stretch").to_pylist()
    model = LanguageModel(sorted(set(languages)))
    if stretches:
        model.fit(stretches, languages)
    return model


def tell_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each document: ``doc_id``, ``lang_pred`` and ``score``, its share of the words.

    One row per input row. A null text and one without letters are ``und`` with score 0, and so is
    every text if the model knows no language. Ties go to the first language by name. Only the text counts.
    """

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows)
            if model.languages:
                shares = model.shares(words_of(batch.column("text")))
                best, score = shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return documents.select("doc_id", "text", letters).mapInArrow(tell, "doc_id long, lang_pred string, score double")


def document_languages(spark, tables: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from four fifths of its labelled rows.

    The rest is held out, to measure how well the model does on texts that it has not seen.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    fold = lambda: F.crc32(F.col("doc_id").cast("string")) % FOLDS
    model = learn_languages(documents.where(fold() != 0))
    told = tell_languages(documents, model)
    return told.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
