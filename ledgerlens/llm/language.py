"""Language identification by cross-parsing: whose labelled text explains a text best?

A text is read from left to right in phrases, each the longest match with anything in a
sample of one language.  The better the sample fits, the longer the matches and the fewer
the phrases.  This estimates the cross-entropy of the text under the language: each phrase
costs the bits that point to a place in the sample.  The language with the least cost for
each letter wins.

The sample of a language is held as a suffix automaton, which has a path for every
substring of the sample.  As a table of transitions it takes all texts of a batch forward
at once, letter by letter.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm._arrow import map_texts
from ledgerlens.llm._store import read_table

#: Letters and spaces of labelled text that are learnt for each language.
SAMPLE_LETTERS = 40_000
#: Longer texts are drawn in pieces of this many characters.
PIECE = 4_000
#: Different letters that are learnt for each language, the most frequent ones.
ALPHABET = 60
#: Texts are parsed in stretches of this length, side by side.
STRETCH = 256
UNKNOWN = "und"

_CODES = 0x110000


def letter_table() -> np.ndarray:
    """1 for each code point that is a letter, 0 for the others."""
    return np.fromiter((chr(c).isalpha() for c in range(_CODES)), np.int16, _CODES)


def letters_of(text: bytes | None, table: np.ndarray) -> np.ndarray:
    """Symbols of a UTF-8 text by ``table``, in lower case, with one 0 for all between words."""
    folded = (text or b"").decode().lower()
    symbols = table[np.frombuffer(folded.encode("utf-32-le", "surrogatepass"), "<u4")]
    keep = symbols > 0
    keep[1:] |= keep[:-1]
    return symbols[keep]


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions (state, symbol) of all substrings of ``symbols``.

    State 0 is the start, and 0 as a transition means that there is none.  A symbol that
    doesn't occur leads from the start to the last state, which has no transitions.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                link[to] = to = copy
            link[new] = to
        last = new
    table = np.zeros((len(moves) + 1, alphabet), np.int32)
    for state, out in enumerate(moves):
        for symbol, to in out.items():
            table[state, symbol] = to
    table[0, table[0] == 0] = len(moves)
    return table


class CrossParser:
    """Suffix automata of a few languages and the cost of texts under each of them."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.letters = letter_table()
        self.parsers = []
        for language in self.languages:
            folded = samples[language].lower()
            counts: dict[str, int] = {}
            for c in filter(str.isalpha, folded):
                counts[c] = counts.get(c, 0) + 1
            known = sorted(counts, key=lambda c: (-counts[c], c))[:ALPHABET]
            symbols = self.letters.copy()
            symbols[list(map(ord, known))] = np.arange(2, len(known) + 2)
            sample = letters_of(folded.encode(), symbols)[:SAMPLE_LETTERS].tolist()
            # Letters that were not learnt are symbol 1 and match nothing.
            table = suffix_automaton([x for x in sample if x != 1], len(known) + 2)
            codes = np.flatnonzero(symbols > 1)
            self.parsers.append((table, codes, symbols[codes], math.log2(len(sample) + 2)))
        self.by_code: list[np.ndarray] | None = None

    def __getstate__(self):
        return self.__dict__ | {"by_code": None, "letters": np.packbits(self.letters.astype(bool))}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.letters = np.unpackbits(self.letters).astype(np.int16)

    def costs(self, texts: list[bytes | None]) -> np.ndarray:
        """Bits for each letter by (text, language); NaN for texts without letters."""
        if self.by_code is None:
            self.by_code = []
            for _, codes, symbols, _ in self.parsers:
                self.by_code.append(self.letters.copy())
                self.by_code[-1][codes] = symbols
        out = np.full((len(texts), len(self.parsers)), np.nan)
        for k, (table, _, _, bits) in enumerate(self.parsers):
            made = [letters_of(t, self.by_code[k]) for t in texts]
            sizes = np.array([len(x) if x.any() else 0 for x in made])
            phrases = self._phrases(made, sizes, table)
            np.divide(phrases * bits, sizes, out=out[:, k], where=sizes > 0)
        return out

    @staticmethod
    def _phrases(made: list[np.ndarray], sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Phrases of each text; a stretch starts a new one."""
        rows = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(made)), rows)
        if not len(owner):
            return np.zeros(len(made))
        grid = np.zeros((len(owner), STRETCH), np.int16)
        first = np.cumsum(rows) - rows
        for x, n, row in zip(made, sizes, first, strict=True):
            grid[row:].reshape(-1)[:n] = x[:n]
        lengths = np.full(len(owner), STRETCH)
        lengths[(first + rows - 1)[rows > 0]] = (sizes - (rows - 1) * STRETCH)[rows > 0]
        order = np.argsort(-lengths, kind="stable")
        steps, active = np.ascontiguousarray(grid[order].T), np.searchsorted(-lengths[order], -np.arange(STRETCH))
        flat, width = table.ravel(), table.shape[1]
        state, count = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int64)
        for symbols, n in zip(steps, active, strict=True):
            if not n:
                break
            now = symbols[:n]
            to = flat[state[:n] * width + now]
            missed = to == 0
            count[:n] += missed
            state[:n] = np.where(missed, table[0][now], to)
        return np.bincount(owner[order], count, len(made))


def learn_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_letters: int = SAMPLE_LETTERS,
) -> CrossParser:
    """Suffix automata from a bounded sample of ``labelled`` texts in each language.

    Rows without a text or language teach nothing.  A language with more text than needed is
    sampled by a hash of the texts, so that equal tables give equal samples.  Pieces are drawn from
    anywhere in the texts, about thirty at least, so a language in few long texts is learnt like
    one in many short ones.  Copies of a text count once.  What reaches the driver is at most a
    few times ``sample_letters`` for each language.
    """
    rows = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).dropna()
    different = rows.select("lang", F.xxhash64("text").alias("hash"), F.length("text").alias("n")).distinct()
    sizes = different.groupBy("lang").agg(F.sum("n").alias("n")).collect()
    shares = {r["lang"]: 3 * sample_letters / max(r["n"], 1) for r in sizes}
    if not shares:
        return CrossParser({})
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    size = min(PIECE, max(sample_letters // 10, 1))
    # An array of one hash, so that a text is hashed once and not for each piece.
    pieces = F.expr(
        f"""flatten(transform(array(xxhash64(text)), hash -> transform(
            filter(sequence(0, greatest(length(text) - 1, 0) div {size}),
                   i -> pmod(xxhash64(hash, i), {1 << 30}) < share * {1 << 30}),
            i -> substring(text, cast(i * {size} + 1 as int), {size}))))"""
    )
    drawn = rows.withColumn("share", share).select("lang", F.explode(pieces).alias("text"))
    texts: dict[str, list[str]] = {}
    for language, text in drawn.distinct().collect():
        texts.setdefault(language, []).append(text)
    mixed = lambda found: sorted(found, key=lambda t: (zlib.crc32(t.encode()), t))
    return CrossParser({language: "\n".join(mixed(found)) for language, found in texts.items()})


def identify_languages(
    docs: DataFrame, parser: CrossParser, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every document.

    A text that is missing or has no letters has the language ``UNKNOWN`` and the score 0, and
    so has every text if no language was learnt.  The score goes from 0 to 1: how much
    likelier the language is than all others, by the bits saved on a hundred letters.  On
    a tie the first language by name wins.
    """
    sent = docs.sparkSession.sparkContext.broadcast(parser.__getstate__())

    def setup():
        parser = CrossParser.__new__(CrossParser)
        parser.__setstate__(sent.value)

        def work(texts):
            if not parser.languages:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            costs = parser.costs(texts)
            known = ~np.isnan(costs[:, 0])
            best = np.where(known, np.nan_to_num(costs).argmin(axis=1), 0)
            least = np.nan_to_num(costs).min(axis=1, keepdims=True)
            score = np.where(known, 1 / np.exp2(100 * (least - np.nan_to_num(costs))).sum(axis=1), 0.0)
            names = [parser.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            return [names, score.tolist()]

        return work

    return map_texts(docs, id_col, text_col, "lang_pred string, score double", setup)


def held_out(remainders: int = 4, remainder: int = 2, id_col: str = "doc_id"):
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % remainders == remainder


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learnt from those that are not held out."""
    parser = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, parser).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def language_job(spark: SparkSession, path: str) -> DataFrame:
    """Languages of all documents under ``path``."""
    return language_report(read_table(spark, path, "documents"))
