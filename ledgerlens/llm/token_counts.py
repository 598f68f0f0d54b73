"""Token counts: how many tokens every prefix of a text has, found in one pass.

No token has a space after another character.  So the count of a prefix that ends with a
word is the count up to the word before it plus the tokens of the word, and one table
of running counts covers all words of a text.

Inside a word, a property of byte-pair encodings does the same for each character: a
sequence of tokens is the encoding of its text exactly if each two neighbours are the
encoding of theirs.  So for each prefix there is one last token that fits the last token of
the prefix before it, and the count is one more than there.

These tables answer how many tokens a text has, whether it keeps within a limit and where it
would have to be cut, without encoding anything again.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm._arrow import map_texts
from ledgerlens.llm._store import read_table

TOKEN_LIMIT = 4096
#: Words, and neighbouring tokens, that a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Characters of all words that a task remembers; a text without spaces is one word.
REMEMBERED_CHARS = 20_000_000
SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PrefixCounts:
    """Token counts of the prefixes of texts, and what was learnt about words so far.

    ``path`` is a ``sentencepiece`` model: byte-pair merges by score, bytes for unknown
    characters, spaces written as ``SPACE`` and one put before the text.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("pieces with a space after another character aren't supported")
        self.longest = max(map(len, self.scores))
        self.words: dict[str, int] = {}
        self.chars = 0
        self.neighbours: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The tokens of a short text: the pair with the best score merges first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, a: str, b: str) -> bool:
        """Whether ``a`` and ``b`` stay apart when their joint text is encoded."""
        if (known := self.neighbours.get((a, b))) is None:
            if len(self.neighbours) > REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[a, b] = self._merged(a + b) == [a, b]
        return known

    def inside(self, word: str) -> list[int]:
        """Tokens of ``word[:n]`` for each n from 0; a word starts with its spaces."""
        last, counts, scores = [""], [0], self.scores
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                if token in scores and (not last[start] or self._fit(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:  # a character without a token of its own: its bytes, which never merge
                last.append("")
                counts.append(counts[-1] + len(word[end - 1].encode()))
        return counts

    def by_word(self, text: str) -> tuple[list[str], np.ndarray]:
        """The words of ``text``, the first with one more space, and the tokens up to each."""
        words = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if new := [w for w in set(words) if w not in self.words]:
            if len(self.words) > REMEMBERED or self.chars > REMEMBERED_CHARS:
                self.words.clear()
                self.chars = 0
                new = list(set(words))
            self.chars += sum(map(len, new))
            # The model puts a space before each word again.
            made = self.model.encode([w[1:] for w in new], num_threads=1)
            self.words.update(zip(new, map(len, made), strict=True))
            self.words[SPACE] = 1
        return words, np.cumsum([self.words[w] for w in words], dtype=np.int64)

    def table(self, text: str) -> np.ndarray:
        """Tokens of ``text[:n]`` for each n from 0 to the length of ``text``."""
        words, ends = self.by_word(text)
        parts = [np.array(self.inside(w)[1:]) + n for w, n in zip(words, [0, *ends], strict=False)]
        return np.concatenate([[0], *parts])[[0, *range(2, len(text) + 2)]]

    def within(self, words: list[str], ends: np.ndarray, limit: int) -> int:
        """Length of the longest prefix with at most ``limit`` tokens."""
        whole = int(np.searchsorted(ends, limit, side="right"))
        length = sum(map(len, words[:whole]))
        if whole < len(words):
            left = limit - (int(ends[whole - 1]) if whole else 0)
            length += max(n for n, count in enumerate(self.inside(words[whole])) if count <= left)
        return max(0, length - 1)  # without the space put before the text


def count_tokens(
    docs: DataFrame,
    model_path: str,
    limit: int = TOKEN_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``n_chars_within`` of every document.

    ``n_chars_within`` is the length in code points of the longest prefix with at most
    ``limit`` tokens.  Begin and end tokens aren't counted, and names of special tokens
    inside a text are ordinary text.  A missing text counts as empty: no bytes, no tokens.
    Rows are independent, so repeated ids give repeated rows.
    """

    def setup():
        counts = PrefixCounts(model_path)

        def work(texts):
            tables = [counts.by_word((t or b"").decode()) for t in texts]
            return [
                [len(t or b"") for t in texts],
                [int(ends[-1]) if len(ends) else 0 for _, ends in tables],
                [counts.within(words, ends, limit) for words, ends in tables],
            ]

        return work

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long, n_chars_within long", setup)


def model_file(folder: str | None = None) -> str:
    """The vocabulary that tokens are counted with; TOKENIZER_DIR names its folder."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_count_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``TOKEN_LIMIT``."""
    return count_tokens(docs, model_file(tokenizer_dir)).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "n_chars_within"
    )


def token_count_job(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of all documents under ``path``."""
    return token_count_report(read_table(spark, path, "documents"))
