"""Token counts of a unigram tokenizer, by a count-only Viterbi search.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character, and
dynamic programming keeps only the best score and its number of tokens there. No token
list is built. Ties go as in the tokenizer itself: of equally good ways to reach a
character the one whose last piece is longest stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# Pieces have spaces at their beginning alone, so a text falls into independent words, each
# with all the spaces before it.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
# An unknown character scores this much under the worst piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 800_000


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with log-probabilities.

    Its pieces are listed by frequency, so by Zipf's law the one at place n is given a
    probability in proportion to 1 / n. Control, unknown and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / n for n in range(1, len(ids) + 1)))
    return [(model.id_to_piece(i), -math.log(n) - total) for n, i in enumerate(ids, 1)]


class WordTokens(dict):
    """Number of tokens of each word, its leading space sign included."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        tokens = self.search(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = tokens
        return tokens

    def search(self, word: str) -> int:
        """Tokens on the best path. A character that no piece covers alone may also be
        spelled by its UTF-8 bytes, one token each."""
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ending[end].append(piece)
        scores, tokens = [0.0], [0]
        for end, pieces in enumerate(ending):
            best, count, alone = -math.inf, 0, False
            for length, score in sorted(pieces, reverse=True):
                total = score + scores[end + 1 - length]
                if total > best:
                    best, count = total, tokens[end + 1 - length] + 1
                alone = length == 1
            if not alone and self.unknown + scores[end] > best:
                best, count = self.unknown + scores[end], tokens[end] + len(word[end].encode("utf-8", "replace"))
            scores.append(best)
            tokens.append(count)
        return tokens[-1]

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text. One that does not begin with a space is given one."""
        if not text:
            return 0
        if "  " in text or SPACE in text:
            spaced = text.replace(" ", SPACE)
            words = WORD.findall(spaced if spaced[0] == SPACE else SPACE + spaced)
        else:
            words = text.replace(" ", f" {SPACE}").split(" ")
            words[0] = f"{SPACE}{words[0]}" if words[0] else ""
        counts = list(map(self.get, words))
        if None in counts:
            counts = [self[w] if n is None else n for w, n in zip(words, counts)]
        return sum(counts)


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of each whole text; zero for null and empty texts."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordTokens(unigram_vocabulary(model_file))
        for texts in batches:
            yield pd.Series([words.of_text(t) for t in texts], dtype="int64")

    return count(text)
