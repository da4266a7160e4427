"""Token counts under a unigram vocabulary, by dynamic programming over a shared trie.

Text is cut at white space into pre-tokens, each marked with a leading word sign.
The best segmentation of a prefix does not depend on what follows it, so distinct
pre-tokens go into one trie whose nodes hold the forward score and the piece count
of their prefix: a prefix shared by many words is scored once. The count at a
word's last node is kept for the word, and a text costs one lookup per word.

Counting needs no shuffle. Each task grows its own trie and starts a new one when
it reaches its node limit, which bounds memory and never changes a count.
"""

from __future__ import annotations

import math
import os
from array import array

from pyspark.sql import Column

from flowlex.llm.texts import per_value

WORD_SIGN = "▁"
MAX_NODES = 700_000
CHARS = 0x110000
#: Characters outside the vocabulary are spelled in bytes, each this much worse than the worst piece.
BYTE_PENALTY = 10.0


def load_vocabulary(path: str | None = None) -> dict[str, float]:
    """Pieces of a SentencePiece model file with unigram log-probabilities.

    Pieces are listed from frequent to rare, so their probabilities are set by
    Zipf's law over the list. ``path`` defaults to piece_bpe_32k.model in the
    folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class PieceCounts(dict):
    """Piece count of every word seen, filled on demand from the trie of their prefixes."""

    def __init__(self, vocabulary: dict[str, float], max_nodes: int = MAX_NODES):
        super().__init__()
        self._byte_score = min(vocabulary.values(), default=0.0) - BYTE_PENALTY
        self._max_nodes = max_nodes
        self._known = {piece for piece in vocabulary if len(piece) == 1}
        #: Pieces read backwards, as nested dictionaries; the score of a piece stands under None.
        self._endings: dict = {}
        for piece, score in vocabulary.items():
            at = self._endings
            for char in reversed(piece):
                at = at.setdefault(char, {})
            at[None] = score
        self._clear()

    def _clear(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._scores, self._pieces = array("d", [0.0]), array("l", [0])

    def _forward(self, word: str, end: int, path: list[int]) -> tuple[float, int]:
        """Best score and piece count of ``word[:end]`` from those of its prefixes; ties take fewer pieces."""
        scores, pieces = self._scores, self._pieces
        best, fewest, at = -math.inf, 0, self._endings
        for start in range(end - 1, -1, -1):
            at = at.get(word[start])
            if at is None:
                break
            own = at.get(None)
            if own is not None:
                own += scores[path[start]]
                if own > best or own == best and pieces[path[start]] + 1 < fewest:
                    best, fewest = own, pieces[path[start]] + 1
        if word[end - 1] not in self._known:
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            spelled = scores[path[end - 1]] + size * self._byte_score
            if spelled > best:
                return spelled, pieces[path[end - 1]] + size
        return best, fewest

    def __missing__(self, word: str) -> int:
        if len(self._scores) > self._max_nodes:
            self._clear()
        marked = WORD_SIGN + word
        children = self._children
        node, path = 0, [0]
        for end, char in enumerate(marked, 1):
            edge = node * CHARS + ord(char)
            child = children.get(edge)
            if child is None:
                score, pieces = self._forward(marked, end, path)
                child = children[edge] = len(self._scores)
                self._scores.append(score)
                self._pieces.append(pieces)
            node = child
            path.append(node)
        self[word] = count = self._pieces[node]
        return count


def token_count(text: Column, vocabulary: dict[str, float]) -> Column:
    """Number of pieces in each text; null, empty and blank texts have none."""
    def make():
        pieces = PieceCounts(vocabulary)
        return lambda value: sum(map(pieces.__getitem__, value.split())) if value else 0

    return per_value(make, "bigint")(text)
