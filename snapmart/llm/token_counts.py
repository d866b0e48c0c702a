"""Count greedy WordPiece tokens in linear time without materialising them.

Greedy longest-match tokenization restarts after every piece, so it is quadratic in word length.
Following Song et al., "Fast WordPiece Tokenization" (2021), each node of the vocabulary trie gets
a failure link: the node where matching resumes when the next byte has no edge. It also gets a pop
count: the number of pieces greedy matching would emit on following that link. Counting is then a
single pass over the bytes that sums the pop counts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.arrays import split_words, iter_text_chunks
from snapmart.llm.corpus import doc_id_column, text_column, use_small_batches
from snapmart.llm.word_cache import WordCache

CONTINUATION_PREFIX = "##"

_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1
_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class WordPieceAutomaton:
    """Two tries over UTF-8 bytes: one for word-initial pieces and one for continuation pieces.

    `edges` maps `node << 8 | byte` to a child. `failures` and `pops` are indexed by node.
    """

    edges: dict[int, int]
    failures: list[int]
    pops: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> WordPieceAutomaton:
        """Build the automaton from a vocabulary where `CONTINUATION_PREFIX` marks continuations."""
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _WITHIN_WORD if is_continuation else _WORD_START
            for byte in piece[
                len(CONTINUATION_PREFIX) if is_continuation else 0 :
            ].encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)
        edges = {
            node << 8 | byte: child
            for node, transitions in enumerate(children)
            for byte, child in transitions.items()
        }
        return cls(edges, *_build_failure_links(children, terminal_nodes))

    def count(self, word: str) -> int:
        """Return the number of pieces in a non-empty word, or 0 if greedy matching fails."""
        get_child = self.edges.get
        failures = self.failures
        pops = self.pops
        node, num_pieces = _WORD_START, 0
        for byte in word.encode():
            while (child := get_child(node << 8 | byte)) is None:
                num_pieces += pops[node]
                node = failures[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _WITHIN_WORD:
            num_pieces += pops[node]
            node = failures[node]
        return num_pieces if node == _WITHIN_WORD else 0


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[list[int], list[int]]:
    """Compute each node's failure link and pop count from its parent's, in breadth-first order."""
    failures = [_NOWHERE] * len(children)
    pops = [0] * len(children)
    queue = deque([_WORD_START, _WITHIN_WORD])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failures[node], pops[node] = _WITHIN_WORD, 1
                continue
            fallback = failures[parent]
            pop_count = pops[parent]
            while fallback != _NOWHERE and byte not in children[fallback]:
                fallback, pop_count = failures[fallback], pop_count + pops[fallback]
            if fallback != _NOWHERE:
                failures[node], pops[node] = children[fallback][byte], pop_count
    return failures, pops


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a SentencePiece `.model` or a text file with one piece per line.

    SentencePiece can start a word with any known character by emitting a standalone space first.
    Here, each single-character piece is added as a word-initial piece instead.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as file:
            return [line.rstrip("\n") for line in file]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    initial_pieces = [
        piece[1:] for piece in pieces if piece.startswith(_SENTENCEPIECE_SPACE)
    ]
    continuation_pieces = [
        piece for piece in pieces if not piece.startswith(_SENTENCEPIECE_SPACE)
    ]
    initial_pieces += [piece for piece in continuation_pieces if len(piece) == 1]
    unambiguous = {
        piece
        for piece in initial_pieces
        if piece and not piece.startswith(CONTINUATION_PREFIX)
    }
    return sorted(
        unambiguous | {CONTINUATION_PREFIX + piece for piece in continuation_pieces}
    )


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for the full text of each row.

    Words are split on ASCII whitespace and have no length limit. A word that fails greedy matching
    is unknown and counts as one token. Null and empty texts have zero counts. Rows are processed
    independently, without a shuffle, so null and duplicate ids pass through.
    """
    use_small_batches(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    broadcast_tables = sc.broadcast(vars(WordPieceAutomaton.of(vocabulary)))
    cache = WordCache(sc)

    def count_pieces_per_word(words: pa.Array) -> pa.Array:
        count_pieces = WordPieceAutomaton(**broadcast_tables.value).count
        return pa.array(
            map(count_pieces, words.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def count_chunk(texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        piece_counts = cache.values(words.distinct, count_pieces_per_word).to_numpy()
        num_unknown = words.totals((piece_counts == 0).astype(np.int64))
        counts = [
            np.diff(words.bounds),
            words.totals(piece_counts) + num_unknown,
            num_unknown,
        ]
        return pa.StructArray.from_arrays(counts, ["n_words", "n_tokens", "n_unknown"])

    @F.arrow_udf("n_words long, n_tokens long, n_unknown long")
    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [count_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    doc_counts = documents.select(
        doc_id_column(documents), count_batch(text_column(documents)).alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")
