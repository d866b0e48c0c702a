"""Test the WordPiece automaton against a greedy longest-match reference implementation."""

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from snapmart.llm.token_counts import WordPieceAutomaton, count_tokens, read_vocabulary
from snapmart.llm.word_cache import WordCache
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.rows import collect_multiset

WORDPIECE_STRATEGY = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=4)
)


def count_tokens_greedily(word, vocabulary):
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(len(word), start, -1)
        start = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if start is None:
            return 0
        count += 1
    return count


@given(
    st.sets(WORDPIECE_STRATEGY, min_size=8, max_size=40),
    st.lists(st.text("abéè", min_size=1), min_size=20),
)
def test_counts_match_greedy_reference_for_any_vocabulary(vocabulary, words):
    automaton = WordPieceAutomaton.of(vocabulary)
    assert list(map(automaton.count, words)) == [
        count_tokens_greedily(word, vocabulary) for word in words
    ]


def test_failure_transition_pops_multiple_tokens(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = WordPieceAutomaton.of(read_vocabulary(str(tmp_path / "vocab.txt")))
    expected = {
        "abcdz": 4,
        "abcdx": 1,
        "abcdy": 3,
        "abc": 3,
        "abcd": 0,
        "b": 0,
        "##b": 0,
    }
    assert {word: automaton.count(word) for word in expected} == expected


def test_document_token_counts_match_wordpiece_tokenizer(spark):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = WordPiece(token_to_id, max_input_chars_per_word=1000)
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (1, "un\U0001f9ecknown x"),
        (2, generate_text(rng, 5000)),
        (3, "xy" * 300),
    ]

    def get_expected_counts(text):
        token_ids = [
            token.id for word in split_words(text) for token in tokenizer.tokenize(word)
        ]
        return len(split_words(text)), len(token_ids), token_ids.count(0)

    actual = collect_multiset(count_tokens(documents(spark, rows), vocabulary))
    assert actual == Counter(
        (doc_id, *get_expected_counts(text)) for doc_id, text in rows
    )
    assert (1, 2, 2, 1) in actual


def test_long_word_is_counted_without_truncation(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "a" * 1_000_001)]), ["a", "##a", "##aaaa"]
    )
    assert collect_multiset(counts_df) == {(1, 1, 250_001, 0): 1}


def test_handles_empty_input_and_null_text(spark):
    assert not collect_multiset(count_tokens(documents(spark, []), ["a"]))
    assert collect_multiset(count_tokens(documents(spark, [(1, None)]), [])) == {
        (1, 0, 0, 0): 1
    }


def test_cache_at_capacity_returns_all_values(spark):
    cache = WordCache(spark.sparkContext, capacity=3)
    cache_misses = []

    def to_upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    for letters in ("ab", "dcba", "", "cad"):
        values = cache.values(pa.array(letters, pa.string()), to_upper)
        assert values.to_pylist() == list(letters.upper())
    assert cache_misses == list("abdcc")
