import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm.words import ALPHABETIC, ALPHANUMERIC, NON_BLANK, Words


@pytest.mark.parametrize("word", [NON_BLANK, ALPHANUMERIC, ALPHABETIC])
@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*"aA\0 \n,1É\xa0", "abcdefgh"])).map("".join),
        min_size=1,
    )
)
def test_tokens_match_regex_and_map_one_to_one_to_hashes(word, texts):
    expected = [
        [match.encode().lower() for match in re.findall(word, text)] for text in texts
    ]
    words = Words.split([text.encode() for text in texts], word)
    tokens = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert [
        tokens[start:end] for start, end in zip(words.first, words.first[1:])
    ] == expected
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )
