"""Both ways to part a text before byte pairs are merged give the same pieces."""

import random

from tablewright.llm import bpe


def test_common_texts_are_parted_like_all_others():
    # Random characters, made up for the test.
    draw = random.Random(3)
    letters = [*bpe.COMMON, *" \n\t'strevmlld1\x85\xa0\x1c" * 20]
    texts = ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(5000)]
    assert all(bpe.UNCOMMON.search(text) is None for text in texts)
    assert [bpe.COMMON_PIECES.findall(text) for text in texts] == [bpe.PIECES.findall(text) for text in texts]
    assert bpe.UNCOMMON.search("\u0250") and bpe.UNCOMMON.search("\u3000")
