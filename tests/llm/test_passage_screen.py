"""The cheap screen before benchmark items are aligned with text never loses one that is there."""

import numpy as np

from segmint.llm import decontamination


def test_union_of_steps_equals_one_by_one():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 1 << 63, (37, decontamination.SET_WORDS), dtype=np.uint64)
    low, high = np.array([(a, b) for a in range(37) for b in range(a + 1, 38)]).T
    expected = [np.bitwise_or.reduce(bits[a:b]) for a, b in zip(low, high)]
    assert (decontamination._Runs(bits).words(low, high) == np.array(expected)).all()


def test_screen_keeps_every_item_whose_words_are_present():
    rng = np.random.default_rng(4)
    for size in (1, 3, 5, 40, 300):
        item = rng.integers(0, 1 << decontamination.FEATURE_BITS, size)
        whole, answer = (decontamination._word_bits(part[:, None]) for part in (item, item[-decontamination.ANSWER_WORDS :]))
        items = decontamination._Items([1], [item.tolist()], np.array([size]), whole, answer)
        for _ in range(50):
            around = item[rng.random(size) < rng.random()]
            ends = item[-decontamination.ANSWER_WORDS :]
            if decontamination.is_found(size, np.isin(item, around).sum(), np.isin(ends, around).sum()):
                assert items.possible(np.array([0]), decontamination._word_bits(around[:, None]))[0]


def test_empty_column_has_no_words():
    nothing = np.full((decontamination.STEP, 2), 1 << decontamination.FEATURE_BITS)
    assert not decontamination._word_bits(nothing).any()
