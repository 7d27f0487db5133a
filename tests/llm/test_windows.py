"""Test that windows are minimal spans of the required length and identical windows share an anchor at any offset."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draughtline.llm.windows import WindowLength, find_anchor_changes


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("ab \n", max_size=30), st.integers(1, 12), st.none() | st.integers(2, 5))
def test_windows_are_minimal_spans(text, n_bytes, n_words):
    data = np.frombuffer(text.encode(), np.uint8)
    length = WindowLength(n_bytes, n_words)
    offsets = range(len(data) + 1)
    valid_spans = {
        (start, stop)
        for start in offsets
        for stop in offsets
        if length.is_reached_by(data[start:stop])
    }
    minimal_spans = [
        (a, b)
        for a, b in sorted(valid_spans)
        if not {(a + 1, b), (a, b - 1)} & valid_spans
    ]
    assert list(zip(*length.windows(data), strict=True)) == minimal_spans


@pytest.mark.parametrize(
    "window",
    [WindowLength(1), WindowLength(40), WindowLength(40, 9), WindowLength(400, 51)],
)
@pytest.mark.parametrize("share", [1 / 4, 15 / 16, 1])
def test_identical_windows_have_same_anchor_and_distinct_runs(window, share):
    passage = "".join(
        random.Random(0).choices(["a ", "bc\n", "def  ", "ghijklmnopqr"], k=5000)
    ).encode()
    text = passage + b"x" + passage + b"yy " + passage
    data = np.frombuffer(text, np.uint8)
    (starts, stops), (change_offsets, anchors) = window.windows(
        data
    ), find_anchor_changes(data, window, window.scaled(share))
    run_indices = change_offsets.searchsorted(starts, "right") - 1
    window_runs = {
        (text[start:stop], run)
        for start, stop, run in zip(starts, stops, run_indices, strict=True)
    }
    assert len(window_runs) == len(starts)
    assert len({(content, anchors[run]) for content, run in window_runs}) == len(
        {content for content, _ in window_runs}
    )


@pytest.mark.parametrize("limits", [(0, None), (400, 1)])
def test_rejects_zero_byte_and_single_word_windows(limits):
    with pytest.raises(ValueError, match="at least"):
        WindowLength(*limits)
