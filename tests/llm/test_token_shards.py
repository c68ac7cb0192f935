"""Token shards hold exactly what the tokenizer gives and find documents by key."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.piece_encoder import has_space_run


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab \n\t\x1f\xa0\u3000"), max_size=6))
def test_runs_of_white_space_are_seen(text):
    assert has_space_run(text) == any(a.isspace() and b.isspace() for a, b in zip(text, text[1:], strict=False))
