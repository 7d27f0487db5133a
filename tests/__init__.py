"""Test suite for draughtline."""

import pytest

pytest.register_assert_rewrite("tests.support")
