"""Tests for basketloom."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
