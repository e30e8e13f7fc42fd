"""Tests of Tripmart. ``TEST_DATA_DIR`` must name the folder that holds the sample data."""

import pytest

pytest.register_assert_rewrite("tests.support")
