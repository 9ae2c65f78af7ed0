"""Test suite for pipmill. Set ``TEST_DATA_DIR`` to the directory containing the sample archives."""
