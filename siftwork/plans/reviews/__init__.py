"""Collect app reviews up to a quota and analyze what distinguishes each period and sentiment."""
