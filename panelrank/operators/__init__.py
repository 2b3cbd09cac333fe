"""Composable DataFrame operators that do no table I/O of their own."""
