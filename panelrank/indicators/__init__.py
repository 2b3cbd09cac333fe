"""Technical indicators for daily bars.

Each indicator is computed per ticker in date order, without lookahead. Values are null until the
window is full and wherever the formula divides by zero.
"""
