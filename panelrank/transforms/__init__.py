"""Fitted transforms. ``fit`` computes summary statistics; ``transform`` applies them to any panel."""
