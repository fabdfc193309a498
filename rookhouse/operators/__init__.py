"""Generic DataFrame operators with no chess-specific logic.

All operators assume that keys may be heavily skewed, and pre-aggregate before shuffling where
possible. Order-dependent operators split each key's rows into slices, process the slices in
parallel, and combine only a fixed-size summary of each slice per key.
"""
