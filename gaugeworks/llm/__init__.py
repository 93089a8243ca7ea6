"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Operators that add columns preserve all input rows and columns. An input column with the same
name as an output column is overwritten; no other name collisions are possible.
"""
