"""A brute-force, pure-Python reference model that processes one row and one upload at a time.

It shares no code with the library and is not optimized for performance.
"""
