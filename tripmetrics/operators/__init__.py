"""DataFrame-to-DataFrame transformations. None of them modifies a stored table.

Most are lazy. Those that estimate a lookup's size, iterate or reuse a result trigger Spark jobs when called.
"""
