"""Operators that prepare text, vectors and conversations as training data.

Each module holds one operator with its own general interface and the job that applies it to a folder of
tables.  ``words`` (hashing of whole texts), ``working`` (intermediate tables), ``components`` (linked groups) and
``positions`` (gapless numbering) are shared by them.
"""
